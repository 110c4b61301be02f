from collections import defaultdict

import pytest

from kassabok.llm.exact_dedup import CHUNK_BYTES, PRIMES, Polynomial, exact_duplicates
from tests.llm.corpus import documents, frame

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


@pytest.mark.parametrize(
    "options",
    [{}, {"long_chars": 7}, {"primes": (3, 5)}, {"group_rows": 2}],
    ids=["production", "documents hashed in pieces", "fingerprints that clash", "groups too large for one task"],
)
def test_groups_equal_texts(spark, options):
    rows = documents()
    assert {tuple(r) for r in exact_duplicates(frame(spark, rows), **options).collect()} == expected(rows)


def test_texts_longer_than_a_chunk(spark):
    long = "Abc défg " * (CHUNK_BYTES // 4)
    rows = [(1, long), (2, long.lower()), (3, long[:-1] + "x"), (4, None)]
    assert {tuple(r) for r in exact_duplicates(frame(spark, rows), long_chars=50_000).collect()} == expected(rows)


def test_no_documents(spark):
    assert exact_duplicates(frame(spark, [(1, "a")]).where("doc_id < 0")).count() == 0


def test_chunks_combine_to_the_hash_of_the_whole():
    hasher = Polynomial(PRIMES[0], 123457)
    text = bytes(range(1, 256)) * 700
    whole = 0
    for byte in text:
        whole = (whole * 123457 + byte + 1) % PRIMES[0]
    assert hasher.of(text)[0] == whole
