import hashlib
import os
import random

import pytest
import tiktoken

from kassabok.llm.byte_bpe import PATTERN, VOCABULARY, ByteBpe, decode, encode, read_ranks, round_trip_digests
from tests.llm.corpus import documents, frame

PIECES = ["a", "b", "'re", "'", "r", "e", " ", "  ", "\n", "\t", "é", "1", "23", "!", "##", " the", "ing", "漢", " ", "\x1c", "🙂", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("leaf_chars", [1, 2, 5, 17, 1024])
def test_joined_parts_equal_one_encoding(ranks, reference, leaf_chars):
    rnd = random.Random(leaf_chars)
    coder = ByteBpe(ranks, leaf_chars)
    for _ in range(2000):
        text = "".join(rnd.choice(PIECES) for _ in range(rnd.randrange(60)))
        ids = coder.encode(text)
        assert ids == reference.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_tables(spark, reference):
    rows = [*documents(), (-1, "no spaces" * 30_000), (-2, "x" * 50_000)]
    texts = {i: t or "" for i, t in rows}
    docs = frame(spark, rows)
    encoded = encode(docs)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: reference.encode_ordinary(t) for i, t in texts.items()}
    assert {r.doc_id: bytes(r.decoded) for r in decode(encoded).collect()} == {i: t.encode() for i, t in texts.items()}
    for row in round_trip_digests(docs).collect():
        ids = reference.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    assert round_trip_digests(docs.where("doc_id is null")).count() == 0
