import re
from collections import Counter

import pytest

from kassabok.llm.long_repeats import remove_long_repeats
from tests.llm.corpus import documents, frame


def brute_force(rows, length):
    bodies = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen = Counter(tuple(w[i : i + length]) for w in bodies.values() for i in range(len(w) - length + 1))
    out = set()
    for doc_id, words in bodies.items():
        gone = {j for i in range(len(words) - length + 1) if seen[tuple(words[i : i + length])] > 1 for j in range(i, i + length)}
        out.add((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("length", [3, 12, 35])
def test_removes_every_repeated_window(spark, seed, length):
    rows = documents(seed)
    assert {tuple(r) for r in remove_long_repeats(frame(spark, rows), length=length).collect()} == brute_force(rows, length)


def test_stored_documents(spark, mid_root):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert {tuple(r) for r in remove_long_repeats(docs).collect()} == brute_force(rows, 35)


def test_no_documents(spark):
    assert remove_long_repeats(frame(spark, [(1, "a")]).where("doc_id < 0")).count() == 0
