"""Digests and edited texts that the corpus jobs add, against plain Python."""

import hashlib

import pytest

from kassabok.llm import corpus_jobs
from tests.llm.corpus import documents, frame
from tests.llm.test_long_repeats import brute_force


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = documents(4) + [(100_001, "å🎉ß" * 11), (100_002, "Å🎉ß" * 11)]
    root = str(tmp_path_factory.mktemp("corpus"))
    frame(spark, rows).write.parquet(f"{root}/documents.parquet")
    return root, {i: t or "" for i, t in rows}


def test_edited_texts_and_their_likeness(spark, corpus):
    root, texts = corpus
    got = {r.doc_id: r for r in corpus_jobs.text_fingerprints(spark, root).collect()}
    falling = sorted(texts, reverse=True)
    after = dict(zip(falling, falling[1:] + falling[:1], strict=True))
    assert got.keys() == texts.keys()

    def likeness(a, b):
        if not a or not b:
            return float(a == b)
        equal = sum(x == y for x, y in zip(a, b, strict=True)) / len(a)
        return max(0, (equal - 1 / 16) / (15 / 16))

    for doc_id, text in texts.items():
        row, third = got[doc_id], len(text) // 3
        assert row.n_chars == len(text)
        assert row.edited_sha256 == sha256(text[: len(text) - third] + texts[after[doc_id]][:third])
        assert row.near_edited == pytest.approx(likeness(row.fingerprint, row.edited_fingerprint))
        assert row.near_next == pytest.approx(likeness(row.fingerprint, got[after[doc_id]].fingerprint))
    prints = {}
    assert all(prints.setdefault(text, got[i].fingerprint) == got[i].fingerprint for i, text in texts.items())


def test_digests_of_exact_duplicates(spark, corpus):
    root, texts = corpus
    lower = {i: "".join(c.lower() if c.isascii() else c for c in t) for i, t in texts.items()}
    groups = {}
    for i, t in lower.items():
        groups.setdefault(t, []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in corpus_jobs.exact_duplicate_groups(spark, root).collect()}
    assert got == {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), sha256(t)) for i, t in lower.items()}


def test_digests_of_texts_without_repeats(spark, corpus):
    root, texts = corpus
    got = {tuple(r) for r in corpus_jobs.repeats_removed(spark, root).collect()}
    assert got == {(i, n, gone, sha256(kept)) for i, n, gone, kept in brute_force(texts.items(), 35)}
