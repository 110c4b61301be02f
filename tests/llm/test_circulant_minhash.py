import random

import numpy as np
import pytest

from kassabok.llm.circulant_minhash import near_duplicates, signatures
from tests.llm.corpus import documents, frame, words
from tests.llm.test_jaccard_join import brute_force


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("options", [{"percent": 85}, {"words": 3, "percent": 90}], ids=["five words", "three words"])
def test_finds_every_link(spark, seed, options):
    rows = documents(seed, families=16)
    expected = {(*row, row[0] == row[2]) for row in brute_force(rows, options.get("words", 5), options["percent"])}
    assert {tuple(r) for r in near_duplicates(frame(spark, rows), **options).collect()} == expected


def test_family_tied_only_by_its_original(spark):
    """Copies edited in places of their own are like the original, but not like each other."""
    rnd = random.Random(4)
    base = words(rnd, 200)
    rows = [(500, " ".join(base))]
    for i in range(60):
        edited = list(base)
        for place in rnd.sample(range(0, 195, 13), 4):
            edited[place] = f"new{i}x{place}"
        rows.append((i + 100, " ".join(edited)))
    expected = {(*row, row[0] == row[2]) for row in brute_force(rows, 5, 80)}
    assert {tuple(r) for r in near_duplicates(frame(spark, rows)).collect()} == expected


def test_coordinates_agree_as_often_as_sets_are_alike():
    rnd = np.random.default_rng(1)
    for similarity in (0.2, 0.5, 0.85):
        agree = []
        for _ in range(60):
            grams = rnd.integers(0, 1 << 63, 400, np.uint64)
            n = round(400 * similarity)
            left, right = grams[: n + (400 - n) // 2], np.concatenate((grams[:n], grams[n + (400 - n) // 2 :]))
            one, two = signatures([left, right]).T
            agree.append((one == two).mean())
        assert abs(np.mean(agree) - similarity) < 0.01


def test_odd_rows(spark):
    docs = spark.createDataFrame([(3, None), (None, "a b c d e f"), (5, "a b c d e f"), (9, ""), (None, None)], "doc_id long, text string")
    expected = {(3, 0, 3, True), (None, 2, None, False), (5, 2, 5, True), (9, 0, 9, True), (None, 0, None, False)}
    assert {tuple(r) for r in near_duplicates(docs).collect()} == expected
    assert near_duplicates(docs.where("doc_id < 0")).count() == 0
