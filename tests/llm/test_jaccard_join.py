import re

import pytest

from kassabok.functions.components import connected_components
from kassabok.llm.jaccard_join import near_duplicates
from tests.llm.corpus import documents, frame
from tests.llm.test_exact_dedup import LOWER


def brute_force(rows, words, percent):
    """One (doc_id, n_shingles, component_id) per row, from all pairs."""
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        n = min(words, len(found))
        sets[doc_id] = {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {(i, len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("options", [{"words": 4, "percent": 85}, {"crowd": 2, "counter_bits": 8}], ids=["four words", "small limits"])
def test_finds_every_link(spark, seed, options):
    rows = documents(seed, families=16)
    expected = brute_force(rows, options.get("words", 5), options.get("percent", 80))
    assert {tuple(r) for r in near_duplicates(frame(spark, rows), **options).collect()} == expected


def test_no_documents_and_no_words(spark):
    docs = frame(spark, [(3, None), (5, " "), (9, "")])
    assert {tuple(r) for r in near_duplicates(docs).collect()} == {(3, 0, 3), (5, 0, 5), (9, 0, 9)}
    assert near_duplicates(docs.where("doc_id < 0")).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {i: 200 for i in (200, 201, 202)}
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
