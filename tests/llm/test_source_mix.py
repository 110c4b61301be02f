from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kassabok.llm.source_mix import PARTS, merge_steps, mix_sources, slot_of


def slots(spark, weights, parts):
    """(slot, source) of the first parts of every source, in slot order."""
    steps = spark.createDataFrame(list(enumerate(merge_steps(weights))), "source int, merges array<struct<own: long, other: long, first: boolean>>")
    rows = steps.select("source", "merges", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return sorted(map(tuple, rows.select(slot_of(F.col("part"), F.col("merges")), "source").collect()))


@pytest.mark.parametrize("weights", [
    [1], [0.5, 0.3, 0.2], list(range(1, 41)), [1000, 1, 1], [(i + 1) ** 0.5 for i in range(20)], [1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89],
    [0.34, 0.33, 0.33], [1] * 7,
])
def test_every_prefix_is_within_one_block_of_its_exact_target(spark, weights):
    shares = [Fraction(w) / sum(map(Fraction, weights)) for w in weights]
    filled, seen = 6000, [0] * len(shares)
    for at, (slot, source) in zip(range(filled), slots(spark, weights, filled)):
        assert slot == at
        seen[source] += 1
        assert all(abs(n - (slot + 1) * share) < PARTS for n, share in zip(seen, shares))


def test_two_sources_take_turns_by_deadline(spark):
    done, expected = [0, 0], []
    for slot in range(500):
        due = [(Fraction(n + 1, w), w) for n, w in zip(done, [3, 7])]
        source = due.index(min(due))
        done[source] += 1
        expected.append((slot, source))
    assert slots(spark, [3, 7], 500)[:500] == expected


def test_places_every_document_once_and_on_target(spark):
    sources = ["hot"] * 900 + ["warm"] * 450 + [None] * 150
    rows = [(i * 3, "x" * 10, s, "extra", 1) for i, s in enumerate(sources)] + [(-1, None, "hot", "extra", 1), (-2, "", None, "extra", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string, quota int").repartition(6)
    mixed = mix_sources(docs, {"hot": 6, "warm": 3, None: 1}, block_chars=40, run_docs=100).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    full = [r for r in mixed if r.doc_id >= 0]
    assert set(Counter((r.source, r.block) for r in full).values()) <= {4, 2}
    # A slot holds one document here, and a block four.
    for cut in range(1, 1400):
        seen = Counter(r.source for r in full if r.slot < cut)
        assert all(abs(seen[s] - cut * w) < 4 for s, w in {"hot": 0.6, "warm": 0.3, None: 0.1}.items())


def test_others_keep_their_slots_when_a_source_runs_out(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'text' AS text", "IF(id < 20, 'short', 'long') AS source")
    mixed = mix_sources(docs, {"short": 1, "long": 1}, block_chars=16).where("source = 'long'").orderBy("slot").collect()
    assert len(mixed) == 380 and all(abs(i + 1 - (r.slot + 1) / 2) < 4 for i, r in enumerate(mixed))


def test_every_web_host_can_be_a_source(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'text' AS text", "concat('host', id % 3000) AS source")
    mixed = mix_sources(docs, block_chars=4).collect()
    assert len(mixed) == 6000
    # Equal hosts take turns: all first blocks come before any second one.
    assert max(r.slot for r in mixed if r.block == 0) < min(r.slot for r in mixed if r.block == 1)
    assert len({r.slot for r in mixed}) == 6000


def test_odd_inputs(spark):
    docs = spark.createDataFrame([(1, "a", "s")], "doc_id long, text string, source string")
    assert mix_sources(docs.where("doc_id < 0")).count() == 0
    assert mix_sources(docs).count() == 1
    with pytest.raises(ValueError, match="no target weight"):
        mix_sources(docs, {"other": 1})
