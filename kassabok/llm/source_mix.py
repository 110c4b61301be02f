"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source's documents are cut into blocks of equal size. With target weight w, block i of a
source (counted from 0) is released at slot floor(i / w) and due before slot ceil((i + 1) / w).
Slots go to the block that is due first, two sources at a time: two light sources are merged into
one, which is merged with the next lightest as if it were a single source, and so on. Between two
sources, earliest deadline first has a closed form, because a block comes after as many blocks of
the other source as are due before it. So every document finds its slot by itself, by one such
step for each merge on the way up, and no schedule is made or stored.

A merge puts a source off its target by less than one block, and each further merge above it by a
share that shrinks like the Fibonacci numbers, because the lightest sources are merged first. The
sum stays below four. Blocks are therefore scheduled in quarters, which keeps every source within
less than one block of its target share at every slot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassabok.llm.staging import staged

# Characters of one block, and the parts in which it is scheduled.
BLOCK_CHARS = 1 << 16
PARTS = 4
# Documents of one source that one task numbers.
RUN_DOCS = 1 << 15
# Weights are whole numbers of this sum; over 2**33 parts that moves a source by 1/128 part.
PRECISION = 1 << 40
# Rows up to which a table may be broadcast.
BROADCAST_ROWS = 100_000


def merge_steps(weights: Sequence[float]) -> list[list[tuple[int, int, bool]]]:
    """For every source the merges from itself up to the whole mix: (own weight, weight of the
    other side, whether it goes first where both are due together)."""
    if not all(w > 0 for w in weights):
        raise ValueError("weights must be positive")
    total = sum(weights)
    # (weight, number); merged pairs are numbered after the sources.
    nodes = [(max(1, round(w / total * PRECISION)), i) for i, w in enumerate(weights)]
    heapify(nodes)
    above, made = {}, len(weights)
    while len(nodes) > 1:
        (light, a), (heavy, b) = heappop(nodes), heappop(nodes)
        above[a], above[b] = (made, (light, heavy, True)), (made, (heavy, light, False))
        heappush(nodes, (light + heavy, made))
        made += 1
    steps = []
    for node in range(len(weights)):
        steps.append([])
        while node in above:
            node, step = above[node]
            steps[-1].append(step)
    return steps


def slot_of(part: Column, merges: Column) -> Column:
    """Slot of a source's part (numbered from 0), merge by merge: it follows those parts of the
    other side that are due before it."""

    def merged(at: Column, step: Column) -> Column:
        # As decimals, because the product outgrows a BIGINT.
        due = (at + 1).cast("decimal(19,0)") * step["other"].cast("decimal(13,0)")
        return at + F.call_function("div", due - F.when(step["first"], 1).otherwise(0), step["own"].cast("decimal(13,0)"))

    return F.aggregate(merges, part.cast("long"), merged)


def flattened_weights(sizes: Mapping[str | None, int], exponent: float = 0.5) -> dict[str | None, float]:
    """Weights proportional to each source's size to the power `exponent`: below 1, small
    sources get more than their share."""
    return {source: max(size, 1) ** exponent for source, size in sizes.items()}


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    block_chars: int = BLOCK_CHARS,
    run_docs: int = RUN_DOCS,
) -> DataFrame:
    """Give every document its place in a mix that keeps to the target weights throughout.

    Takes doc_id (unique BIGINT), text and source; other columns are ignored. `weights` maps
    every source to a positive number; by default flattened_weights of the sources' sizes.
    Returns one row per document: doc_id, source, block (number within the source), slot (of a
    quarter of a block) and place; ordering by (slot, place, doc_id) gives the mix. No document
    is dropped or repeated: when a source runs out, its later slots stay empty and the others
    keep their proportions. Null is a source like any other; a null or empty text has size 0; a source
    without a weight is an error.
    """
    spark = docs.sparkSession
    sized = staged(
        docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars")), "document-sizes"
    )
    found = sized.groupBy("source").agg(F.sum("chars").alias("chars"), F.count("*").alias("docs")).orderBy("source").collect()
    sizes = {row["source"]: row["chars"] for row in found}
    weights = flattened_weights(sizes) if weights is None else weights
    if missing := [source for source in sizes if source not in weights]:
        raise ValueError(f"no target weight for sources {missing}")
    steps = merge_steps([weights[source] for source in sizes])
    # An Arrow table reaches Spark without Python workers, which a list of rows would start.
    step = pa.struct([("own", pa.int64()), ("other", pa.int64()), ("first", pa.bool_())])
    named = [[dict(zip(step.names, merge, strict=True)) for merge in path] for path in steps]
    merges = spark.createDataFrame(pa.table({"mixed": pa.array(sizes, pa.string()), "merges": pa.array(named, pa.list_(step))}))
    merges = F.broadcast(merges) if len(sizes) <= BROADCAST_ROWS else merges
    runs = sum(row["docs"] for row in found) // run_docs + 1

    # Documents follow each other in hash order. Every source is numbered in several runs, so
    # that a large one is spread over tasks, and each run starts where the ones before it end.
    order = F.xxhash64("doc_id")
    placed = sized.select(
        "doc_id", "source", "chars", order.alias("order"), F.floor((order / F.lit(2.0**64) + 0.5) * runs).alias("run")
    )
    totals = placed.groupBy(F.col("source").alias("of"), F.col("run").alias("part")).agg(F.sum("chars").alias("sum"))
    starts = totals.select(
        "of", "part",
        F.coalesce(F.sum("sum").over(Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
    )
    within = F.sum("chars").over(
        Window.partitionBy("source", "run").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    at = F.col("start") + F.coalesce("within", F.lit(0))
    placed = placed.withColumn("within", within).join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("part")))
    part_chars = block_chars / PARTS
    return placed.select("doc_id", "source", at.alias("at")).join(merges, F.col("source").eqNullSafe(F.col("mixed"))).select(
        "doc_id", "source", F.floor(F.col("at") / block_chars).alias("block"),
        slot_of(F.floor(F.col("at") / part_chars), F.col("merges")).alias("slot"), (F.col("at") % block_chars).alias("place"),
    )
