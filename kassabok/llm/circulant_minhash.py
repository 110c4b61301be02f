"""Near duplicates by circulant MinHash, confirmed on whole shingle sets.

A first permutation gives every shingle a place on a circle of 2**32 places, a second one gives
every place a rank. Coordinate k of a signature is the lowest rank after all shingles moved on by
k places. So two permutations serve all coordinates, and each agrees between two documents with a
chance equal to their Jaccard similarity. Documents that agree in all 8 coordinates of one of 48
bands are candidates. At a similarity of 0.85, a pair is missed once in some four million.

Documents with the same shingle set are one node. In a large bucket not all pairs are compared:
first each node is compared with the member that shares most buckets with others, as the original
of a family of copies does. Then only nodes that are still in different components meet, if their
parity bits allow it: bit i tells whether a set has an odd number of shingles with hash i, so two
sets differ in at least as many shingles as bits. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassabok.functions.components import connected_components
from kassabok.llm import bitmap
from kassabok.llm.hashing import gram_hashes, mix, texts, word_hashes
from kassabok.llm.staging import map_batches, staged

BANDS = 48
BAND_ROWS = 8
COORDINATES = BANDS * BAND_ROWS
PARITY_BITS = 512
_PARITY = [f"parity{i}" for i in range(PARITY_BITS // 64)]
_BATCH_DOCS = 256
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingles of a few documents at a time, with the number of the first."""
    for start in range(0, batch.num_rows, _BATCH_DOCS):
        docs = [t.lower() for t in texts(batch.slice(start, _BATCH_DOCS), "text")]
        grams, ends = gram_hashes(*word_hashes(docs), words)
        yield start, [np.unique(grams[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One column of COORDINATES numbers for each (not empty) set."""
    places = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    lowest = np.empty((COORDINATES, len(sets)), np.uint32)
    ranks, shifted = np.empty_like(places), np.empty_like(places)
    for k in range(COORDINATES):
        np.add(places, np.uint32(k), out=ranks)
        ranks *= np.uint32(0x9E3779B1)
        np.right_shift(ranks, np.uint32(15), out=shifted)
        ranks ^= shifted
        ranks *= np.uint32(0x85EBCA6B)
        np.minimum.reduceat(ranks, starts, out=lowest[k])
    return lowest


def _buckets(lowest: np.ndarray) -> np.ndarray:
    """Names of the BANDS buckets that each set falls into, one row per set."""
    rows = lowest.astype(np.uint64).reshape(BANDS, BAND_ROWS, -1)
    names = mix((rows * _ODD[:, None]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None])
    return names.T.view(np.int64)


def _parity(sets: list[np.ndarray]) -> np.ndarray:
    odd = [np.bincount((s & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1 for s in sets]
    return np.packbits(np.array(odd, np.uint8), axis=1).view(np.int64)


def _marks(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, node (hash of the set, null if empty), size, bucket names and parity bits."""
    names = ["doc_id", "node", "size", "buckets", *_PARITY]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, sets in _sets(batch, words):
                filled = np.array([len(s) > 0 for s in sets])
                buckets = np.zeros((0, BANDS), np.int64)
                if filled.any():
                    buckets = _buckets(signatures([s for s in sets if len(s)]))
                nodes = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None for s in sets]
                upto = np.concatenate(([0], np.cumsum(filled * BANDS)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(sets)), pa.array(nodes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(buckets.ravel())),
                        *(pa.array(np.ascontiguousarray(p)) for p in _parity(sets).T),
                    ],
                    names,
                )

    schema = "doc_id long, node long, size long, buckets array<long>, " + ", ".join(f"{p} long" for p in _PARITY)
    return staged(map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, schema), "signatures")


def _confirmed(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full shingle sets are similar enough."""
    pairs = staged(pairs, "candidates")
    used = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    members = staged(nodes.join(used, "node").select("doc_id", "node"), "compared-nodes")
    wanted = bitmap.build(members.select(F.xxhash64("doc_id").alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(bitmap.holds(wanted.value, batch.column("key").to_numpy())))
            for start, sets in _sets(batch, words):
                upto = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                grams = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(sets)), pa.ListArray.from_arrays(upto, grams)], ["doc_id", "grams"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("key", F.xxhash64("doc_id"))
    sets = staged(map_batches(keyed, run, "doc_id long, grams array<long>").join(members, "doc_id").select("node", "grams"), "compared-sets")
    both = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("left")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("right")), "b")
    )
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b")


def _alike(percent: int) -> Column:
    """Whether the sizes and parity bits of two nodes (the second's columns end in _b) allow a link."""
    differ = " + ".join(f"bit_count({p} ^ {p}_b)" for p in _PARITY)
    return F.expr(
        f"100 * least(size, size_b) >= {percent} * greatest(size, size_b) AND ({differ}) * {100 + percent} <= (size + size_b) * {100 - percent}"
    )


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity of percent / 100.

    Takes doc_id (unique BIGINT) and text; other columns are ignored. A-Z count as a-z. A
    document's set holds its distinct shingles of `words` words, or its whole word sequence if it
    has fewer. Returns one row per document: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept (whether that is the document itself). A null text or
    one without words is linked with nothing; neither is a document without doc_id, whose
    component_id is null.
    """
    marks = _marks(docs, words)
    filled = marks.where("node is not null and doc_id is not null")
    # One document stands for all that have the same set.
    nodes = staged(filled.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    traits = ["size", *_PARITY]
    first = marks.select("doc_id", "buckets", *traits).join(nodes, "doc_id")

    entries = first.select("node", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    entries = staged(entries.join(shared, "bucket"), "shared-buckets")
    traits_of = staged(first.select("node", *traits).join(entries.select("node").distinct(), "node", "left_semi"), "traits")
    other = traits_of.select(*[F.col(c).alias(f"{c}_b") for c in traits_of.columns])

    weights = staged(entries.groupBy("node").agg(F.sum("n").alias("weight")), "weights")
    leads = staged(entries.join(weights, "node").groupBy("bucket").agg(F.expr("max_by(node, struct(weight, node))").alias("lead")), "leads")
    led = entries.join(leads, "bucket").where("node != lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    led = led.join(traits_of.withColumnRenamed("node", "a"), "a").join(other.withColumnRenamed("node_b", "b"), "b").where(_alike(percent)).select("a", "b")
    known = staged(connected_components(_confirmed(docs, nodes, led, words, percent)), "known-components")

    # In each bucket the largest component is `main`; the others meet it and each other.
    entries = entries.select("bucket", "node").join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = entries.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = staged(sizes.groupBy("bucket").agg(F.expr("max_by(component, struct(n, component))").alias("main"), F.count("*").alias("parts")).where("parts > 1").drop("parts"), "open-buckets")
    open_ = staged(entries.join(main, "bucket").join(traits_of, "node"), "open-entries")
    others = open_.select("bucket", *[F.col(c).alias(f"{c}_b") for c in open_.columns if c not in ("bucket", "main")])
    pairs = (
        open_.where("component != main").join(others, "bucket")
        .where((F.col("component") != F.col("component_b")) & _alike(percent))
        .where((F.col("component_b") == F.col("main")) | (F.col("node") < F.col("node_b")))
        .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()
    )
    links = known.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(_confirmed(docs, nodes, pairs, words, percent))
    grouped = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = staged(grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")), "lowest-ids")
    named = staged(grouped.join(lowest, "component").select("node", "component_id"), "named-sets")
    smallest = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return marks.join(named, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), smallest.alias("component_id"), F.coalesce(F.col("doc_id") == smallest, F.lit(False)).alias("kept")
    )
