"""Near duplicates: an exact Jaccard join on word shingles with adaptive multi-match prefixes.

Two shingle sets with a Jaccard similarity of at least t share at least ceil(t * size) of
either one's shingles. So, with all shingles in one common order, the first
size - ceil(t * size) + m shingles of both (the m-match prefix) have at least m in common.
Rare shingles come first in that order. Each document picks the m that makes its expected
work smallest: a longer prefix is looked up in more places, but a partner must then share m of
its shingles before the two sets are compared.

Documents with the same set are one node. Shingles that very many nodes have in their prefix,
as in large families of copies, are handled in two steps, so that no family is expanded into
all its pairs. First each node is compared with a few members that have hardly any shingle of
their own, as the original of a family does; that ties most of the family together. Then pairs
are formed only between nodes that are still in different components, and only if their
parity bits allow it: bit i tells whether a set has an odd number of shingles with hash i, so
two sets differ in at least as many shingles as bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassabok.functions.components import connected_components
from kassabok.llm import bitmap
from kassabok.llm.hashing import gram_hashes, texts, word_hashes
from kassabok.llm.staging import map_batches, staged

# log2 of the counters that estimate how many documents hold a shingle (4 bytes each).
COUNTER_BITS = 21
# Parts in which the counters are added up.
SLICES = 64
MAX_MATCHES = 4
# Cost of comparing two sets, in looked-up prefix entries.
COMPARE_COST = 30
# Nodes that share a prefix shingle before the family step takes it on.
CROWD = 32
# Shingles by which each node looks for a member to compare with in the family step.
LEADS = 8
PARITY_BITS = 512
_PARITY = [f"parity{i}" for i in range(PARITY_BITS // 64)]
_BATCH_DOCS = 512


def _shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of every document."""
    for start in range(0, batch.num_rows, _BATCH_DOCS):
        docs = [t.lower() for t in texts(batch.slice(start, _BATCH_DOCS), "text")]
        grams, ends = gram_hashes(*word_hashes(docs), words)
        for i in range(len(docs)):
            yield start + i, np.unique(grams[ends[i] : ends[i + 1]])


def _slot(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams >> np.uint64(64 - bits)).astype(np.int64)


def shingle_counters(docs: DataFrame, words: int, bits: int = COUNTER_BITS) -> np.ndarray:
    """For each of 2**bits hash slots, how often its shingles occur in all documents' sets, cut off
    at 65,535.

    Each task counts in one array and sends it in compressed slices. Every slice is added up by
    one task as it streams in, so the driver receives one array of this fixed size.
    """
    width = max(1, (1 << bits) // SLICES)

    def packed(slices: Iterator[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        found = [(i, pa.compress(np.minimum(part, 65_535).astype(np.uint16).tobytes(), "zstd", asbytes=True)) for i, part in slices]
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.binary())], ["slice", "counts"])

    def unpacked(counts: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(counts, 2 * width, "zstd", asbytes=True), np.uint16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            slots: list[np.ndarray] = []
            for _, grams in _shingle_sets(batch, words):
                slots.append(_slot(grams, bits))
                if len(slots) == _BATCH_DOCS:
                    np.add.at(counts, np.concatenate(slots), 1)
                    slots = []
            if slots:
                np.add.at(counts, np.concatenate(slots), 1)
        if counts.any():
            yield packed(enumerate(counts.reshape(-1, width)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[i] = np.minimum(sums.get(i, np.uint32(0)) + unpacked(counts).astype(np.uint32), 65_535)
        if sums:
            yield packed(sums.items())

    # Written first, so that the workers that count and those that add don't take up memory at the
    # same time.
    schema = "slice int, counts binary"
    counted = staged(map_batches(docs.select("text"), count, schema), "shingle-counters")
    total = np.zeros((1 << bits) // width * width, np.uint16).reshape(-1, width)
    for row in map_batches(counted.repartition("slice"), add, schema).collect():
        total[row.slice] = unpacked(row.counts)
    return total.ravel()


def _matches(counts: np.ndarray, base: int, needed: int) -> int:
    """The m with the smallest expected cost, from the counts along the ordered prefix."""
    work = np.cumsum(counts.astype(np.float64))
    most = min(MAX_MATCHES, needed, len(work) - base + 1)
    costs = [work[base + m - 2] * (1 + COMPARE_COST / m) for m in range(1, most + 1)]
    return 1 + int(np.argmin(costs))


def _prefixes(docs: DataFrame, counters, words: int, percent: int, bits: int) -> DataFrame:
    """doc_id, node (hash of the set), size, matches, the parity bits, and the prefix in order,
    long enough for MAX_MATCHES; base is its length for one match."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, bases, matches, prefixes, odd = [], [], [], [], [], []
            for _, grams in _shingle_sets(batch, words):
                size = len(grams)
                needed = -(-size * percent // 100)
                base = size - needed + 1
                reach = min(size, base + MAX_MATCHES - 1)
                common = counters.value[_slot(grams, bits)]
                order = np.lexsort((grams, common))[:reach]
                nodes.append(int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True) if size else None)
                sizes.append(size)
                bases.append(base)
                matches.append(_matches(common[order], base, needed) if size else 1)
                prefixes.append(grams[order].view(np.int64))
                odd.append(np.bincount((grams & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1)
            upto = np.cumsum([0, *map(len, prefixes)])
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            parity = np.packbits(np.array(odd, np.uint8).reshape(-1, PARITY_BITS), axis=1).view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(bases, pa.int32()),
                    pa.array(matches, pa.int32()), pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(values)),
                    *(pa.array(np.ascontiguousarray(p)) for p in parity),
                ],
                ["doc_id", "node", "size", "base", "matches", "prefix", *_PARITY],
            )

    return map_batches(
        docs.select("doc_id", "text"), run, "doc_id long, node long, size int, base int, matches int, prefix array<long>, " + ", ".join(f"{p} long" for p in _PARITY)
    )


def _sets(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """The shingle set of each node in members (doc_id, node): columns node, grams."""
    wanted = bitmap.build(members.select(F.xxhash64("doc_id").alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(bitmap.holds(wanted.value, batch.column("key").to_numpy())))
            for start in range(0, batch.num_rows, _BATCH_DOCS):
                part = batch.slice(start, _BATCH_DOCS)
                grams = [g.view(np.int64) for _, g in _shingle_sets(part, words)]
                upto = pa.array(np.cumsum([0, *map(len, grams)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(upto, pa.array(np.concatenate(grams)))], ["doc_id", "grams"]
                )

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return map_batches(keyed, run, "doc_id long, grams array<long>").join(members, "doc_id").select("node", "grams")


def _linked(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by comparing the sets themselves."""
    pairs = staged(pairs, "candidate-pairs")
    used = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = staged(_sets(docs, nodes.join(used, "node").select("doc_id", "node"), words), "shingle-sets")
    both = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("left")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("right")), "b")
    )
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b")


def near_duplicates(
    docs: DataFrame, *, words: int = 5, percent: int = 80, counter_bits: int = COUNTER_BITS, crowd: int = CROWD
) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity of percent / 100.

    Takes doc_id (unique BIGINT) and text; other columns are ignored. A-Z count as a-z. A
    document's set holds its distinct shingles of `words` words, or its whole word sequence
    if it has fewer. Returns one row per document: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links). A null text or one without words has no shingle
    and is linked with nothing. The join is exact: no candidate is capped or sampled.
    """
    spark = docs.sparkSession
    counters = spark.sparkContext.broadcast(shingle_counters(docs, words, counter_bits))
    marks = staged(_prefixes(docs, counters, words, percent, counter_bits), "prefixes")
    counters.destroy()
    # One document stands for all that have the same set.
    first = staged(marks.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    distinct = marks.join(first.select("doc_id"), "doc_id", "left_semi")
    nodes = distinct.select("node", "doc_id", *_PARITY)

    entries = distinct.select("node", "size", "base", "matches", F.posexplode("prefix").alias("at", "gram"))
    shared = entries.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    # `level` is the smallest m whose prefix holds the entry.
    entries = staged(
        entries.join(shared.select("gram"), "gram", "left_semi")
        .select("gram", "node", "size", "matches", F.greatest(F.lit(1), F.col("at") - F.col("base") + 2).alias("level")),
        "prefix-entries",
    )
    alike = F.expr(f"100 * least(size, size_b) >= {percent} * greatest(size, size_b)")

    common = F.count("*").over(Window.partitionBy("node"))
    crowded = entries.withColumn("common", common).groupBy("gram").agg(F.count("*").alias("n"), F.expr("max_by(struct(node, size), common + pmod(xxhash64(gram, node), 4))").alias("lead"))
    widest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "gram"))
    family = (
        entries.join(crowded.where(F.col("n") > crowd), "gram").withColumn("nth", widest).where(F.col("nth") <= LEADS)
        .select("node", "size", F.col("lead.node").alias("node_b"), F.col("lead.size").alias("size_b"))
        .where(alike & (F.col("node") != F.col("node_b")))
        .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()
    )
    known = staged(connected_components(_linked(docs, nodes, family, words, percent)), "families")
    entries = entries.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))

    # In each shingle's list, the largest component is `main`; only pairs with another
    # component on one side are formed.
    sizes = entries.groupBy("gram", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("gram").agg(F.expr("max_by(component, struct(n, component))").alias("main"), F.count("*").alias("parts"))
    entries = staged(entries.join(main.where("parts > 1").drop("parts"), "gram").join(nodes.drop("doc_id"), "node"), "open-entries")
    other = entries.select("gram", *[F.col(c).alias(f"{c}_b") for c in ("node", "size", "matches", "level", "component", "main", *_PARITY)])
    differ = " + ".join(f"bit_count({p} ^ {p}_b)" for p in _PARITY)
    alike = alike & F.expr(f"({differ}) * {100 + percent} <= (size + size_b) * {100 - percent}")
    matches = F.least("matches", "matches_b")
    pairs = (
        entries.where("component != main").join(other, "gram")
        .where((F.col("component") != F.col("component_b")) & alike)
        .where((F.col("component_b") == F.col("main_b")) | (F.col("node") < F.col("node_b")))
        .where((F.col("level") <= matches) & (F.col("level_b") <= matches))
        .groupBy(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))
        .agg(F.count("*").alias("n"), F.first(matches).alias("matches"))
        .where("n >= matches").select("a", "b")
    )
    links = known.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(_linked(docs, nodes, pairs, words, percent))
    grouped = marks.select("doc_id", "node", "size").join(connected_components(links), "node", "left")
    group = F.coalesce("component", "node")
    first = grouped.where("node is not null").groupBy(group.alias("group")).agg(F.min("doc_id").alias("first"))
    return (
        grouped.withColumn("group", group).join(first, "group", "left")
        .select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))
    )
