"""Exact duplicates by composable polynomial fingerprints.

A text is a sequence of chunks. Each chunk has a polynomial hash and a shift, the base to
the power of the chunk's length; two neighbours combine to
(hash1 * shift2 + hash2, shift1 * shift2), which is the hash of their concatenation. So the
chunks of a very long document are hashed in parallel tasks and still give the fingerprint of
the whole. Texts with equal fingerprints are then compared chunk by chunk: each task keeps
only the smallest and the largest text of every chunk position, and a group is equal where
both agree. No group of copies is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassabok.llm import bitmap
from kassabok.llm.hashing import texts
from kassabok.llm.skew import GROUP_ROWS, join_groups
from kassabok.llm.staging import map_batches, staged

PRIMES = (2147483647, 2147483629)
BASES = (1313131961, 898989793)
# Characters after which a document is cut into pieces that go to different tasks.
LONG_CHARS = 1 << 22
# Bytes hashed and compared at a time.
CHUNK_BYTES = 1 << 16


class Polynomial:
    """Chunk hashes modulo one prime below 2**31."""

    def __init__(self, prime: int, base: int):
        self.prime = prime
        table = [1]
        for _ in range(CHUNK_BYTES):
            table.append(table[-1] * base % prime)
        self.powers = np.array(table, np.uint64)
        self.falling = self.powers[:CHUNK_BYTES][::-1].copy()

    def of(self, text: bytes) -> tuple[int, int]:
        """Hash and shift of a text of any length, combined from its chunks."""
        total, shift = 0, 1
        for at in range(0, len(text), CHUNK_BYTES):
            part = np.frombuffer(text[at : at + CHUNK_BYTES], np.uint8).astype(np.uint64)
            part += np.uint64(1)
            own = int(np.dot(part, self.falling[CHUNK_BYTES - len(part) :])) % self.prime
            step = int(self.powers[len(part)])
            total, shift = (total * step + own) % self.prime, shift * step % self.prime
        return total, shift


def _hash_pieces(pieces: DataFrame, primes: tuple[int, int]) -> DataFrame:
    """Hash and shift of each piece under both primes; A-Z count as a-z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = (Polynomial(p, b % p) for p, b in zip(primes, BASES, strict=True))
        for batch in batches:
            rows = [(*one.of(t), *two.of(t), len(t)) for t in (t.lower() for t in texts(batch, "text"))]
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("piece"), *map(pa.array, columns)],
                ["doc_id", "piece", "h1", "s1", "h2", "s2", "bytes"],
            )

    return map_batches(pieces, run, "doc_id long, piece int, h1 long, s1 long, h2 long, s2 long, bytes long")


def fingerprints(docs: DataFrame, *, long_chars: int = LONG_CHARS, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Fingerprint of every document (doc_id, text): columns doc_id, fingerprint, bytes."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    whole = docs.where(F.length("text") <= long_chars).select("doc_id", F.lit(0).alias("piece"), "text")
    cut = (
        docs.where(F.length("text") > long_chars)
        .select(
            "doc_id",
            F.posexplode(
                F.transform(
                    F.sequence(F.lit(0), F.floor((F.length("text") - 1) / long_chars).cast("int")),
                    lambda i: F.substring("text", i * long_chars + 1, F.lit(long_chars)),
                )
            ).alias("piece", "text"),
        )
        .repartition("doc_id", "piece")
    )
    joined = F.aggregate(
        F.array_sort(F.collect_list(F.struct("piece", "h1", "s1", "h2", "s2"))),
        F.struct(F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2")),
        lambda left, right: F.struct(
            ((left.h1 * right.s1 + right.h1) % primes[0]).alias("h1"),
            ((left.h2 * right.s2 + right.h2) % primes[1]).alias("h2"),
        ),
    )
    combined = (
        _hash_pieces(cut, primes).groupBy("doc_id").agg(joined.alias("h"), F.sum("bytes").alias("bytes"))
        .select("doc_id", "h.h1", "h.h2", "bytes")
    )
    return (
        _hash_pieces(whole, primes).select("doc_id", "h1", "h2", "bytes").unionByName(combined)
        .select("doc_id", (F.shiftleft("h1", 31) + F.col("h2")).alias("fingerprint"), "bytes")
    )


def _chunks(docs: DataFrame, wanted) -> DataFrame:
    """Chunks of the lower-cased texts of documents in the bitmap `wanted`, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(bitmap.holds(wanted.value, batch.column("key").to_numpy())))
            ids = batch.column("doc_id").to_pylist()
            for doc_id, text in zip(ids, texts(batch, "text"), strict=True):
                starts = range(0, max(1, len(text)), CHUNK_BYTES)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([doc_id] * len(starts), pa.int64()),
                        pa.array(range(len(starts)), pa.int32()),
                        pa.array([text[s : s + CHUNK_BYTES].lower() for s in starts], pa.binary()),
                    ],
                    ["doc_id", "chunk", "part"],
                )

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return map_batches(keyed, run, "doc_id long, chunk int, part binary")


def exact_duplicates(
    docs: DataFrame, *, long_chars: int = LONG_CHARS, primes: tuple[int, int] = PRIMES, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Takes doc_id (unique BIGINT) and text; other columns are ignored. Returns one row per
    document: doc_id, keep_id (largest doc_id of the group), group_size, kept. A null text
    counts as an empty one, so all null and empty texts form one group. An empty table gives
    an empty result.
    """
    marks = staged(fingerprints(docs, long_chars=long_chars, primes=primes), "fingerprints")
    key = ["fingerprint", "bytes"]
    groups = marks.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = staged(join_groups(marks, groups, key, "group_size", group_rows=group_rows), "groups-of-copies")
    repeated = grouped.where("group_size > 1").select("doc_id", *key)
    wanted = bitmap.build(repeated.select(F.xxhash64("doc_id").alias("key")))
    unequal = (
        _chunks(docs, wanted).join(repeated, "doc_id").groupBy(*key, "chunk")
        .agg(F.min("part").alias("low"), F.max("part").alias("high"))
        .where("low != high").select(*key).distinct()
    )
    unequal = staged(unequal, "unequal-fingerprints")
    result = grouped.select("doc_id", "keep_id", "group_size", *key)
    if not unequal.isEmpty():
        # Different texts under one fingerprint: tell them apart by the texts themselves.
        clash = docs.select("doc_id", "text").join(marks.join(unequal, key), "doc_id").select(
            "doc_id", *key, F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("text")
        )
        exact = clash.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        split = clash.join(exact, "text").select("doc_id", "keep_id", "group_size", *key)
        result = result.join(unequal, key, "left_anti").unionByName(split)
    return result.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"))
