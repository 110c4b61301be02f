"""Selecting training text by importance resampling.

Two bag-of-n-grams models over hashed buckets describe the text wanted (documents labelled
good) and the raw corpus. A document's importance is the log ratio of its probabilities under
the two. Adding Gumbel noise to it and keeping the k largest sums draws k documents without
replacement, each in proportion to its importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassabok.llm.hashing import gram_hashes, texts, word_hashes
from kassabok.llm.staging import map_batches, staged

BUCKET_BITS = 14
# Labelled documents that the model of the wanted text is fitted on, at most.
TARGET_DOCS = 20_000
_BATCH_DOCS = 256
_BINS = 10_000


def _features(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the row of each."""
    words, offsets = word_hashes([d.lower() for d in docs])
    pairs, ends = gram_hashes(words, offsets, 2)
    rows = [np.repeat(np.arange(len(docs)), np.diff(o)) for o in (offsets, ends)]
    return (np.concatenate((words, pairs)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(rows)


def log_ratios(docs: DataFrame, wanted: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's share in the wanted documents (doc_id) to that in all."""
    size = 1 << BUCKET_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_DOCS):
                part = batch.slice(start, _BATCH_DOCS)
                buckets, rows = _features(texts(part, "text"))
                raw += np.bincount(buckets, minlength=size)
                good = part.column("good").is_valid().to_numpy(zero_copy_only=False)
                target += np.bincount(buckets[good[rows]], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"])

    marked = docs.select("doc_id", "text").join(F.broadcast(wanted.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left")
    counts = map_batches(marked, run, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    found = counts.toArrow()
    raw, target = np.ones(size), np.ones(size)
    bucket = found.column("bucket").to_numpy()
    raw[bucket] += found.column("raw").to_numpy()
    target[bucket] += found.column("target").to_numpy()
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def _kth(keys: DataFrame, k: int) -> tuple[float, int]:
    """The k-th row of keys (doc_id, key) by falling key, then rising doc_id.

    Histograms of falling width lead to it, so that no more than one bin is ever sorted."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    inside = keys
    while high > low:
        width = (high - low) / _BINS
        bins = inside.groupBy(F.least(F.floor((F.lit(high) - F.col("key")) / width), F.lit(_BINS - 1)).alias("bin"))
        for row in sorted(bins.agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()):
            if k <= row.n:
                break
            k -= row.n
        shrunk = (row.low, row.high) != (low, high)
        low, high = row.low, row.high
        inside = inside.where(F.col("key").between(low, high))
        if row.n <= _BINS or not shrunk:
            break
    row = inside.orderBy(F.desc("key"), "doc_id").offset(k - 1).first()
    return row.key, row.doc_id


def resample(docs: DataFrame, labels: DataFrame, *, share: float | None = None, target_docs: int = TARGET_DOCS, seed: int = 0) -> DataFrame:
    """Draw a share of the documents that resembles those labelled good.

    Takes doc_id (unique BIGINT) and text of docs, and doc_id, quality and toxic of labels; a
    document is good if quality is 1 and toxic is 0. `share` is the part of all documents to
    keep; by default the part of the labelled ones that is good. Returns one row per
    document: doc_id, log_weight, kept. The draw depends only on seed, doc_id and text. A null
    or empty text has weight 0 (as likely in either model). Without good labels all weights
    are 0 and the draw is uniform.
    """
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    wanted = labels.where(good).select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(target_docs)
    wanted = staged(wanted, "target-documents")
    ratios = log_ratios(docs, wanted) if not wanted.isEmpty() else np.zeros(1 << BUCKET_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_DOCS):
                part = batch.slice(start, _BATCH_DOCS)
                buckets, rows = _features(texts(part, "text"))
                weight = np.bincount(rows, shared.value[buckets], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(weight)], ["doc_id", "log_weight"])

    uniform = (F.xxhash64("doc_id", F.lit(seed)) / F.lit(2.0**64)) + 0.5 + 2.0**-55
    weighted = map_batches(docs.select("doc_id", "text"), run, "doc_id long, log_weight double")
    noisy = staged(weighted.withColumn("key", F.col("log_weight") - F.log(-F.log(F.least(uniform, F.lit(1 - 2.0**-53))))), "importance")
    if share is None:
        share = labels.agg(F.avg(F.coalesce(good, F.lit(False)).cast("double"))).first()[0] or 1.0
    k = round(share * noisy.count())
    if not k:
        return noisy.select("doc_id", "log_weight", F.lit(False).alias("kept"))
    key, doc_id = _kth(noisy.select("doc_id", "key"), k)
    kept = (F.col("key") > key) | ((F.col("key") == key) & (F.col("doc_id") <= doc_id))
    return noisy.select("doc_id", "log_weight", kept.alias("kept"))
