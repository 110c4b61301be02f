"""Removal of long word sequences that occur more than once, found by recompression.

Rounds of recompression rename a text into ever fewer, longer symbols: first runs of one word,
then pairs of neighbours whose names fall on opposite sides of a coin that the round flips for
each name. Names are hashes of what they stand for, so every task gives the same name to the
same content, and a passage that occurs twice has the same symbols inside it both times. Only
symbols near its ends may differ, as they can depend on the surrounding words; each symbol
carries the range of words that it depends on.

A window of words can thus only be repeated if every symbol that depends on nothing outside it
is repeated. That leaves few windows besides the real repeats. Those are counted exactly, by
the hash of all their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassabok.llm import bitmap
from kassabok.llm.hashing import mix, powers, texts, word_hashes
from kassabok.llm.staging import map_batches, staged

ROUNDS = 6
# log2 of the bitmap that holds the repeated symbols (8 MB).
SYMBOL_BITS = 26
_BATCH_DOCS = 128
_LEFT, _RIGHT, _RUN = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB), np.uint64(0x8EBC6AF09C88C6E3)
_STEP = 0xD1342543DE82EF95
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def symbols(words: np.ndarray, offsets: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols left after all rounds, and the words low:high each depends on.

    A symbol at the edge of a document depends on the edge, so its range ends one word beyond.
    """
    if not len(words):
        return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    new = np.concatenate(([True], (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])))
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(words))
    name = np.where(end - start > 1, mix(words[start] + (end - start).astype(np.uint64) * _RUN), words[start])
    doc, low, high = doc[start], start - 1, end + 1
    for r in range(rounds):
        side = name >> np.uint64(r) & np.uint64(1)
        together = doc[1:] == doc[:-1]
        pair = together & (side[:-1] < side[1:])
        paired = np.append(pair, False)
        second = np.insert(pair, 0, False)
        # A symbol left alone depends on the neighbour that it might have joined.
        ahead = np.append(together & (side[:-1] == 0), False)
        behind = np.insert(together & (side[1:] == 1), 0, False) & ~second
        high = np.where(ahead, np.append(high[1:], 0), high)
        low = np.where(behind, np.insert(low[:-1], 0, 0), low)
        joined = name * _LEFT + np.append(name[1:], np.uint64(0)) * _RIGHT
        name = np.where(paired, mix(joined), name)
        name, doc, low, high = (x[~second] for x in (name, doc, low, high))
    return name, low, high


def _candidates(words: np.ndarray, offsets: np.ndarray, repeated: np.ndarray, length: int) -> np.ndarray:
    """First words of the windows whose own symbols are all in the bitmap `repeated`."""
    name, low, high = symbols(words, offsets)
    once = (high - low <= length) & ~bitmap.holds(repeated, name)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, np.maximum(high[once] - length, 0), 1)
    np.add.at(change, low[once] + 1, -1)
    inside = np.zeros(len(words) + 1, np.int64)
    lengths = np.diff(offsets)
    fits = lengths >= length
    np.add.at(inside, offsets[:-1][fits], 1)
    np.add.at(inside, offsets[1:][fits] - length + 1, -1)
    return np.flatnonzero((np.cumsum(inside)[:-1] > 0) & (np.cumsum(change)[:-1] == 0))


def _windows(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each position."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(_STEP, len(words)), dtype=np.uint64)))
    return mix((total[at + length] - total[at]) * powers(_STEP_BACK, len(words))[at])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_DOCS):
            part = batch.slice(start, _BATCH_DOCS)
            docs = texts(part, "text")
            yield part, docs, *word_hashes(docs)


def _repeated_symbols(docs: DataFrame, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words, offsets in _parts(batches):
            name, low, high = symbols(words, offsets)
            names, n = np.unique(name[high - low <= length], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], ["name", "n"])

    names = map_batches(docs.select("text"), run, "name long, n long")
    return bitmap.build(names.groupBy("name").agg(F.sum("n").alias("n")).where("n > 1").select("name"), SYMBOL_BITS)


def _single_windows(docs: DataFrame, repeated, length: int) -> DataFrame:
    """Candidate windows that occur once after all: doc_id and the positions of their first words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, words, offsets in _parts(batches):
            at = _candidates(words, offsets, repeated.value, length)
            row = np.searchsorted(offsets, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_windows(words, at, length).view(np.int64)),
                    part.column("doc_id").take(pa.array(row)), pa.array((at - offsets[row]).astype(np.int32)),
                ],
                ["window", "doc_id", "at"],
            )

    found = map_batches(docs.select("doc_id", "text"), run, "window long, doc_id long, at int")
    # A window with one occurrence is that occurrence, so nothing has to be joined back.
    once = found.groupBy("window").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("at").alias("at")).where("n = 1")
    return once.groupBy("doc_id").agg(F.collect_list("at").alias("single"))


def remove_long_repeats(docs: DataFrame, *, length: int = 35) -> DataFrame:
    """Remove each word covered by a window of `length` words that also starts elsewhere.

    Takes doc_id (unique BIGINT) and text; other columns are ignored. Words are compared
    unchanged. All occurrences go, in the same document or others, and windows are judged on
    the input. Returns one row per document: doc_id, n_words, n_removed, and kept, the other
    words joined by one space. A null text has no words.
    """
    repeated = _repeated_symbols(docs, length)
    single = staged(_single_windows(docs, repeated, length), "single-windows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, bodies, words, offsets in _parts(batches):
            starts = np.zeros(len(words) + 1, np.int64)
            starts[_candidates(words, offsets, repeated.value, length)] = 1
            for row, own in enumerate(part.column("single").to_pylist()):
                if own:
                    starts[offsets[row] + np.array(own)] = 0
            upto = np.cumsum(np.insert(starts, 0, 0))
            at = np.arange(len(words))
            gone = upto[at + 1] > upto[np.maximum(at + 1 - length, 0)]
            removed = np.add.reduceat(np.append(gone, False), offsets[:-1]) * (np.diff(offsets) > 0) if len(bodies) else []
            kept = []
            for row, text in enumerate(bodies):
                found = text.split()
                if removed[row]:
                    found = [found[i] for i in np.flatnonzero(~gone[offsets[row] : offsets[row + 1]])]
                kept.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.asarray(removed, np.int64)),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    marked = docs.select("doc_id", "text").join(single.hint("shuffle_hash"), "doc_id", "left")
    return map_batches(marked, run, "doc_id long, n_words long, n_removed long, kept string")
