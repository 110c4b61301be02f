"""Spelling variants: words that differ from a much commoner one by a single edit.

The vocabulary is searched with an FM-index in both directions. A word that is one edit away has
either the first or the second half of the wanted word unchanged. So each word is looked up twice:
from its start, where the first half must match exactly and one error is allowed after it, and
in the same way from its end. The index holds all words between delimiters; what is matched so
far is an interval of suffix ranks, and adding a character narrows it with two binary searches.
Words that start alike share their intervals, so the characters that may follow are listed once.

The sorted vocabulary is cut into ranges of bounded size, each indexed in a task of its own. A
word visits only the ranges that can hold its unchanged half.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassabok.llm.hashing import texts
from kassabok.llm.staging import map_batches, staged

# Letters A-Z, a-z and U+00C0 to U+00FF as UTF-8.
_RUNS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
MIN_LETTERS = 5
MIN_COUNT = 3
# A form must occur this many times as often as its variant.
COMMONER = 2
# Words in the index of one task, about.
RANGE_WORDS = 1 << 16
_QUERIES = 4096
_LAST = "\U0010ffff"


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each run of letters occurs in the column text, A-Z lower-cased: word, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in texts(batch, "text"):
                found.update(_RUNS.findall(text.lower()))
            kept = [(w.decode(), n) for w, n in found.items() if len(w) - w.count(b"\xc3") >= min_letters]
            yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], t) for i, t in enumerate((pa.string(), pa.int64()))], ["word", "n"])

    counted = map_batches(docs.select("text"), run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class _Index:
    """FM-index of distinct words, searched from their first character on."""

    def __init__(self, words: list[str]) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1)
        # Each word backwards, then a delimiter (0).
        symbols = np.frombuffer("".join(w[::-1] + "\0" for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.words, self.size = len(words), len(symbols)
        rank = symbols + len(words)
        rank[ends - 1] = np.arange(len(words))
        reach = 1
        while True:
            after = np.zeros_like(rank)
            after[:-reach] = rank[reach:] + 1
            key = rank * (max(int(rank.max()), self.size) + 2) + after
            order = np.argsort(key, kind="stable")
            steps = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
            rank = np.empty_like(rank)
            rank[order] = steps
            if steps[-1] == self.size - 1:
                break
            reach *= 2
        self.before = symbols[order - 1]
        self.keys = np.sort(self.before * (self.size + 1) + np.arange(self.size))
        self.starts = np.searchsorted(ends, order[self.keys[: self.words]], side="right")

    def narrowed(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after adding a character; the delimiter gives places in `starts`."""
        base = symbol * (self.size + 1)
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)

    def following(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval, the distinct characters that may follow, and their offsets."""
        pairs = np.unique(np.repeat(np.arange(len(low)), high - low) * (1 << 21) + self.before[_ranges(low, high - low)])
        pairs = pairs[pairs % (1 << 21) != 0]
        return pairs % (1 << 21), np.searchsorted(pairs, np.arange(len(low) + 1) * (1 << 21))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, count values each."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def one_edit_matches(words: list[str], queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) by number, where the word is the query with one character inserted,
    deleted or replaced behind the first exact[query] ones. Pairs may repeat."""
    index = _Index(words)
    found = [_search(index, queries[i : i + _QUERIES], exact[i : i + _QUERIES], i) for i in range(0, len(queries), _QUERIES)]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _search(index: _Index, queries: list[str], exact: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, queries), np.int64, len(queries))
    offsets = np.cumsum(lengths + 1) - lengths - 1
    symbols = np.frombuffer("".join(q + "\0" for q in queries).encode("utf-32-le"), np.uint32).astype(np.int64)

    query = np.arange(len(queries))
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), index.words)
    wrong: list[tuple[np.ndarray, ...]] = []
    at = 0
    while len(query):
        open_ = exact[query] <= at
        if open_.any():
            q, l, h = query[open_], low[open_], high[open_]
            inside = lengths[q] > at
            wrong.append((q[inside], np.full(inside.sum(), at + 1), l[inside], h[inside]))
            spans, span = np.unique(l * (index.size + 1) + h, return_inverse=True)
            nexts, upto = index.following(spans // (index.size + 1), spans % (index.size + 1))
            counts = np.diff(upto)[span]
            which = _ranges(upto[:-1][span], counts)
            q, l, h, symbol = np.repeat(q, counts), np.repeat(l, counts), np.repeat(h, counts), nexts[which]
            l, h = index.narrowed(symbol, l, h)
            wrong.append((q, np.full(len(q), at), l, h))
            other = (lengths[q] > at) & (symbol != symbols[offsets[q] + at])
            wrong.append((q[other], np.full(other.sum(), at + 1), l[other], h[other]))
        going = lengths[query] > at
        query, low, high = query[going], low[going], high[going]
        low, high = index.narrowed(symbols[offsets[query] + at], low, high)
        alive = low < high
        query, low, high = query[alive], low[alive], high[alive]
        at += 1

    query, at, low, high = (np.concatenate(part) for part in zip(*wrong, strict=True))
    pairs = []
    while len(query):
        symbol = symbols[offsets[query] + at]
        low, high = index.narrowed(symbol, low, high)
        alive = low < high
        done = alive & (symbol == 0)
        pairs.append((query[done] + first, index.starts[low[done]]))
        alive &= symbol != 0
        query, at, low, high = query[alive], at[alive] + 1, low[alive], high[alive]
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def _near_from(words: DataFrame, backwards: bool, ranges: int) -> DataFrame:
    """Pairs (word, near, near_n) whose first (backwards: second) half is the same."""
    spelled = F.reverse("word") if backwards else F.col("word")
    ranged = words.select(spelled.alias("spelled"), "n").repartitionByRange(ranges, "spelled")
    ranged = staged(ranged.withColumn("range", F.spark_partition_id()), "word-ranges")
    # One row per range: a few bytes for every RANGE_WORDS words.
    bounds = sorted(tuple(r) for r in ranged.groupBy("range").agg(F.min("spelled"), F.max("spelled")).collect())
    lows, highs = [b[1] for b in bounds], [b[2] for b in bounds]

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled, halves, places = [], [], []
            for word in batch.column("spelled").to_pylist():
                half = (len(word) + backwards) // 2
                for place in range(bisect_left(highs, word[:half]), bisect_right(lows, word[:half] + _LAST)):
                    spelled.append(word)
                    halves.append(half)
                    places.append(bounds[place][0])
            yield pa.RecordBatch.from_arrays([pa.array(spelled, pa.string()), pa.array(halves, pa.int32()), pa.array(places, pa.int32())], ["spelled", "half", "range"])

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(asked):
            return pd.DataFrame({"word": [], "near": [], "near_n": []})
        query, word = one_edit_matches(held["spelled"].tolist(), asked["spelled"].tolist(), asked["half"].to_numpy(np.int64))
        return pd.DataFrame({"word": asked["spelled"].to_numpy()[query], "near": held["spelled"].to_numpy()[word], "near_n": held["n"].to_numpy()[word]})

    asked = map_batches(ranged.select("spelled"), visits, "spelled string, half int, range int")
    near = ranged.groupBy("range").cogroup(asked.groupBy("range")).applyInPandas(search, "word string, near string, near_n long")
    return near.select(F.reverse("word").alias("word"), F.reverse("near").alias("near"), "near_n") if backwards else near


def near_words(words: DataFrame, range_words: int = RANGE_WORDS) -> DataFrame:
    """All pairs of words that differ by one edit, both ways round: word, near, near_n."""
    ranges = -(-max(words.count(), 1) // range_words)
    return _near_from(words, False, ranges).unionByName(_near_from(words, True, ranges)).distinct()


def group_variants(words: DataFrame, range_words: int = RANGE_WORDS) -> DataFrame:
    """Find each word's commoner form.

    Takes distinct words (word, n); other columns are ignored. Returns one row per word: word,
    form (the most frequent word one edit away, the first in code-point order of equally
    frequent ones, if it occurs at least twice as often; else null), root (the last word when
    following forms; the word itself without a form), n, n_near (words one edit away) and form_n.
    """
    words = staged(words.select("word", "n").where("word is not null"), "vocabulary")
    best = near_words(words, range_words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= COMMONER * F.col("n")
    rows = staged(
        words.join(best, "word", "left").select(
            "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each step doubles the forms followed at once. Counts double along them, so few steps do.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = staged(roots.join(further, "root", "left"), "word-roots")
        roots = followed.select("word", F.coalesce("further", "root").alias("root"))
        if followed.where("further is not null").isEmpty():
            break
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Variants among all words of at least 5 letters that occur 3 times or more in the texts.

    Takes a column text; others are ignored. A null or empty text has no words."""
    return group_variants(count_words(docs))
