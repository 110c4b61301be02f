"""Language identification with bit-sliced Bloom filters of character trigrams.

Training counts letter trigrams per language over all labelled rows and puts the ones usual
in a language into that language's Bloom filter. The filters of all languages are sliced by
position: each slot is one integer whose bit l belongs to language l, so two look-ups and an
AND return every language that contains a trigram. A text's language is the one whose filter
holds the largest share of its trigrams, after taking off the share that the fill of the
filter would match by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassabok.llm.hashing import mix
from kassabok.llm.staging import map_batches

SLOT_BITS = 19
# A trigram belongs to a language if it makes up this share of the language's trigrams ...
MIN_SHARE = 1e-5
# ... and at least this part of its share in the language where it is most common.
MIN_RATIO = 0.05
UNKNOWN = "und"
_PACK_CHARS = 1 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """languages[l] owns bit l % 64 of column l // 64 of slots; chance[l] is the share of
    random trigrams its filter matches."""

    languages: tuple[str, ...]
    slots: np.ndarray
    chance: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _trigrams(values: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the trigrams of each text's lower-cased words, word edges included, and the
    offsets of each text in them. A text without letters has none."""
    lowered = [(v or "").lower() for v in values]
    lengths = np.array([len(v) + 2 for v in lowered])
    points = np.frombuffer(("  ".join(lowered) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, 0).astype(np.uint64)
    codes = (points[:-2] << np.uint64(42)) | (points[1:-1] << np.uint64(21)) | points[2:]
    wanted = letter[1:-1]
    ends = np.concatenate(([0], np.cumsum(wanted)))
    # The trigram around character i of the joined texts is number i - 1.
    return codes[wanted], ends[np.clip(np.concatenate(([0], np.cumsum(lengths))) - 1, 0, len(wanted))]


def _packs(column: pa.Array) -> Iterator[pa.Array]:
    """Slices of a string column of about _PACK_CHARS characters, at least one row each."""
    upto = np.cumsum(pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        base = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, base + _PACK_CHARS)))
        yield column.slice(start, end - start)
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            for part in _packs(own):
                codes, n = np.unique(_trigrams(part.to_pylist())[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"],
                )


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter positions of each trigram."""
    hashes = mix(codes)
    return hashes >> np.uint64(64 - SLOT_BITS), hashes & np.uint64((1 << SLOT_BITS) - 1)


def train(labelled: DataFrame) -> LanguageFilters:
    """Learn the filters from rows with text and lang; rows without either are ignored.

    Every row is counted, in Spark. The driver receives only the trigrams above MIN_SHARE:
    at most 1 / MIN_SHARE for each language.
    """
    counts = (
        map_batches(labelled.where("text is not null and lang is not null").select("lang", "text"), _count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    usual = counts.select("lang", "gram", share.alias("share")).where(F.col("share") >= MIN_SHARE).toArrow()
    names, lang = np.unique(usual.column("lang").to_pylist() or np.zeros(0, str), return_inverse=True)
    gram, share = usual.column("gram").to_numpy().view(np.uint64), usual.column("share").to_numpy()
    order, where = np.unique(gram, return_inverse=True)
    top = np.zeros(len(order))
    np.maximum.at(top, where, share)
    chosen = share >= MIN_RATIO * top[where]
    slots = np.zeros((1 << SLOT_BITS, max(1, -(-len(names) // 64))), np.uint64)
    for at in _slots(gram[chosen]):
        np.bitwise_or.at(slots, (at, lang[chosen] // 64), np.uint64(1) << (lang[chosen] % 64).astype(np.uint64))
    fill = [(slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(names))]
    return LanguageFilters(tuple(map(str, names)), slots, np.array(fill) ** 2)


def _predict(filters: LanguageFilters, values: list[str | None]) -> tuple[list[str], np.ndarray]:
    codes, offsets = _trigrams(values)
    total = np.diff(offsets)
    one, two = _slots(codes)
    share = np.zeros((max(1, len(filters.languages)), len(values)))
    for i in range(len(filters.languages)):
        bit = np.uint64(i % 64)
        hit = filters.slots[one, i // 64] & filters.slots[two, i // 64]
        upto = np.concatenate(([0], np.cumsum(hit >> bit & np.uint64(1), dtype=np.int64)))
        found = (upto[offsets[1:]] - upto[offsets[:-1]]) / np.maximum(total, 1)
        share[i] = np.clip((found - filters.chance[i]) / max(1 - filters.chance[i], 1e-9), 0, 1)
    best = share.argmax(axis=0)
    known = (total > 0) & bool(filters.languages)
    names = [filters.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
    return names, np.where(known, share.max(axis=0), 0.0)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add lang_pred and score to docs, from the column text alone.

    lang_pred is a learned language, or 'und' (score 0) if the text is null or has no letter,
    or if nothing was learned. score is the corrected share of the text's trigrams that the
    language contains. Ties go to the alphabetically first language. Columns of docs named
    lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for part in _packs(batch.column("text")):
                got, score = _predict(shared.value, part.to_pylist())
                names += got
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                [*batch.schema.names, "lang_pred", "score"],
            )

    return map_batches(docs, run, f"{schema}, lang_pred string, score double")
