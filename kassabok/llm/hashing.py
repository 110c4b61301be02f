"""64-bit hashes of words and word n-grams, computed with numpy for many texts at once.

A word is a run of bytes other than space and the control characters 0x09-0x0D. Equal words
and equal n-grams have equal hashes in every task, so tasks agree on names without
exchanging a dictionary. Two different ones share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\r\x0b\x0c"
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
_NEXT_SPACE = re.compile(rb"[ \t\n\r\x0b\x0c]")
# Bytes hashed in one numpy pass: bounds the arrays of a task to a few times 2 MB.
PACK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and grown on demand."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PACK_BYTES + 1024), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A string column as UTF-8 bytes; null counts as empty."""
    values = batch.column(column).cast(pa.large_binary()).to_pylist()
    return [v or b"" for v in values]


def _packs(docs: Sequence[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Documents in packs of about PACK_BYTES; longer ones are cut between words."""
    rows: list[int] = []
    parts: list[bytes] = []
    size = 0
    for row, text in enumerate(docs):
        start = 0
        while start < len(text):
            end = len(text)
            if end - start > PACK_BYTES and (cut := _NEXT_SPACE.search(text, start + PACK_BYTES)):
                end = cut.start()
            rows.append(row)
            parts.append(text[start:end])
            size += end - start
            start = end
            if size >= PACK_BYTES:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def word_hashes(docs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and offsets: document i has words offsets[i]:offsets[i+1]."""
    counts = np.zeros(len(docs), np.int64)
    found = [np.zeros(0, np.uint64)]
    for rows, parts in _packs(docs):
        data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
        space = _IS_SPACE[data]
        edges = np.flatnonzero(np.concatenate(([~space[0]], space[1:] != space[:-1])))
        starts, ends = edges[0::2], edges[1::2]
        total = data.astype(np.uint64)
        total += np.uint64(1)
        total *= powers(_BASE, len(data))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(total, dtype=np.uint64)))
        hashes = (total[ends] - total[starts]) * powers(_INVERSE, len(data))[starts]
        found.append(mix(hashes + (ends - starts).astype(np.uint64)))
        part_ends = np.cumsum([len(p) + 1 for p in parts])
        upto = np.searchsorted(starts, part_ends)
        np.add.at(counts, rows, np.diff(upto, prepend=0))
    return np.concatenate(found), np.concatenate(([0], np.cumsum(counts)))


def gram_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's n-word shingles in order, and their offsets (n <= 5).

    A document with fewer than n words has its whole word sequence as its only shingle; one
    without words has none.
    """
    lengths = np.diff(offsets)
    if len(words) >= n:
        size = len(words) - n + 1
        grams = words[:size] * _GRAM[0]
        for k in range(1, n):
            grams += words[k : k + size] * _GRAM[k]
        grams = mix(grams + np.uint64(n))
    else:
        grams = np.zeros(0, np.uint64)
    counts = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
    ends = np.concatenate(([0], np.cumsum(counts)))
    # Position in `grams` of each wanted shingle: its document's first word plus its rank.
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    out = np.zeros(ends[-1], np.uint64)
    whole = np.repeat(lengths >= n, counts)
    out[whole] = grams[at[whole]]
    for i in np.flatnonzero((lengths > 0) & (lengths < n)):
        few = words[offsets[i] : offsets[i + 1]]
        out[ends[i]] = mix((few * _GRAM[: len(few)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(few)))[0]
    return out, ends
