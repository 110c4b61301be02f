"""Byte-level BPE over any length of text, as a tree of mergeable parts.

Encodings form a monoid: those of two neighbouring texts combine into the encoding of their
concatenation. A text is encoded in halves, down to short leaves. Where two halves meet, a
window of text around the seam is encoded anew. The window grows to both sides until it ends
at white space that follows another character. No match of the split pattern runs across such
a place, and the pattern never looks back, so a token starts there whatever surrounds it, and
all tokens outside the window are final. Decoding is the concatenation of the decoded parts.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from kassabok.llm.staging import map_batches

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters encoded in one go.
LEAF_CHARS = 1024
_NEXT_CUT = regex.compile(r"(?<=\S)\s")
_LAST_CUT = regex.compile(r"(?r)(?<=\S)\s")


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one rank table and the split pattern above."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.leaf_chars = leaf_chars
        self._leaf = tiktoken.Encoding("leaf", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self._leaf(text)
        half = len(text) // 2
        return self._join(self.encode(text[:half]), self.encode(text[half:]), text, half)

    def _join(self, left: list[int], right: list[int], text: str, seam: int) -> list[int]:
        """Tokens of text from those of text[:seam] and text[seam:]."""
        before, after = _LAST_CUT.search(text, 0, seam + 1), _NEXT_CUT.search(text, seam)
        start = before.start() if before else 0
        end = after.start() if after else len(text)
        keep = len(left) - self._spanning(reversed(left), text[start:seam])
        skip = self._spanning(right, text[seam:end])
        return left[:keep] + self._leaf(text[start:end]) + right[skip:]

    def _spanning(self, ids, text: str) -> int:
        """How many of the first ids make up the bytes of text."""
        size, n = len(text.encode()), 0
        for token in ids if size else ():
            size -= len(self.tokens[token])
            n += 1
            if size <= 0:
                break
        return n

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _vocabulary(path: str | None) -> dict[bytes, int]:
    return read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode(docs: DataFrame, vocabulary: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Token ids of every whole text: columns doc_id, those named in keep, ids. Rows stay in
    their order. A null text counts as empty.

    `vocabulary` is the path of a rank file on the driver; by default the 50k byte-level
    table in the folder TOKENIZER_DIR names.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_vocabulary(vocabulary))
    kinds = dict(docs.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [coder.encode(text or "") for text in part.column("text").to_pylist()]
                kept = [part.column(name) for name in ("doc_id", *keep)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.list_(pa.int32()))], ["doc_id", *keep, "ids"])

    columns = ["doc_id long", *(f"{name} {kinds[name]}" for name in keep), "ids array<int>"]
    return map_batches(docs.select("doc_id", *keep, "text"), run, ", ".join(columns))


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Bytes of every token sequence: columns doc_id, decoded. No or null ids give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                decoded = [coder.decode(ids or []) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(decoded, pa.binary())], ["doc_id", "decoded"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, decoded binary")


def round_trip_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every whole text and return digests of both sides.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one space) and
    decoded_sha256 (of the decoded bytes), so that tokens can be compared without storing
    them. A null text counts as empty; an empty table gives an empty result.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(ranks.value)
        decimal = [str(rank) for rank in range(len(coder.tokens))]
        for batch in batches:
            sizes, of_ids, of_bytes = [], [], []
            for text in batch.column("text"):
                ids = coder.encode(text.as_py() or "")
                sizes.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return map_batches(
        docs.select("doc_id", "text"), run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
