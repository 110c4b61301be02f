"""Fixed-size bitmaps of 64-bit hashes, to let scans skip rows that a join would drop.

A bitmap of 2**bits bits has the same size whatever the table holds, so it can be broadcast
at any scale. It never misses a value that was put in; a value that was not put in passes
with a chance equal to the share of set bits, so an exact step always follows.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 24


def build(hashes: DataFrame, bits: int = DEFAULT_BITS) -> Broadcast:
    """Broadcast a bitmap of the only column of `hashes` (well-mixed BIGINT hashes).

    Spark sets the bits with a grouped bit_or; the driver receives at most 2**bits / 64 words.
    """
    (name,) = hashes.columns
    slot = F.col(name).bitwiseAND(F.lit((1 << bits) - 1))
    words = (
        hashes.groupBy(F.shiftright(slot, 6).cast("int").alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, cast({name} & 63 as int)))").alias("ones"))
        .toArrow()
    )
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words.column("word").to_numpy()] = words.column("ones").to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been put into the bitmap."""
    slot = hashes.view(np.uint64) & np.uint64(len(table) * 64 - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
