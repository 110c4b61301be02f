"""Running totals in arrival order, per key, that stay balanced when one key is huge.

A plain `sum(...).over(Window.partitionBy(key).orderBy(order))` sends every row of a key to
one task, so an account holding a third of the ledger would be one task holding a third of
the data. Here rows are cut into blocks instead:

* a key with at most `width` rows keeps all its rows in block 0;
* a key with more rows (a "hot" key) is cut by ranges of the order column, `width` order
  values per block, so no block holds more than `width` rows of one key;
* each block computes its own running total with a window partitioned by (key, block);
* the totals of earlier blocks of the same key are added as an offset: a running total
  over the per-(key, block) aggregate, computed recursively the same way.

`width` is at least `block_rows` and at least `rows / max_hot_keys`, which proves that the
broadcast list of hot keys has at most `max_hot_keys` entries. One sequence over all rows has no
such list and is cut into SEQUENCE_CUTS times as many blocks: a task gets several of them, and
were they as large as the task itself, a few together would fill its memory. Frames are RANGE frames on
the order column, so rows sharing an order value are peers and always see each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassabok.session import bound_tasks

DEFAULT_BLOCK_ROWS = 1 << 20
DEFAULT_MAX_HOT_KEYS = 100_000

# Blocks of a sequence without keys for each block of a hot key.
SEQUENCE_CUTS = 16

# Smallest block used for the per-block totals of a split: keeps the recursion shallow.
NESTED_BLOCK_ROWS = 1024

# Order value for a synthetic opening-balance row: before any real id, with room for the
# "minus one" of an exclusive frame without overflowing a BIGINT.
OPENING_ORDER = -(1 << 62)

_BLOCK = "_blk"


def block_width(rows: int, block_rows: int = DEFAULT_BLOCK_ROWS, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> int:
    """Order values per block: at least block_rows, at least rows / max_hot_keys (which
    bounds the hot-key list), and at least 2 so each recursion level shrinks the range."""
    return max(2, block_rows, -(-rows // max_hot_keys))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Mapping[str, Column] | None = None,
    maxes: Mapping[str, Column] | None = None,
    *,
    inclusive: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    total_rows: int | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Add running sums and maxima per key in order of the integral column `order`.

    For each row, `sums[name]` becomes the sum of the expression over the rows of the same
    key whose order is <= its own (inclusive) or < its own (not inclusive); `maxes` likewise
    with max. Nulls are skipped as in SQL; a value with no input rows is null. With no keys,
    the whole frame is one sequence (used for global ranks).

    A split reads `df` several times; pass materialize=True when `df` is itself costly (for
    example the output of another window) so it is checkpointed once first.
    """
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    keys = list(keys)
    rows = df.count() if total_rows is None else total_rows
    bound_tasks(df.sparkSession, rows)
    width = block_width(rows, block_rows, max_hot_keys)
    split = rows > width
    if split and materialize:
        df = df.checkpoint()
    if split and keys:
        hot = (
            df.groupBy(*keys).count().where(F.col("count") > width).select(*keys)
            .withColumn("_hot", F.lit(True)).checkpoint()
        )
        split = not hot.isEmpty()

    if not split:
        staged = df
    elif keys:
        staged = (
            df.join(F.broadcast(hot), keys, "left")
            .withColumn(
                _BLOCK,
                F.when(F.col("_hot"), F.floor(F.col(order) / width) + 1).otherwise(F.lit(0)).cast("long"),
            )
            .drop("_hot")
        )
    else:
        width = max(2, width // SEQUENCE_CUTS)
        staged = df.withColumn(_BLOCK, F.floor(F.col(order) / width).cast("long"))

    end = Window.currentRow if inclusive else -1
    # Without blocks, rows stay dealt by their keys alone, so a join on these moves none again.
    parts = [*keys, _BLOCK] if split else keys or [F.lit(0)]
    within = Window.partitionBy(*parts).orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, end)
    out = staged
    for name, expr in sums.items():
        out = out.withColumn(f"_in_{name}", F.sum(expr).over(within))
    for name, expr in maxes.items():
        out = out.withColumn(f"_in_{name}", F.max(expr).over(within))

    if split:
        blocks = staged.where(F.col(_BLOCK) != 0) if keys else staged
        block_aggs = [F.sum(e).alias(f"_bt_{n}") for n, e in sums.items()]
        block_aggs += [F.max(e).alias(f"_bt_{n}") for n, e in maxes.items()]
        # One row per (hot key, block), written to the checkpoint folder: it is read several
        # times below and cutting its lineage keeps each recursion level's plan small.
        per_block = blocks.groupBy(*keys, _BLOCK).agg(*block_aggs).withColumnRenamed(_BLOCK, "_ob").checkpoint()
        # Totals of the earlier blocks of the same key are themselves a running total, over
        # one row per block: computed by the same block-wise method, so no window ever holds
        # more than `width` rows however sparse the order values are. Each level divides the
        # order range by the block width, so the recursion is a few levels deep at most.
        offsets = running_totals(
            per_block, keys, "_ob",
            sums={f"_o_{n}": F.col(f"_bt_{n}") for n in sums},
            maxes={f"_o_{n}": F.col(f"_bt_{n}") for n in maxes},
            inclusive=False, block_rows=max(block_rows, NESTED_BLOCK_ROWS), max_hot_keys=max_hot_keys,
        ).select(
            *keys, F.col("_ob").alias(_BLOCK),
            *[F.col(f"_o_{n}").alias(f"_off_{n}") for n in [*sums, *maxes]],
        )
        out = out.join(offsets, [*keys, _BLOCK], "left")
    else:
        for n in [*sums, *maxes]:
            out = out.withColumn(f"_off_{n}", F.lit(None))

    for n in sums:
        off, inn = F.col(f"_off_{n}"), F.col(f"_in_{n}")
        out = out.withColumn(
            n, F.when(off.isNull() & inn.isNull(), F.lit(None)).otherwise(F.coalesce(off, F.lit(0)) + F.coalesce(inn, F.lit(0)))
        )
    for n in maxes:
        out = out.withColumn(n, F.greatest(F.col(f"_off_{n}"), F.col(f"_in_{n}")))
    helper = [c for c in out.columns if c.startswith(("_in_", "_off_"))] + [_BLOCK]
    return out.drop(*helper)


def global_rank(df: DataFrame, order: str, name: str = "rank", **kwargs) -> DataFrame:
    """Rank rows 1, 2, 3, ... by a unique integral order column, spread over many tasks."""
    ranked = running_totals(df, [], order, sums={name: F.lit(1).cast("long")}, **kwargs)
    return ranked.withColumn(name, F.col(name).cast("long"))
