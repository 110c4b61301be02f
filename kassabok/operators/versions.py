"""Differences between two versions of a ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassabok.sources import Ledger

# Neighbouring ids that are compared as a whole first.
RANGE_IDS = 1 << 12


def _compared_ranges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every id range and whether its rows are the same, by two independent hashes over all of them."""

    def digests(table: DataFrame, sign: int) -> DataFrame:
        rows = table.select("range", F.xxhash64("id", "row").alias("one"), F.xxhash64(F.lit(1), "row", "id").alias("two"))
        return rows.groupBy("range").agg(
            (F.count("*") * sign).alias("rows"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")
        )

    both = digests(old, 1).unionByName(digests(new, -1))
    same = (F.sum("rows") == 0) & (F.bit_xor("one") == 0) & (F.bit_xor("two") == 0)
    return both.groupBy("range").agg(same.alias("same"))


def table_diff(old: DataFrame, new: DataFrame, *, range_ids: int = RANGE_IDS) -> DataFrame:
    """Rows of two versions of a table that differ, by the id in its first column: id, change
    (added, removed or changed) and changed_columns, in alphabetical order.

    Two nulls are equal, and texts compare by code points. Where most id ranges are the same, only
    the others are joined row by row. To pick those, all rows have to move once more, so it isn't
    done where most ranges differ.
    """
    key, *columns = old.columns
    at = F.floor(F.col(key) / range_ids).alias("range")
    old, new = (table.select(F.col(key).alias("id"), at, F.struct(*columns).alias("row")) for table in (old, new))
    ranges = _compared_ranges(old, new).checkpoint()
    found = ranges.agg(F.count("*").alias("all"), F.count_if("same").alias("same")).first()
    if found["same"] * 2 > found["all"]:
        changed = ranges.where("NOT same").select("range")
        old, new = (table.join(changed, "range", "left_semi") for table in (old, new))
    before = old.select("id", F.col("row").alias("before"))
    after = new.select("id", F.col("row").alias("after"))
    differs = F.array_compact(F.array(*[
        F.when(~F.col("before")[name].eqNullSafe(F.col("after")[name]), F.lit(name)) for name in sorted(columns)
    ]))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return before.join(after, "id", "full").select("id", change.alias("change"), differs.alias("differs")).select(
        "id", "change", F.when(F.col("change") == "changed", F.col("differs")).otherwise(F.array().cast("array<string>")).alias("changed_columns")
    ).where("change != 'changed' OR size(changed_columns) > 0")


def ledger_diff(old: Ledger, new: Ledger) -> DataFrame:
    """`table_diff` of all four tables, with table_name: users, categories, transactions or
    warnings."""
    pairs = {
        "users": (old.users, new.users), "categories": (old.categories, new.categories),
        "transactions": (old.transactions, new.transactions), "warnings": (old.warnings, new.warnings),
    }
    return reduce(DataFrame.unionByName, [
        table_diff(*versions).select(F.lit(name).alias("table_name"), "id", "change", "changed_columns") for name, versions in pairs.items()
    ])
