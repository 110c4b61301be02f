"""Row-level validation of an input batch against the ledger schema's declared rules: each
check returns the batch with a `violations` array (empty means the row passes), so checks
compose and a caller decides whether one bad row rejects the row or the whole batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassabok.functions.dates import parse_iso_day
from kassabok.functions.money import rounded_size, stored_amount
from kassabok.functions.prefix import OPENING_ORDER
from kassabok.functions.text import match_key, too_long

VIOLATIONS = "violations"

# Longest text each column may hold, in code points, per table.
TEXT_LIMITS = {
    "users": {"name": 100, "email": 100},
    "categories": {"name": 50},
    "transactions": {"description": 255},
}


def _add(df: DataFrame, flags: Sequence[Column]) -> DataFrame:
    """Append the non-null labels in flags to the violations array (creating it if needed)."""
    current = F.col(VIOLATIONS) if VIOLATIONS in df.columns else F.array().cast("array<string>")
    return df.withColumn(VIOLATIONS, F.concat(current, F.array_compact(F.array(*flags))))


def first_reason(reasons: Mapping[str, str]) -> Column:
    """Reason of the first violation in `reasons` (violation to reason) that a row has, else null."""
    return F.coalesce(*[F.when(F.array_contains(VIOLATIONS, v), F.lit(reason)) for v, reason in reasons.items()])


def check_required(batch: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Flag nulls in required columns (`<col>_missing`); empty strings pass."""
    return _add(batch, [F.when(F.col(c).isNull(), F.lit(f"{c}_missing")) for c in cols])


def check_unique(batch: DataFrame, existing: DataFrame | None, key: str, order_col: str, ignore_case: bool = False) -> DataFrame:
    """Flag `<key>_taken` when the key already exists, or repeats an earlier row of the batch
    (by order_col) that has no other violation; null keys never collide. With ignore_case
    the key compares ignoring case and accents (for emails)."""
    value = match_key(F.col(key)) if ignore_case else F.col(key)
    keyed = batch.withColumn("_uk", value)
    clean = F.size(F.col(VIOLATIONS)) == 0 if VIOLATIONS in batch.columns else F.lit(True)
    claims = keyed.where(clean).select("_uk", F.col(order_col).alias("_first"))
    if existing is not None:
        # Stored rows come before every row of the batch.
        claims = claims.unionByName(existing.select(value.alias("_uk"), F.lit(OPENING_ORDER).cast("long").alias("_first")))
    holders = claims.where(F.col("_uk").isNotNull()).groupBy("_uk").agg(F.min("_first").alias("_first"))
    checked = keyed.join(holders, "_uk", "left")
    return _add(checked, [F.when(F.col(order_col) > F.col("_first"), F.lit(f"{key}_taken"))]).drop("_uk", "_first")


def check_references(batch: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Flag `<key>_unknown` when a non-null key has no row in parent.

    The plain key column is joined: only then can Spark split the join on a busy key. A key
    that parent repeats also repeats the row, so callers drop repeated rows afterwards."""
    keys = parent.select(key, F.lit(True).alias("_ref"))
    joined = batch.join(keys, key, "left")
    flag = F.when(F.col(key).isNotNull() & F.col("_ref").isNull(), F.lit(f"{key}_unknown"))
    return _add(joined, [flag]).drop("_ref")


def conform_types(batch: DataFrame, table: str) -> DataFrame:
    """Cast typed client input to the stored types: ids to BIGINT, a `date` text (exactly
    YYYY-MM-DD) to DATE, an `amount` to cents; flag `<col>_invalid` where a value does not
    convert, and `<col>_too_long` for texts beyond the table's limits."""
    types = dict(batch.dtypes)
    converted = {c: F.col(c).try_cast("bigint") for c in batch.columns if (c.endswith("_id") or c == "seq") and types[c] != "bigint"}
    if types.get("date") == "string":
        converted["date"] = parse_iso_day(F.col("date"))
    if types.get("amount") in ("double", "float"):
        size = stored_amount(rounded_size(F.col("amount")))
        converted["amount"] = F.when(F.col("amount") < 0, -size).otherwise(size).cast("decimal(10,2)")
    # Each value is converted once, beside the input that its flag needs.
    out = batch.withColumns({f"_conv_{c}": value for c, value in converted.items()}) if converted else batch
    invalid = [F.when(F.col(c).isNotNull() & F.col(f"_conv_{c}").isNull(), F.lit(f"{c}_invalid")) for c in converted]
    limits = {c: limit for c, limit in TEXT_LIMITS[table].items() if c in batch.columns}
    out = _add(out, invalid + [F.when(too_long(F.col(c), limit), F.lit(f"{c}_too_long")) for c, limit in limits.items()])
    return out.withColumns({c: F.col(f"_conv_{c}") for c in converted}).drop(*[f"_conv_{c}" for c in converted]) if converted else out
