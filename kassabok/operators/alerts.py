"""The warning log: newest warnings, counts per month, reconciliation against a recompute,
and which category names push accounts below zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassabok.functions.money import WARNING_PREFIX
from kassabok.functions.text import match_key
from kassabok.operators.balances import negative_balance_warnings, running_balance

# A stored message that carries a readable balance: the prefix, then an optionally signed
# decimal number with at most two decimals.
_MESSAGE_NUMBER = "^" + WARNING_PREFIX + r"([+-]?[0-9]+(\.[0-9]{1,2})?)\z"


def latest_warnings(warnings: DataFrame, n: int = 50) -> DataFrame:
    """The n newest warnings by created_at (nulls last), ties by larger warning_id first.
    Planned as a top-k (TakeOrderedAndProject): each task keeps n rows, no full sort."""
    return warnings.orderBy(F.col("created_at").desc_nulls_last(), F.col("warning_id").desc_nulls_last()).limit(n)


def utc_field(ts, field: str, session_tz: str):
    """Year or month of a timestamp in UTC whatever the session time zone."""
    wall = F.to_utc_timestamp(ts, session_tz) if session_tz.upper() not in ("UTC", "Z", "GMT", "ETC/UTC") else ts
    return F.year(wall) if field == "year" else F.month(wall)


def warning_counts_by_user_month(warnings: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Stored warnings per user and UTC calendar month of creation, with the lowest balance
    found in well-formed messages (null when none is readable)."""
    number = F.regexp_extract(F.col("message"), _MESSAGE_NUMBER, 1)
    parsed = F.when(F.col("message").rlike(_MESSAGE_NUMBER), number.try_cast("decimal(20,2)"))
    return (
        warnings.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(
            "user_id",
            utc_field(F.col("created_at"), "year", session_tz).alias("year"),
            utc_field(F.col("created_at"), "month", session_tz).alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("warnings"), F.min(parsed).alias("lowest_balance"))
    )


def warnings_reconciliation(warnings: DataFrame, tx: DataFrame, **kwargs) -> DataFrame:
    """Every disagreement between the stored log and the log recomputed from the ledger:
    'missing' (expected, none stored), 'extra' (stored, not expected) or 'mismatch' (a stored
    row differs in user_id or message)."""
    expected = negative_balance_warnings(tx, **kwargs).select(
        "tx_id", F.col("user_id").alias("e_user"), F.col("message").alias("expected_message")
    )
    # All stored rows of a transaction are as expected when the smallest and the largest are.
    row = F.struct("user_id", "message")
    stored = warnings.where(F.col("tx_id").isNotNull()).groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("stored_count"), F.min(row).alias("_low"), F.max(row).alias("_high")
    )
    wanted = F.struct(F.col("e_user").alias("user_id"), F.col("expected_message").alias("message"))
    both = expected.join(stored, "tx_id", "full_outer").withColumn(
        "_differs", ~(F.col("_low").eqNullSafe(wanted) & F.col("_high").eqNullSafe(wanted))
    )
    status = (
        F.when(F.col("stored_count").isNull(), F.lit("missing"))
        .when(F.col("expected_message").isNull(), F.lit("extra"))
        .when(F.col("_differs"), F.lit("mismatch"))
    )
    return (
        both.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("tx_id", "status", "expected_message", F.coalesce(F.col("stored_count"), F.lit(0)).alias("stored_count"))
    )


def warnings_by_category_name(tx: DataFrame, categories: DataFrame, **kwargs) -> DataFrame:
    """Per category name group (ignoring case and accents, across users), how many recomputed
    warnings fell on it, for how many users, and how many of them were income rows."""
    per_tx = running_balance(tx, carry=("category_id",), **kwargs).where(F.col("balance") < 0)
    # Pre-aggregate per (user, category) before the join so the dimension join sees few rows.
    per_cat = per_tx.groupBy("user_id", "category_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("amount") >= 0, 1).otherwise(0)).alias("inc")
    )
    named = per_cat.join(categories.select("category_id", "name"), "category_id")
    per_user = named.groupBy(match_key(F.col("name")).alias("_k"), "user_id").agg(
        F.min("name").alias("category"), F.sum("n").alias("n"), F.sum("inc").alias("inc")
    )
    return per_user.groupBy("_k").agg(
        F.min("category").alias("category"),
        F.sum("n").cast("long").alias("warnings"),
        F.count(F.lit(1)).alias("users"),
        F.sum("inc").cast("long").alias("income_warnings"),
    ).drop("_k")
