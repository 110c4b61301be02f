"""Balances in arrival order: the running balance after every transaction and what follows
from it (warnings, overdraft episodes, lowest points).

Arrival order is increasing tx_id, not booking date: a back-dated row counts when it
arrives. Every operator here goes through `running_balance`, whose window is cut into
blocks so one very busy account never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassabok.functions.money import as_balance, as_total, warning_message
from kassabok.functions.prefix import OPENING_ORDER, running_totals


def running_balance(
    tx: DataFrame,
    opening: DataFrame | None = None,
    order_col: str = "tx_id",
    carry: tuple[str, ...] = (),
    **kwargs,
) -> DataFrame:
    """Every transaction with its user's balance right after it, in arrival order.

    opening: optional (user_id, balance) rows added to every row of that user, default 0.00.
    It enters as one synthetic row per user ordered before all real rows, so no skewed
    join on user_id is needed. carry: extra transaction columns to keep.
    Output: tx_id, user_id, date, amount, balance DECIMAL(16,2), then the carried columns.
    """
    wide = "decimal(20,2)"
    rows = tx.select(
        "tx_id", "user_id", "date", F.col("amount").cast(wide).alias("amount"), *carry,
        F.col(order_col).alias("_ord"), F.lit(False).alias("_open"),
    )
    if opening is not None:
        opens = opening.select(
            F.lit(None).cast("long").alias("tx_id"),
            "user_id",
            F.lit(None).cast("date").alias("date"),
            F.col("balance").cast(wide).alias("amount"),
            *[F.lit(None).cast(tx.schema[c].dataType).alias(c) for c in carry],
            F.lit(OPENING_ORDER).cast("long").alias("_ord"),
            F.lit(True).alias("_open"),
        )
        rows = rows.unionByName(opens)
    out = running_totals(rows, ["user_id"], "_ord", sums={"balance": F.col("amount")}, **kwargs)
    if opening is not None:
        out = out.where(~F.col("_open"))
    return out.select(
        "tx_id", "user_id", "date", F.col("amount").cast("decimal(10,2)").alias("amount"),
        as_balance(F.col("balance")).alias("balance"), *carry,
    )


def negative_balance_warnings(tx: DataFrame, **kwargs) -> DataFrame:
    """One warning per transaction whose running balance ends below zero (0.00 does not warn),
    income included and whether or not the balance was already negative."""
    rb = running_balance(tx, **kwargs)
    return rb.where(F.col("balance") < 0).select(
        "tx_id", "user_id", "balance", warning_message(F.col("balance")).alias("message")
    )


def first_negative_transaction(tx: DataFrame, **kwargs) -> DataFrame:
    """Per user ever below zero, the first transaction (smallest tx_id) that took them there."""
    rb = running_balance(tx, **kwargs)
    first = (
        rb.where(F.col("balance") < 0)
        .groupBy("user_id")
        .agg(F.min(F.struct("tx_id", "date", "balance")).alias("f"))
    )
    return first.select("user_id", "f.tx_id", "f.date", "f.balance")


def lowest_balance_per_user(tx: DataFrame, **kwargs) -> DataFrame:
    """Per user, the lowest running balance and the smallest tx_id where it was reached."""
    rb = running_balance(tx, **kwargs)
    low = rb.groupBy("user_id").agg(F.min(F.struct("balance", "tx_id", "date")).alias("m"))
    return low.select("user_id", F.col("m.balance").alias("lowest_balance"), "m.tx_id", "m.date")


def overdraft_episodes(tx: DataFrame, **kwargs) -> DataFrame:
    """Maximal runs of a user's consecutive transactions whose running balance stays below zero.

    Each row gets the count of non-negative balances up to and including it; negative rows
    sharing that count form one run, so runs come from a group-by instead of a row-by-row
    scan. A run is closed when the user has a later transaction (which must be >= 0).
    """
    # Both running sums cover exactly the ledger's rows: count the scan once, so the second
    # pass does not compute the first just to count it.
    if kwargs.get("total_rows") is None:
        kwargs = {**kwargs, "total_rows": tx.count()}
    rb = running_balance(tx, **kwargs)
    marked = running_totals(
        rb.withColumn("_nonneg", F.when(F.col("balance") >= 0, 1).otherwise(0)),
        ["user_id"], "tx_id", sums={"_run": F.col("_nonneg")}, materialize=True, **kwargs,
    )
    episodes = (
        marked.where(F.col("balance") < 0)
        .groupBy("user_id", "_run")
        .agg(
            F.min("tx_id").alias("start_tx_id"),
            F.max("tx_id").alias("end_tx_id"),
            F.count(F.lit(1)).alias("tx_count"),
            F.min("balance").alias("lowest_balance"),
        )
    )
    last = tx.groupBy("user_id").agg(F.max("tx_id").alias("_last"))
    return episodes.join(last, "user_id", "left").select(
        "user_id", "start_tx_id", "end_tx_id", "tx_count", "lowest_balance",
        (F.col("end_tx_id") < F.col("_last")).alias("closed"),
    )


def overdrawn_users(tx: DataFrame, **kwargs) -> DataFrame:
    """Users whose all-time balance is below zero, with the first transaction of the run of
    negative balances that lasts to their latest transaction."""
    totals = tx.groupBy("user_id").agg(
        as_total(F.sum("amount")).alias("balance"),
        F.count(F.lit(1)).alias("tx_count"),
        F.max("tx_id").alias("last_tx_id"),
    ).where(F.col("balance") < 0)
    open_runs = overdraft_episodes(tx, **kwargs).where(~F.col("closed")).select(
        "user_id", F.col("start_tx_id").alias("negative_since_tx_id")
    )
    return totals.join(open_runs, "user_id", "left").select(
        "user_id", "balance", "tx_count", "last_tx_id", "negative_since_tx_id"
    )
