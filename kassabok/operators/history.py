"""Balances over time: the itemised statement by booking date, and month-end balances by
arrival beside those by booking date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassabok.functions.dates import month_index
from kassabok.functions.money import as_total
from kassabok.functions.prefix import running_totals
from kassabok.operators.balances import running_balance


def account_statement(
    tx: DataFrame, categories: DataFrame, user_id: int | None = None, year: int | None = None, month: int | None = None,
    **kwargs,
) -> DataFrame:
    """Every transaction with its category name and its user's balance by booking date, then
    tx_id. user_id, year and month choose the rows listed; the balance counts earlier rows too.

    The balance is the total of the user's earlier days plus a running total within the day, so
    a busy account is spread over its days, and a busy day over blocks. The total of earlier days
    sees one row for each day of a user."""
    if user_id is not None:
        tx = tx.where(F.col("user_id") == user_id)
    if year is not None and 1 <= year < dt.MAXYEAR:
        # Later years can't change a listed balance; this filter reaches the scan.
        tx = tx.where(F.col("date") < F.lit(dt.date(year + 1, 1, 1)))
    earlier = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    before = tx.groupBy("user_id", "date").agg(F.sum("amount").alias("_day")).withColumn("_before", F.sum("_day").over(earlier))
    rows = running_totals(tx, ["user_id", "date"], "tx_id", sums={"_within": F.col("amount")}, **kwargs)
    if year is not None:
        rows = rows.where(F.year("date") == year)
    if month is not None:
        rows = rows.where(F.month("date") == month)
    names = categories.select("category_id", F.col("name").alias("category"))
    return (
        rows.join(before.select("user_id", "date", "_before"), ["user_id", "date"]).join(names, "category_id", "left")
        .select(
            "tx_id", "user_id", "date", "category", "amount", "description",
            as_total(F.coalesce("_before", F.lit(0)) + F.col("_within")).alias("balance"),
        )
    )


def monthly_balance_history(tx: DataFrame, arrivals: DataFrame, **kwargs) -> DataFrame:
    """Per user and month, from the first arrival to the last: the balance of all that arrived
    by the month's end, of all that was dated by then, and how many of the month's arrivals
    left the user below zero. A transaction without an arrival day counts in every month's
    balance and warns in none.

    Rows are summed per user and month before the running sums, so those see a few rows per
    user, however busy the account."""
    arrived = running_balance(tx, **kwargs).join(arrivals.select("tx_id", "arrived_on"), "tx_id", "left")
    nothing = F.lit(0).cast("decimal(20,2)")
    # Month -1 lies before every real month.
    by_arrival = arrived.groupBy("user_id", F.coalesce(month_index(F.col("arrived_on")), F.lit(-1)).alias("mi")).agg(
        as_total(F.sum("amount")).alias("came"), F.count_if(F.col("balance") < 0).alias("warned")
    )
    by_date = tx.groupBy("user_id", month_index(F.col("date")).alias("mi")).agg(as_total(F.sum("amount")).alias("booked"))
    listed = (
        by_arrival.where("mi >= 0").groupBy("user_id").agg(F.min("mi").alias("first"), F.max("mi").alias("last"))
        .select("user_id", F.explode(F.sequence("first", "last")).alias("mi"), F.lit(True).alias("listed"))
    )
    months = (
        by_arrival.unionByName(by_date, allowMissingColumns=True).unionByName(listed, allowMissingColumns=True)
        .groupBy("user_id", "mi")
        .agg(*[F.coalesce(F.sum(c), nothing).alias(c) for c in ("came", "booked")],
             F.coalesce(F.sum("warned"), F.lit(0)).alias("warnings"), F.max("listed").alias("listed"))
    )
    upto = Window.partitionBy("user_id").orderBy("mi")
    return (
        months.withColumn("balance", as_total(F.sum("came").over(upto)))
        .withColumn("booked_balance", as_total(F.sum("booked").over(upto)))
        .where("listed")
        .select(
            "user_id", F.floor(F.col("mi") / 12).cast("int").alias("year"), (F.col("mi") % 12 + 1).cast("int").alias("month"),
            "balance", "booked_balance", "warnings",
        )
    )


def balance_as_known_on(tx: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Month-end balances by booking date as first known, and after each month whose late
    arrivals changed them: user_id, booked_until, known_on, balance.

    Both month ends run from the user's first to last month of arrival. A transaction without an
    arrival day was always known.

    Amounts are first added up per user, booking month and month of arrival. What counts on a
    month end that is also the day of knowledge has reached the later of its two months by then,
    so those balances are one running sum. An amount that arrives in a later month corrects the
    month ends in between: for each month of arrival, running sums over the booking months.
    The running sums see at most one row for each pair of months, however busy the account."""
    known = tx.join(arrivals.select("tx_id", "arrived_on"), "tx_id", "left")
    cells = known.groupBy("user_id", month_index(F.col("date")).alias("booked"), month_index(F.col("arrived_on")).alias("arrived")).agg(
        as_total(F.sum("amount")).alias("amount")
    )
    user = Window.partitionBy("user_id")
    first, last = F.min("arrived").over(user), F.max("arrived").over(user)
    cells = (
        cells.withColumns({"first": first, "last": last}).where(F.col("first").isNotNull())
        .withColumn("booked", F.greatest("booked", "first")).withColumn("arrived", F.coalesce("arrived", "first"))
        .where("booked <= last")
    )

    def until_next(rows: DataFrame, keys: list[str], end: F.Column) -> DataFrame:
        """The running sum of `amount` in every month from its row's up to the next row's."""
        line = Window.partitionBy(*keys).orderBy("month")
        months = F.sequence("month", F.lead("month", 1).over(line) - 1)
        rest = F.when(F.col("month") <= end, F.sequence("month", F.greatest("month", end)))
        return (
            rows.select("*", F.sum("amount").over(line).alias("sum"), F.coalesce(months, rest).alias("months"))
            .select(*keys, F.explode("months").alias("month"), as_total(F.col("sum")).alias("amount"))
        )

    # A row of nothing in the first month, so that every month has a balance.
    start = cells.select("user_id", F.col("first").alias("month"), "last", F.lit(0).cast("decimal(20,2)").alias("amount")).distinct()
    reached = cells.select("user_id", F.greatest("booked", "arrived").alias("month"), "last", "amount").unionByName(start)
    reached = reached.groupBy("user_id", "month", "last").agg(F.sum("amount").alias("amount"))
    at_once = until_next(reached, ["user_id"], F.col("last")).select("user_id", "month", F.col("month").alias("arrived"), "amount")

    late = cells.where("booked < arrived").groupBy("user_id", "arrived", F.col("booked").alias("month")).agg(F.sum("amount").alias("amount"))
    corrections = until_next(late, ["user_id", "arrived"], F.col("arrived") - 1).where("amount != 0").select("user_id", "month", "arrived", "amount")

    def month_end(index: str) -> F.Column:
        return F.last_day(F.make_date(F.floor(F.col(index) / 12).cast("int"), (F.col(index) % 12 + 1).cast("int"), F.lit(1)))

    return at_once.unionByName(corrections).select(
        "user_id", month_end("month").alias("booked_until"), month_end("arrived").alias("known_on"),
        as_total(F.sum("amount").over(Window.partitionBy("user_id", "month").orderBy("arrived"))).alias("balance"),
    )
