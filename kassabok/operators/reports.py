"""Reports over the ledger for all users at once: transaction listings, monthly and yearly
totals, balances, and the negative-transaction view.

Totals are exact DECIMAL sums. Date filters are half-open ranges so they reach the Parquet
scan. Category names are grouped with `match_key` (ignoring case and accents, not blanks)
and shown as the group's binary-smallest name. Joins to categories go through category_id
alone: a transaction may use another user's category.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassabok.functions.dates import as_date, in_range, month_range, year_range
from kassabok.functions.money import as_total, expense_part, income_part, zero
from kassabok.functions.text import match_key


def _for_user(df: DataFrame, user_id: int | None) -> DataFrame:
    return df if user_id is None else df.where(F.col("user_id") == F.lit(user_id))


def filter_period(tx: DataFrame, year: int | None, month: int | None = None, user_id: int | None = None) -> DataFrame:
    """Transactions of one year (and optionally one month and user) as a half-open date
    range, which reaches the Parquet scan. A null year, or a month outside 1..12, selects
    nothing."""
    if year is None or (month is not None and not 1 <= int(month) <= 12):
        return tx.where(F.lit(False))
    lo, hi = year_range(int(year)) if month is None else month_range(int(year), int(month))
    return _for_user(tx.where(in_range(F.col("date"), lo, hi)), user_id)


def user_category_ids(categories: DataFrame, user_id: int | None = None) -> DataFrame:
    """The category ids each user owns (one user, or all)."""
    return _for_user(categories, user_id).select("user_id", "category_id")


def transactions_report(tx: DataFrame, categories: DataFrame, user_id: int | None = None) -> DataFrame:
    """Transactions with their category's name, for one user or all; duplicates kept."""
    cats = categories.select("category_id", F.col("name").alias("category"))
    return _for_user(tx, user_id).join(cats, "category_id").select(
        "user_id", "date", "category", "amount", "description"
    )


def transactions_with_user_report(
    tx: DataFrame, users: DataFrame, categories: DataFrame, user_id: int | None = None
) -> DataFrame:
    """Transactions with the user's name and the category's name, for one user or all."""
    cats = categories.select("category_id", F.col("name").alias("category"))
    names = _for_user(users, user_id).select("user_id", F.col("name").alias("user_name"))
    return (
        _for_user(tx, user_id).join(names, "user_id").join(cats, "category_id")
        .select("user_id", "date", "user_name", "category", "amount", "description")
    )


def negative_transactions(tx: DataFrame) -> DataFrame:
    """All six columns of rows with an amount strictly below zero (0.00 is not negative)."""
    return tx.where(F.col("amount") < 0).select("tx_id", "user_id", "category_id", "date", "amount", "description")


def _named_totals(per_cat: DataFrame, categories: DataFrame, group: list[str], aggs: dict) -> DataFrame:
    """Join per-(user, category_id, ...) partial sums to category names and regroup by name."""
    named = per_cat.join(categories.select("category_id", "name"), "category_id")
    return named.groupBy(*group, match_key(F.col("name")).alias("_k")).agg(
        F.min("name").alias("category"), *[expr.alias(name) for name, expr in aggs.items()]
    ).drop("_k")


def monthly_category_totals(
    tx: DataFrame, categories: DataFrame, month: int | None, as_of=None, user_id: int | None = None
) -> DataFrame:
    """Signed total per user and category name for one month of as_of's year."""
    as_of = as_date(as_of or dt.date.today())
    rows = filter_period(tx, as_of.year, month if month is not None else 0)
    per_cat = _for_user(rows, user_id).groupBy("user_id", "category_id").agg(F.sum("amount").alias("s"))
    out = _named_totals(per_cat, categories, ["user_id"], {"total": as_total(F.sum("s"))})
    return out.select("user_id", "category", "total")


def yearly_income_expense_summary(tx: DataFrame, as_of=None, user_id: int | None = None) -> DataFrame:
    """Income and expense (both non-negative) per user and month of as_of's year."""
    as_of = as_date(as_of or dt.date.today())
    rows = filter_period(tx, as_of.year, None, user_id)
    return rows.groupBy("user_id", F.month("date").alias("month")).agg(
        as_total(F.sum(income_part(F.col("amount")))).alias("total_income"),
        as_total(F.sum(expense_part(F.col("amount")))).alias("total_expense"),
    )


def monthly_net_flow_all(tx: DataFrame) -> DataFrame:
    """Net flow and row count per user, year and month that has transactions."""
    return tx.groupBy("user_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        as_total(F.sum("amount")).alias("balance"), F.count(F.lit(1)).alias("tx_count")
    )


def monthly_balance(tx: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer each (user_id, month, year) request with that month's net flow, 0.00 when
    nothing matches. The result is DECIMAL(10,2); a larger sum raises under ANSI mode."""
    flows = tx.groupBy("user_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("amount").alias("_s")
    )
    joined = requests.join(flows, ["user_id", "year", "month"], "left")
    return joined.select(
        "request_id", "user_id", "month", "year",
        F.coalesce(F.col("_s"), zero("decimal(20,2)")).cast("decimal(10,2)").alias("balance"),
    )


def current_balance(users: DataFrame, tx: DataFrame) -> DataFrame:
    """All-time balance of every user, future-dated rows included; 0.00 without rows."""
    totals = tx.groupBy("user_id").agg(F.sum("amount").alias("_s"))
    return users.select("user_id").join(totals, "user_id", "left").select(
        "user_id", as_total(F.coalesce(F.col("_s"), zero())).alias("balance")
    )


def balance_as_of_date(users: DataFrame, tx: DataFrame, cutoff) -> DataFrame:
    """Every user's balance counting only transactions dated on or before cutoff."""
    cutoff = as_date(cutoff)
    totals = tx.where(F.col("date") <= F.lit(cutoff)).groupBy("user_id").agg(
        F.sum("amount").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return users.select("user_id").join(totals, "user_id", "left").select(
        "user_id",
        as_total(F.coalesce(F.col("_s"), zero())).alias("balance"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("tx_count"),
    )


def category_totals_all_months(tx: DataFrame, categories: DataFrame) -> DataFrame:
    """Signed totals per user, year, month and category name group, for all months at once."""
    per_cat = tx.groupBy("user_id", "category_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n")
    )
    out = _named_totals(
        per_cat, categories, ["user_id", "year", "month"],
        {"total": as_total(F.sum("s")), "tx_count": F.sum("n").cast("long")},
    )
    return out.select("user_id", "year", "month", "category", "total", "tx_count")


def spending_by_category_name(tx: DataFrame, categories: DataFrame) -> DataFrame:
    """Across all users, expense per category name group and month, with distinct users."""
    per_cat = tx.where(F.col("amount") < 0).groupBy(
        "user_id", "category_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n"))
    named = per_cat.join(categories.select("category_id", "name"), "category_id")
    # Two-level grouping: first per user, so counting users needs no distinct aggregate.
    per_user = named.groupBy("year", "month", match_key(F.col("name")).alias("_k"), "user_id").agg(
        F.min("name").alias("name"), F.sum("s").alias("s"), F.sum("n").alias("n")
    )
    return per_user.groupBy("year", "month", "_k").agg(
        F.min("name").alias("category"),
        as_total(-F.sum("s")).alias("expense"),
        F.count(F.lit(1)).alias("users"),
        F.sum("n").cast("long").alias("tx_count"),
    ).drop("_k")


def category_year_over_year(tx: DataFrame, categories: DataFrame, year: int) -> DataFrame:
    """Each user's expense per category name group in `year` against the year before. The
    name shown is the smallest among the group's rows of both years (any sign); groups with
    no expense in either year have no row."""
    lo, _ = year_range(year - 1)
    _, hi = year_range(year)
    per_cat = tx.where(in_range(F.col("date"), lo, hi)).groupBy(
        "user_id", "category_id", F.year("date").alias("y")
    ).agg(
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("s"),
        F.count(F.when(F.col("amount") < 0, F.lit(1))).alias("neg"),
    )
    named = per_cat.join(categories.select("category_id", "name"), "category_id")
    this = F.coalesce(F.sum(F.when(F.col("y") == year, -F.col("s"))), zero())
    prev = F.coalesce(F.sum(F.when(F.col("y") == year - 1, -F.col("s"))), zero())
    out = named.groupBy("user_id", match_key(F.col("name")).alias("_k")).agg(
        F.min("name").alias("category"), as_total(this).alias("expense_this"), as_total(prev).alias("expense_prev"),
        F.sum("neg").alias("_neg"),
    ).where(F.col("_neg") > 0)
    return out.select(
        "user_id", "category", "expense_this", "expense_prev",
        as_total(F.col("expense_this") - F.col("expense_prev")).alias("change"),
    )


def user_activity_summary(users: DataFrame, categories: DataFrame, tx: DataFrame) -> DataFrame:
    """One profile row per user: activity span, counts, income, expense, balance, and
    categories used (distinct ids in their transactions) and owned."""
    per_cat = tx.groupBy("user_id", "category_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("d0"), F.max("date").alias("d1"),
        F.sum(income_part(F.col("amount"))).alias("inc"), F.sum(expense_part(F.col("amount"))).alias("exp"),
    )
    per_user = per_cat.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("tx_count"), F.min("d0").alias("first_date"), F.max("d1").alias("last_date"),
        F.sum("inc").alias("inc"), F.sum("exp").alias("exp"),
        F.count("category_id").alias("categories_used"),
    )
    owned = categories.groupBy("user_id").agg(F.count(F.lit(1)).alias("categories_owned"))
    inc = as_total(F.coalesce(F.col("inc"), zero()))
    exp = as_total(F.coalesce(F.col("exp"), zero()))
    return (
        users.select("user_id").join(per_user, "user_id", "left").join(owned, "user_id", "left")
        .select(
            "user_id",
            F.coalesce(F.col("tx_count"), F.lit(0)).cast("long").alias("tx_count"),
            "first_date", "last_date",
            inc.alias("income"), exp.alias("expense"), as_total(inc - exp).alias("balance"),
            F.coalesce(F.col("categories_used"), F.lit(0)).cast("long").alias("categories_used"),
            F.coalesce(F.col("categories_owned"), F.lit(0)).cast("long").alias("categories_owned"),
        )
    )


def dormant_users(users: DataFrame, tx: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Users with no transaction dated in (as_of - days, as_of], with their last date on or
    before as_of, total row count and all-time balance."""
    as_of = as_date(as_of)
    window_start = as_of - dt.timedelta(days=days)
    date = F.col("date")
    stats = tx.groupBy("user_id").agg(
        F.sum(F.when((date > F.lit(window_start)) & (date <= F.lit(as_of)), 1).otherwise(0)).alias("_recent"),
        F.max(F.when(date <= F.lit(as_of), date)).alias("last_date"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("amount").alias("_s"),
    )
    return (
        users.select("user_id").join(stats, "user_id", "left")
        .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select(
            "user_id", "last_date",
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("tx_count"),
            as_total(F.coalesce(F.col("_s"), zero())).alias("balance"),
        )
    )


def future_dated_transactions(tx: DataFrame, as_of) -> DataFrame:
    """Transactions dated strictly after as_of, with how many days ahead they are."""
    as_of = as_date(as_of)
    return tx.where(F.col("date") > F.lit(as_of)).select(
        "tx_id", "user_id", "date", "amount", F.datediff(F.col("date"), F.lit(as_of)).alias("days_ahead")
    )
