"""Jobs for trends and forward-looking views: changes of spending level, expense forecast,
overdraft risk and category suggestions for submitted transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kassabok.operators import insights, levels
from kassabok.sources import load_ledger, read_table

# Forecasts and risk scores look at the month after this date.
INSIGHT_AS_OF = dt.date(2025, 12, 31)


def forecast_monthly_expense(spark: SparkSession, root: str, as_of=INSIGHT_AS_OF) -> DataFrame:
    lg = load_ledger(spark, root)
    return insights.forecast_monthly_expense(lg.transactions, lg.categories, as_of)


def overdraft_risk_next_month(spark: SparkSession, root: str, as_of=INSIGHT_AS_OF) -> DataFrame:
    lg = load_ledger(spark, root)
    return insights.overdraft_risk_next_month(lg.transactions, lg.warnings, as_of)


def suggest_category_for_description(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return insights.suggest_categories(lg.transactions, lg.categories, read_table(spark, root, "tx_submissions"))


def spending_change_points(spark: SparkSession, root: str, penalty: float = 10) -> DataFrame:
    return levels.spending_change_points(read_table(spark, root, "budget_transactions"), penalty)
