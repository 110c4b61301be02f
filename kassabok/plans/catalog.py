"""SQL surface of the ledger: the negative_transactions view and the monthly_balance
function, both replaceable at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassabok.operators.reports import negative_transactions

# Temp view holding per-(user, year, month) net flows, read by the SQL function. Reading an
# aggregated view lets Spark answer many calls with one aggregate and one join.
MONTHLY_FLOWS_VIEW = "ledger_monthly_flows"

MONTHLY_BALANCE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION monthly_balance(u_id BIGINT, m INT, y INT)
RETURNS DECIMAL(10,2)
RETURN coalesce(
  (SELECT CAST(sum(f.net) AS DECIMAL(10,2)) FROM {MONTHLY_FLOWS_VIEW} f
   WHERE f.user_id = u_id AND f.month = m AND f.year = y),
  CAST(0 AS DECIMAL(10,2)))
"""


def register_negative_view(tx: DataFrame, name: str = "negative_transactions") -> DataFrame:
    """Publish every transaction with an amount below zero as a temp view (replacing any
    earlier one; register again after an append so the view sees the new files)."""
    view = negative_transactions(tx)
    view.createOrReplaceTempView(name)
    return view


def register_monthly_balance(spark: SparkSession, tx: DataFrame) -> None:
    """Make monthly_balance(user_id, month, year) callable from SQL: the month's net flow,
    DECIMAL(10,2), 0.00 when nothing matches; an overflow raises."""
    flows = tx.groupBy("user_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("amount").alias("net")
    )
    flows.createOrReplaceTempView(MONTHLY_FLOWS_VIEW)
    spark.sql(MONTHLY_BALANCE_FUNCTION)
