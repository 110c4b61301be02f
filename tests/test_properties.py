"""Properties that tie the operators together, and plan checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kassabok.functions.prefix import running_totals
from kassabok.plans import balance_jobs, insight_jobs, ledger_jobs, report_jobs

ROWS = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 60), st.integers(-500, 500)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, block_rows=st.integers(1, 8))
def test_running_totals_equal_brute_force(spark, rows, block_rows):
    df = spark.createDataFrame([(k, o, Decimal(v) / 100) for k, o, v in rows], "k long, o long, v decimal(10,2)")
    got = running_totals(df, ["k"], "o", sums={"s": F.col("v")}, maxes={"m": F.col("v")},
                         block_rows=block_rows, max_hot_keys=3)
    want = sorted(
        (k, o, sum(Decimal(v2) / 100 for k2, o2, v2 in rows if k2 == k and o2 <= o),
         max(Decimal(v2) / 100 for k2, o2, v2 in rows if k2 == k and o2 <= o))
        for k, o, _ in rows
    )
    assert sorted((r.k, r.o, r.s, r.m) for r in got.collect()) == want
    before = running_totals(df, ["k"], "o", sums={"s": F.col("v")}, inclusive=False, block_rows=block_rows,
                            max_hot_keys=3)
    want_before = sorted(
        (k, o, sum((Decimal(v2) / 100 for k2, o2, v2 in rows if k2 == k and o2 < o), Decimal(0))
         if any(k2 == k and o2 < o for k2, o2, _ in rows) else None)
        for k, o, _ in rows
    )
    assert sorted((r.k, r.o, r.s) for r in before.collect()) == want_before


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filters_reach_the_scan(spark, small_root):
    plan = _plan(report_jobs.monthly_category_totals(spark, small_root))
    assert "GreaterThanOrEqual(date,2025-02-01)" in plan and "LessThan(date,2025-03-01)" in plan


def test_batch_jobs_use_no_python_workers(spark, small_root):
    jobs = [report_jobs.category_totals_all_months, report_jobs.monthly_statement, balance_jobs.overdraft_episodes,
            balance_jobs.warnings_reconciliation, ledger_jobs.rejection_summary, insight_jobs.forecast_monthly_expense]
    for job in jobs:
        plan = _plan(job(spark, small_root))
        assert "Python" not in plan and "ArrowEval" not in plan and "InPandas" not in plan, job.__name__


def test_top_k_limits_each_task_before_the_shuffle(spark, small_root):
    plan = _plan(report_jobs.largest_expenses_per_user(spark, small_root))
    assert "WindowGroupLimit" in plan and "Partial" in plan
