"""The command-line runner finds every job and writes a job's result."""

from __future__ import annotations

from kassabok.__main__ import jobs, main


def test_every_job_is_listed():
    found = jobs()
    assert {"monthly_net_flow_all", "record_transactions", "stream_balance_warnings", "recurring_expenses"} <= set(found)
    assert len(found) >= 55


def test_runs_a_job_to_parquet(spark, small_root, tmp_path):
    out = str(tmp_path / "flows.parquet")
    assert main(["monthly_net_flow_all", small_root, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_parameters_choose_the_listed_rows(spark, small_root, tmp_path):
    out = str(tmp_path / "statement.parquet")
    user = spark.read.parquet(f"{small_root}/budget_transactions.parquet").first().user_id
    assert main(["account_statement", small_root, "--set", f"user_id={user}", "--set", "year=2025", "--set", "month=2", "--out", out]) == 0
    chosen = f"user_id = {user} and year(date) = 2025 and month(date) = 2"
    want = jobs()["account_statement"](spark, small_root).where(chosen)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, want.collect()))
