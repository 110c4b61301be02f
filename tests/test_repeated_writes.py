"""Jobs that write a ledger add to what is there, also in place and on a second run."""

from __future__ import annotations

import datetime as dt

import pytest

from kassabok.operators.alerts import warning_counts_by_user_month
from kassabok.operators.insights import forecast_monthly_expense
from kassabok.plans import ledger_jobs, stream_jobs
from kassabok.plans.ledger_jobs import LedgerRejected
from kassabok.sources import load_ledger, read_table
from kassabok.sources.schemas import ALL_TABLES
from kassabok.sources.tables import table_path


@pytest.fixture
def ledger(spark, small_root, tmp_path):
    root = str(tmp_path / "ledger")
    for name in ALL_TABLES:
        read_table(spark, small_root, name).write.parquet(table_path(root, name))
    return root


def test_batches_are_added_in_place(spark, ledger):
    before = read_table(spark, ledger, "budget_transactions").count()
    accepted = ledger_jobs.batched_record_transactions(spark, ledger, batches=3, out_root=ledger).where("accepted").count()
    stored = read_table(spark, ledger, "budget_transactions")
    assert stored.count() == before + accepted == stored.select("tx_id").distinct().count()


def test_batches_run_again_repeat_nothing(spark, small_root, tmp_path):
    out = str(tmp_path / "batches")
    first = ledger_jobs.batched_record_transactions(spark, small_root, batches=4, out_root=out).collect()
    again = ledger_jobs.batched_record_transactions(spark, small_root, batches=2, out_root=out).collect()
    assert sorted(again) == sorted(first) and len({row.seq for row in again}) == len(again)
    added = read_table(spark, out, "budget_transactions")
    assert added.count() == sum(row.accepted for row in again) == added.select("tx_id").distinct().count()


def test_stream_adds_in_place(spark, ledger):
    before = read_table(spark, ledger, "budget_transactions").count()
    accepted = stream_jobs.stream_record_transactions(spark, ledger, out_root=ledger).where("accepted").count()
    assert read_table(spark, ledger, "budget_transactions").count() == before + accepted


def test_second_run_continues_ids(spark, small_root, tmp_path):
    out = str(tmp_path / "added")
    for _ in range(2):
        ledger_jobs.add_categories(spark, small_root, out_root=out)
        ledger_jobs.record_transactions(spark, small_root, out_root=out)
    for name, key in (("budget_categories", "category_id"), ("budget_transactions", "tx_id"), ("balance_warnings", "warning_id")):
        added = read_table(spark, out, name)
        assert added.count() == added.select(key).distinct().count() > 0


def test_generator_adds_categories_in_place(spark, ledger):
    before = read_table(spark, ledger, "budget_categories").count()
    users = read_table(spark, ledger, "budget_users").count()
    ledger_jobs.generate_test_data(spark, ledger, out_root=ledger)
    assert read_table(spark, ledger, "budget_categories").count() == before + 5 * users


def test_deletes_write_a_complete_ledger_elsewhere(spark, ledger, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    first = sorted(map(tuple, ledger_jobs.delete_users_cascade(spark, ledger, out_root=once).collect()))
    assert sorted(map(tuple, ledger_jobs.delete_users_cascade(spark, once, out_root=twice).collect())) == first
    with pytest.raises(ValueError, match="must differ"):
        ledger_jobs.delete_users_cascade(spark, ledger, out_root=ledger)
    with pytest.raises(LedgerRejected, match="already holds rows"):
        ledger_jobs.bulk_load_ledger(spark, ledger, out_root=once)
    assert load_ledger(spark, ledger).users.count() > 0


def test_forecast_counts_old_expenses(spark):
    tx = spark.createDataFrame([(1, 1, 1, dt.date(2023, 1, 5), -100.0, "")], "tx_id long, user_id long, category_id long, date date, amount double, description string")
    tx = tx.withColumn("amount", tx.amount.cast("decimal(10,2)"))
    names = spark.createDataFrame([(1, 1, "Food")], "category_id long, user_id long, name string")
    (row,) = forecast_monthly_expense(tx, names, "2024-03-31").collect()
    assert row.category == "Food" and row.months_with_expense == 1


def test_message_with_a_line_break_is_not_counted(spark):
    at = dt.datetime(2025, 1, 2)
    rows = [(1, 1, 7, "Saldo negativt: -5.00", at), (2, 2, 7, "Saldo negativt: -9.00\n", at)]
    warnings = spark.createDataFrame(rows, "warning_id long, tx_id long, user_id long, message string, created_at timestamp")
    assert "-9" not in str(warning_counts_by_user_month(warnings).collect())
