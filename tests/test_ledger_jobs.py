"""Ingest, delete and catalog jobs against their reference SQL."""

from __future__ import annotations

import pytest

from kassabok.plans import ledger_jobs
from kassabok.plans.report_jobs import MONTHLY_BALANCE_SQL
from tests.oracle import assert_same, duck

CASES = [
    (ledger_jobs.record_transactions, ledger_jobs.RECORD_TRANSACTIONS_SQL),
    (ledger_jobs.rejection_summary, ledger_jobs.REJECTION_SUMMARY_SQL),
    (ledger_jobs.suspected_wrong_signs, ledger_jobs.SUSPECTED_WRONG_SIGNS_SQL),
    (ledger_jobs.add_users, ledger_jobs.ADD_USERS_SQL),
    (ledger_jobs.add_categories, ledger_jobs.ADD_CATEGORIES_SQL),
    (ledger_jobs.import_ledger, ledger_jobs.IMPORT_LEDGER_SQL),
    (ledger_jobs.delete_users_cascade, ledger_jobs.DELETE_USERS_CASCADE_SQL),
    (ledger_jobs.delete_categories_cascade, ledger_jobs.DELETE_CATEGORIES_CASCADE_SQL),
    (ledger_jobs.load_ledger_tables, ledger_jobs.LOAD_LEDGER_TABLES_SQL),
    (ledger_jobs.register_negative_transactions_view, ledger_jobs.NEGATIVE_TRANSACTIONS_VIEW_SQL),
    (ledger_jobs.register_monthly_balance_function, MONTHLY_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_root, job, sql):
    assert_same(job(spark, small_root), duck(small_root), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same(job(spark, odd_root), duck(odd_root), sql)


def test_batches_change_nothing(spark, small_root):
    """Recording in consecutive seq batches gives the one-shot outcome, batch apart."""
    whole = ledger_jobs.record_transactions(spark, small_root).select(
        "seq", "tx_id", "accepted", "reason", "balance", "warned"
    )
    batched = ledger_jobs.batched_record_transactions(spark, small_root, batches=4)
    assert sorted(batched.select("batch").distinct().toPandas()["batch"]) == [1, 2, 3, 4]
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, batched.drop("batch").collect()))
