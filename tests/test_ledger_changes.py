"""Jobs that change the ledger: generated activity, refused bulk loads, strict reads, and
the SQL view and function surviving re-registration."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassabok.operators import synthetic
from kassabok.plans import catalog, ledger_jobs
from kassabok.sources import TRANSACTIONS, SchemaMismatch, load_ledger, read_table, table_path


def test_generated_activity_shape(spark, small_root):
    lg = load_ledger(spark, small_root)
    new_cats = synthetic.starter_categories(lg.users, 10_000_000)
    users = lg.users.select("user_id").distinct().count()
    assert new_cats.count() == 5 * users
    assert new_cats.select("category_id").distinct().count() == 5 * users
    all_cats = lg.categories.unionByName(new_cats)
    rows = synthetic.generate_transactions(lg.users, all_cats, dt.date(2025, 12, 31), seed=7)
    per_user = rows.groupBy("user_id").count()
    assert per_user.count() == users and per_user.where("count != 50").count() == 0
    stats = rows.agg(F.min("date"), F.max("date"), F.min(F.abs("amount")), F.max(F.abs("amount"))).first()
    assert stats[0] >= dt.date(2024, 12, 31) and stats[1] <= dt.date(2025, 12, 31)
    assert Decimal("100.00") <= stats[2] and stats[3] <= Decimal("5000.00")
    foreign = rows.join(all_cats.select("category_id", F.col("user_id").alias("owner")), "category_id").where(
        "owner != user_id"
    )
    assert foreign.count() == 0
    assert rows.where("amount < 0").count() > 0 and rows.where("amount > 0").count() > 0


def test_generated_activity_ignores_partitioning(spark, small_root):
    lg = load_ledger(spark, small_root)
    cats = lg.categories.unionByName(synthetic.starter_categories(lg.users, 10_000_000))
    a = synthetic.generate_transactions(lg.users, cats, "2025-06-30", seed=3)
    b = synthetic.generate_transactions(lg.users.repartition(7), cats.repartition(5), "2025-06-30", seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = synthetic.generate_transactions(lg.users, cats, "2025-06-30", seed=4)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_generate_job_records_rows(spark, small_root, tmp_path):
    out = str(tmp_path / "gen")
    generated = ledger_jobs.generate_test_data(spark, small_root, out_root=out)
    written = read_table(spark, out, "budget_transactions")
    assert written.count() == generated.count()
    base = read_table(spark, small_root, "budget_transactions").agg(F.max("tx_id")).first()[0]
    ids = written.agg(F.min("tx_id"), F.max("tx_id"), F.countDistinct("tx_id")).first()
    assert ids[0] == base + 1 and ids[1] == base + generated.count() and ids[2] == generated.count()


def test_bulk_load_refuses_invalid_rows_and_writes_nothing(spark, small_root, tmp_path):
    root = str(tmp_path / "in")
    lg = load_ledger(spark, small_root)
    lg.users.write.parquet(table_path(root, "budget_users"))
    lg.categories.write.parquet(table_path(root, "budget_categories"))
    # Made up for the test: a repeated tx_id and a row without an amount.
    first = lg.transactions.orderBy("tx_id").limit(1).first()
    bad = spark.createDataFrame(
        [(first.tx_id, first.user_id, first.category_id, first.date, first.amount, "copy"),
         (10**12, first.user_id, first.category_id, first.date, None, "no amount")],
        TRANSACTIONS,
    )
    lg.transactions.unionByName(bad).write.parquet(table_path(root, "budget_transactions"))
    out = str(tmp_path / "bulk")
    with pytest.raises(ledger_jobs.LedgerRejected, match="transactions_key_repeated=1.*transactions_required_missing=1|transactions_required_missing=1.*transactions_key_repeated=1"):
        ledger_jobs.bulk_load_ledger(spark, root, out_root=out)
    assert not os.path.exists(out)


def test_bulk_load_writes_tables_and_warnings(spark, small_root, tmp_path):
    out = str(tmp_path / "bulk")
    counts = {r.table_name: r.rows_written for r in ledger_jobs.bulk_load_ledger(spark, small_root, out_root=out).collect()}
    lg = load_ledger(spark, small_root)
    assert counts["transactions"] == lg.transactions.count()
    from kassabok.operators.balances import negative_balance_warnings

    assert counts["warnings"] == negative_balance_warnings(lg.transactions).count()
    warnings = spark.read.parquet(table_path(out, "balance_warnings"))
    assert warnings.where(~F.col("message").startswith("Saldo negativt: -")).count() == 0
    # Round trip: what was written reads back equal to the input, row for row.
    for name, frame in lg.frames().items():
        if name == "balance_warnings":
            continue
        back = read_table(spark, out, name)
        assert back.exceptAll(frame).count() == 0 and frame.exceptAll(back).count() == 0
    expected = negative_balance_warnings(lg.transactions).select("tx_id", "user_id", "message")
    assert warnings.select("tx_id", "user_id", "message").exceptAll(expected).count() == 0
    ids = [r.warning_id for r in warnings.orderBy("tx_id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_strict_read_refuses_other_types(spark, tmp_path):
    root = str(tmp_path)
    bad = spark.createDataFrame([(1, 2)], "tx_id int, user_id int")
    bad.write.parquet(table_path(root, "budget_transactions"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "budget_transactions")
    empty = read_table(spark, root, "balance_warnings")
    assert empty.count() == 0 and empty.schema == load_ledger(spark, root + "/none").warnings.schema


def test_view_shows_appended_rows_after_registering_again(spark, small_root, tmp_path):
    root = str(tmp_path)
    tx = read_table(spark, small_root, "budget_transactions")
    tx.write.parquet(table_path(root, "budget_transactions"))
    catalog.register_negative_view(read_table(spark, root, "budget_transactions"))
    before = spark.table("negative_transactions").count()
    extra = spark.createDataFrame(
        [(10**12, 1, 1, dt.date(2025, 1, 1), Decimal("-1.00"), "made up for the test")], TRANSACTIONS
    )
    extra.write.mode("append").parquet(table_path(root, "budget_transactions"))
    catalog.register_negative_view(read_table(spark, root, "budget_transactions"))
    assert spark.table("negative_transactions").count() == before + 1


def test_function_can_be_registered_again(spark, small_root):
    tx = read_table(spark, small_root, "budget_transactions")
    catalog.register_monthly_balance(spark, tx)
    catalog.register_monthly_balance(spark, tx.where(F.lit(False)))
    assert spark.sql("SELECT monthly_balance(1, 1, 2024) AS b").first().b == Decimal("0.00")
    catalog.register_monthly_balance(spark, tx)
    want = tx.where((F.col("user_id") == 1) & (F.year("date") == 2024) & (F.month("date") == 1)).agg(
        F.sum("amount")
    ).first()[0]
    assert spark.sql("SELECT monthly_balance(1, 1, 2024) AS b").first().b == want
