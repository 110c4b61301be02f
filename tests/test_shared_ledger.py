"""Recording jobs of every kind share one ledger folder: ids stay unique and without gaps, old
rows stay, balances continue, and each submission is recorded once per source table."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from kassabok.operators.balances import running_balance
from kassabok.plans import ledger_jobs, stream_jobs
from kassabok.sources import read_table, table_path
from kassabok.sources.schemas import ALL_TABLES

JOBS = {
    "once": ledger_jobs.record_transactions,
    "batched": lambda spark, root, out_root: ledger_jobs.batched_record_transactions(spark, root, 3, out_root),
    "generated": ledger_jobs.generate_test_data,
    "imported": lambda spark, root, out_root: ledger_jobs.import_ledger(spark, root, out_root=out_root),
    "stream": stream_jobs.stream_record_transactions,
    "warnings": stream_jobs.stream_balance_warnings,
    "timed": stream_jobs.stream_record_and_warn,
}
ORDERS = [
    ["batched", "stream", "generated", "once", "timed"],
    ["timed", "imported", "stream", "batched"],
    ["generated", "once", "warnings", "timed", "generated", "stream"],
]


@pytest.fixture
def ledger(small_root, tmp_path):
    """A copy of the given tables, each a single file."""
    root = str(tmp_path / "ledger")
    os.makedirs(root)
    for name in ALL_TABLES:
        shutil.copy(table_path(small_root, name), table_path(root, name))
    return root


def assert_consistent(spark, ledger, small_root, outcomes):
    """Every stored row is there once and follows from the ones before it."""
    old = read_table(spark, small_root, "budget_transactions")
    tx = read_table(spark, ledger, "budget_transactions")
    added = tx.join(old, "tx_id", "left_anti")
    rows, distinct, last = tx.agg(F.count("*"), F.countDistinct("tx_id"), F.max("tx_id")).first()
    first = old.agg(F.max("tx_id")).first()[0]
    assert rows == distinct == old.count() + (last - first) and added.count() == last - first
    assert old.exceptAll(tx).count() == 0

    warnings = read_table(spark, ledger, "balance_warnings")
    before = read_table(spark, small_root, "balance_warnings")
    new = warnings.join(before, "warning_id", "left_anti")
    assert warnings.count() == warnings.select("warning_id").distinct().count() == before.count() + new.count()
    negative = running_balance(tx).where((F.col("balance") < 0) & (F.col("tx_id") > first))
    message = F.concat(F.lit("Saldo negativt: "), F.col("balance").cast("string"))
    want = negative.select("tx_id", "user_id", message.alias("message"))
    got = new.select("tx_id", "user_id", "message")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    for table, result in outcomes.items():
        seqs = read_table(spark, small_root, table).select("seq").distinct().count()
        assert result.count() == result.select("seq").distinct().count() == seqs


def test_rows_added_by_hand_count(spark, small_root, tmp_path):
    """A ledger of folders takes plain files too; the next batch starts after them."""
    root = str(tmp_path / "ledger")
    for name in ALL_TABLES:
        read_table(spark, small_root, name).write.parquet(table_path(root, name))
    stream_jobs.stream_record_and_warn(spark, root, out_root=root)
    last = read_table(spark, root, "budget_transactions").agg(F.max("tx_id")).first()[0]
    extra = read_table(spark, small_root, "budget_transactions").limit(1).withColumn("tx_id", F.lit(last + 10).cast("long"))
    extra.write.mode("append").parquet(table_path(root, "budget_transactions"))
    result = ledger_jobs.record_transactions(spark, root, out_root=root)
    assert result.agg(F.min("tx_id")).first()[0] == last + 11
    got = running_balance(read_table(spark, root, "budget_transactions")).select("tx_id", F.col("balance").alias("want"))
    assert result.join(got, "tx_id").where("balance != want").count() == 0


def test_users_and_categories_are_added_to_single_files(spark, ledger, small_root):
    for job, name in ((ledger_jobs.add_users, "budget_users"), (ledger_jobs.add_categories, "budget_categories")):
        before = read_table(spark, small_root, name).count()
        accepted = sum(job(spark, ledger, out_root=ledger).where("accepted").count() for _ in range(2))
        stored = read_table(spark, ledger, name)
        assert stored.count() == before + accepted == stored.select(stored.columns[0]).distinct().count()


@pytest.mark.parametrize("step", ["write", "move"])
def test_failed_bulk_load_can_be_run_again(spark, small_root, tmp_path, monkeypatch, step):
    out = str(tmp_path / "loaded")
    with monkeypatch.context() as patch:
        if step == "write":
            save = ledger_jobs._save

            def failing(df, root, name, *args, **kwargs):
                if name == "balance_warnings":
                    raise OSError("disk full")
                return save(df, root, name, *args, **kwargs)

            patch.setattr(ledger_jobs, "_save", failing)
        else:
            place = ledger_jobs.put_in_place
            patch.setattr(ledger_jobs, "put_in_place", lambda s, aside, root, names: place(s, aside, root, [*names, "missing"]))
        with pytest.raises(OSError):
            ledger_jobs.bulk_load_ledger(spark, small_root, out)
    assert all(read_table(spark, out, name).isEmpty() for name in ("budget_users", "budget_categories", "budget_transactions", "balance_warnings"))
    counts = {r.table_name: r.rows_written for r in ledger_jobs.bulk_load_ledger(spark, small_root, out).collect()}
    assert counts["transactions"] == read_table(spark, small_root, "budget_transactions").count()


def test_imported_rows_keep_their_references(spark, ledger, small_root):
    """Each imported transaction belongs to the same person and label as in the old ledger."""
    ids = ledger_jobs.import_ledger(spark, ledger, small_root, ledger)
    new = {name: ids.where(F.col("table_name") == name).select("old_id", "new_id") for name in ("users", "categories", "transactions")}

    def described(root, tx):
        users = read_table(spark, root, "budget_users").select("user_id", F.col("name").alias("user"))
        labels = read_table(spark, root, "budget_categories").select("category_id", F.col("name").alias("label"))
        return tx.join(users, "user_id").join(labels, "category_id").select("old_id", "user", "label", "date", "amount", "description")

    old = described(small_root, read_table(spark, small_root, "budget_transactions").withColumn("old_id", F.col("tx_id")))
    moved = read_table(spark, ledger, "budget_transactions").join(new["transactions"], F.col("tx_id") == F.col("new_id"))
    got = described(ledger, moved)
    assert got.count() == old.count() > 0
    assert got.drop("user").exceptAll(old.drop("user")).count() == 0
    # People known by email keep the name stored here.
    assert got.join(old.select("old_id", F.col("user").alias("was")), "old_id").where("user != was").count() == 0
    for table, key in (("budget_users", "user_id"), ("budget_categories", "category_id")):
        stored = read_table(spark, ledger, table)
        assert stored.count() == stored.select(key).distinct().count()
