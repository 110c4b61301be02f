"""Streaming jobs equal their one-shot batch counterparts, across many micro-batches and a
restart from the checkpoint. The submission table is cut into seq-ordered files that
arrive in two rounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kassabok.operators import reports
from kassabok.plans import ledger_jobs, stream_jobs
from kassabok.sources import load_ledger, read_table, table_path
from kassabok.sources.tables import batch_path
from kassabok.sources.schemas import LEDGER_TABLES

PARTS = 6


@pytest.fixture(scope="module")
def arrival(spark, small_root, tmp_path_factory):
    """A ledger folder whose submissions arrive as PARTS files; only the first half exist
    at first. Returns (root, add_rest)."""
    root = str(tmp_path_factory.mktemp("stream_root"))
    for name in LEDGER_TABLES:
        os.symlink(table_path(small_root, name), table_path(root, name))
    subs = read_table(spark, small_root, "tx_submissions")
    staged = str(tmp_path_factory.mktemp("stream_parts")) + "/parts"
    # Equal-count seq ranges; redelivered copies share their seq, so they may fall in a
    # later file only if the original is there too.
    ranked = subs.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("seq")))
    ranked.write.partitionBy("_part").parquet(staged)
    target = table_path(root, "tx_submissions")
    os.makedirs(target)

    def move(parts):
        for p in parts:
            src = f"{staged}/_part={p}"
            for f in sorted(os.listdir(src)):
                if f.endswith(".parquet"):
                    os.rename(f"{src}/{f}", f"{target}/part{p:03d}-{f}")

    move(range(1, PARTS // 2 + 1))
    return root, lambda: move(range(PARTS // 2 + 1, PARTS + 1))



def test_stream_jobs_survive_restart(spark, small_root, arrival, tmp_path):
    root, add_rest = arrival
    outs = {name: str(tmp_path / name) for name in ("rec", "warn", "bal", "month")}
    jobs = {
        "rec": stream_jobs.stream_record_transactions,
        "warn": stream_jobs.stream_balance_warnings,
        "bal": stream_jobs.stream_current_balances,
        "month": stream_jobs.stream_monthly_income_expense,
    }
    for name, job in jobs.items():
        job(spark, root, out_root=outs[name], max_files_per_trigger=1)
    add_rest()
    results = {name: job(spark, root, out_root=outs[name], max_files_per_trigger=1) for name, job in jobs.items()}

    whole = ledger_jobs.record_transactions(spark, small_root)
    want_rec = whole.select("seq", "tx_id", "user_id", "category_id", "date", "amount", "accepted", "reason")
    assert sorted(map(tuple, results["rec"].collect())) == sorted(map(tuple, want_rec.collect()))

    want_warn = whole.where("warned").select(
        "seq", "user_id", "balance", F.concat(F.lit("Saldo negativt: "), F.col("balance").cast("string"))
    )
    assert sorted(map(tuple, results["warn"].collect())) == sorted(map(tuple, want_warn.collect()))
    stored = spark.read.parquet(batch_path(outs["warn"], "balance_warnings"))
    got_ids = sorted(map(tuple, stored.select("seq", "tx_id").collect()))
    assert got_ids == sorted(map(tuple, whole.where("warned").select("seq", "tx_id").collect()))
    ids = [r.warning_id for r in stored.orderBy("seq").collect()]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)

    lg = load_ledger(spark, small_root)
    accepted = whole.where("accepted").select("tx_id", "user_id", "category_id", "date", "amount",
                                             F.lit(None).cast("string").alias("description"))
    ledger_after = lg.transactions.unionByName(accepted)
    want_bal = reports.current_balance(lg.users, ledger_after)
    got_bal = results["bal"].select("user_id", "balance")
    assert sorted(map(tuple, got_bal.collect())) == sorted(map(tuple, want_bal.collect()))
    counts = ledger_after.groupBy("user_id").count()
    got_counts = results["bal"].join(counts, "user_id", "left").where(
        F.coalesce(F.col("count"), F.lit(0)) != F.col("tx_count")
    )
    assert got_counts.count() == 0

    monthly = ledger_after.groupBy("user_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum(F.when(F.col("amount") >= 0, F.col("amount")).otherwise(0)).cast("decimal(20,2)").alias("i"),
        F.sum(F.when(F.col("amount") < 0, -F.col("amount")).otherwise(0)).cast("decimal(20,2)").alias("e"),
    )
    assert sorted(map(tuple, results["month"].collect())) == sorted(map(tuple, monthly.collect()))
