"""Recording and warning in one stream equals recording everything at once, with files in
delivery order, redeliveries that come late, a restart, and batches without any result."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from kassabok.plans import ledger_jobs
from kassabok.sources import load_ledger

OUTCOME = ["seq", "tx_id", "user_id", "category_id", "date", "amount", "balance", "accepted", "reason"]


def test_merged_categories_keep_every_transaction(spark, small_root, tmp_path):
    out = str(tmp_path / "merged")
    removed = ledger_jobs.category_rename_merge(spark, small_root, out)
    before, after = load_ledger(spark, small_root), load_ledger(spark, out)
    assert removed.count() > 0
    assert after.categories.count() == before.categories.count() - removed.count()
    kept = ["tx_id", "user_id", "date", "amount", "description"]
    assert after.transactions.select(kept).exceptAll(before.transactions.select(kept)).count() == 0
    assert after.transactions.count() == before.transactions.count()
    assert after.warnings.count() == before.warnings.count()
    assert ledger_jobs.category_rename_merge(spark, out, str(tmp_path / "again")).count() == 0
