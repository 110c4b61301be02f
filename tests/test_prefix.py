"""The block-split running totals equal a plain window however small the blocks are, so
the path used for very busy accounts is exercised on small data."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from kassabok.functions.prefix import block_width, running_totals
from kassabok.operators import balances, synthetic
from kassabok.sources import read_table


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("block_rows", [1, 7, 64])
def test_split_balance_equals_plain_window(spark, small_root, block_rows):
    tx = read_table(spark, small_root, "budget_transactions")
    plain = tx.withColumn(
        "balance",
        F.sum("amount").over(
            Window.partitionBy("user_id").orderBy("tx_id").rangeBetween(Window.unboundedPreceding, 0)
        ).cast("decimal(16,2)"),
    )
    split = balances.running_balance(tx, block_rows=block_rows, max_hot_keys=1000)
    cols = ["tx_id", "user_id", "balance"]
    assert _rows(split, cols) == _rows(plain, cols)


def test_ties_in_order_are_peers(spark):
    df = spark.createDataFrame(
        [(1, 1, Decimal("1.00")), (1, 1, Decimal("2.00")), (1, 2, Decimal("4.00")), (2, 1, Decimal("8.00"))],
        "k long, o long, v decimal(10,2)",
    )
    for block_rows in (1, 100):
        out = running_totals(df, ["k"], "o", sums={"s": F.col("v")}, block_rows=block_rows)
        got = sorted((r.k, r.o, r.s) for r in out.collect())
        assert got == [(1, 1, Decimal("3.00")), (1, 1, Decimal("3.00")), (1, 2, Decimal("7.00")), (2, 1, Decimal("8.00"))]


def test_hot_key_list_is_bounded():
    # width grows with the data so rows / width never exceeds max_hot_keys.
    assert block_width(10**13, 1 << 20, 100_000) * 100_000 >= 10**13


def test_sparse_order_values_stay_exact(spark):
    """Ids with huge gaps put every row in its own block; the nested per-block totals
    still give exact ranks and sums."""
    df = spark.range(0, 3000).select((F.col("id") * 1_000_000_007 + 5).alias("seq"), (F.col("id") % 7).alias("v"))
    out = running_totals(df, [], "seq", sums={"s": F.col("v")}, block_rows=2, max_hot_keys=10)
    got = [r.s for r in out.orderBy("seq").collect()]
    want, acc = [], 0
    for i in range(3000):
        acc += i % 7
        want.append(acc)
    assert got == want


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_inputs_get_enough_partitions(spark):
    session = spark.newSession()
    running_totals(session.range(10), ["id"], "id", sums={"n": F.lit(1)}, total_rows=100 << 18)
    running_totals(session.range(10), ["id"], "id", sums={"n": F.lit(1)}, total_rows=10)
    assert session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "100"


def test_small_keys_of_a_large_input_are_not_cut(spark):
    rows = spark.range(100).selectExpr("id", "id % 50 AS key")
    got = running_totals(rows, ["key"], "id", sums={"n": F.lit(1)}, block_rows=10)
    assert "_blk" not in _plan(got) and {r.n for r in got.collect()} == {1, 2}


def test_a_sequence_over_all_rows_is_spread_over_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    ranked = running_totals(session.range(4096), [], "id", sums={"n": F.lit(1)}, block_rows=1024)
    assert ranked.where("n <> id + 1").isEmpty()
    assert ranked.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1024


def test_generated_rows_get_enough_partitions(spark):
    session = spark.newSession()
    users = session.range(60_000).withColumnRenamed("id", "user_id")
    synthetic.generate_transactions(users, users.selectExpr("user_id", "user_id AS category_id"), "2025-12-31", 1)
    assert session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "12"
