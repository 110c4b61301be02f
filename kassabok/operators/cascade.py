"""Cascading deletes: the foreign keys of the ledger cascade, restated as anti joins that
produce the remaining tables. Warnings are history and are never removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassabok.sources import Ledger


def _id_frame(spark, ids, name: str) -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in ids], f"{name} bigint").distinct()


def delete_users(ledger: Ledger, user_ids) -> Ledger:
    """Remove users, every category they own, and every transaction whose user or category
    was removed, even a transaction of another user filed under a removed category."""
    spark = ledger.users.sparkSession
    gone_users = user_ids if isinstance(user_ids, DataFrame) else _id_frame(spark, user_ids, "user_id")
    gone_cats = ledger.categories.join(gone_users, "user_id", "left_semi").select("category_id").distinct()
    return Ledger(
        users=ledger.users.join(gone_users, "user_id", "left_anti"),
        categories=ledger.categories.join(gone_users, "user_id", "left_anti"),
        transactions=ledger.transactions.join(gone_users, "user_id", "left_anti").join(gone_cats, "category_id", "left_anti"),
        warnings=ledger.warnings,
    )


def delete_categories(ledger: Ledger, category_ids) -> Ledger:
    """Remove categories and every transaction filed under them, whoever owns it."""
    spark = ledger.users.sparkSession
    gone = category_ids if isinstance(category_ids, DataFrame) else _id_frame(spark, category_ids, "category_id")
    return Ledger(
        users=ledger.users,
        categories=ledger.categories.join(gone, "category_id", "left_anti"),
        transactions=ledger.transactions.join(gone, "category_id", "left_anti"),
        warnings=ledger.warnings,
    )


def table_counts(ledger: Ledger, column: str) -> DataFrame:
    """One row per ledger table with its row count (a single job over the four scans)."""
    parts = [
        ledger.users.agg(F.count(F.lit(1)).alias("n")).select(F.lit("users").alias("table_name"), "n"),
        ledger.categories.agg(F.count(F.lit(1)).alias("n")).select(F.lit("categories").alias("table_name"), "n"),
        ledger.transactions.agg(F.count(F.lit(1)).alias("n")).select(F.lit("transactions").alias("table_name"), "n"),
        ledger.warnings.agg(F.count(F.lit(1)).alias("n")).select(F.lit("warnings").alias("table_name"), "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("n", column)
