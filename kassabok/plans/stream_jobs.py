"""Streaming jobs over submitted transactions. Each runs its query to the end of the
available input (trigger availableNow) and returns the final result read from what the
sinks wrote. Run again with the same out_root and the query resumes from its checkpoint:
nothing is lost and nothing is applied twice.

Submissions take effect in increasing seq; a redelivered seq (an exact copy) counts once.
Later micro-batches are assumed to carry later seqs, apart from redeliveries, as when the
source folder receives files in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassabok.functions.money import as_total, expense_part, income_part, warning_message, zero
from kassabok.operators.ingest import check_references
from kassabok.session import work_dir
from kassabok.sources import load_ledger
from kassabok.sources.tables import batch_path, table_path
from kassabok.streaming import recording, sinks
from kassabok.streaming.source import submission_stream

# Files read per micro-batch: a backlog is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 64


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handler).outputMode(output_mode)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _record_stream(
    spark: SparkSession, root: str, out_root: str, max_files_per_trigger: int | None, job: str, table: str = "tx_submissions",
    carry: tuple[str, ...] = (), created_at=None,
) -> DataFrame:
    """Record a stream of submissions with their warnings; returns the outcome of every seq.
    Each job follows its table from a checkpoint of its own."""
    recorder = recording.Recorder(spark, root, out_root, table_path(root, table))
    lg = load_ledger(spark, root)
    checked = check_references(submission_stream(spark, root, max_files_per_trigger, table), lg.users, lg.categories, carry)
    _run(checked, lambda batch, batch_id: recorder.record(batch, created_at), f"{out_root}/_checkpoints/{job}")
    return recorder.outcomes()


def stream_record_transactions(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Continuously check, sign and number submissions: accepted rows are appended to the
    transactions table, with a warning for each that leaves its user below zero, and rejected
    ones to the quarantine, one partition per micro-batch."""
    out_root = out_root or work_dir(spark, "stream_record_transactions")
    return _record_stream(spark, root, out_root, max_files_per_trigger, "stream_record_transactions").select(
        "seq", "tx_id", "user_id", "category_id", "date", "amount", "accepted", "reason"
    )


def stream_balance_warnings(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """The warnings raised while recording submissions: one for every accepted submission that
    leaves its user below zero, carrying balances across micro-batches and restarts."""
    out_root = out_root or work_dir(spark, "stream_balance_warnings")
    return _record_stream(spark, root, out_root, max_files_per_trigger, "stream_balance_warnings").where("warned").select(
        "seq", "user_id", "balance", warning_message(F.col("balance")).alias("message")
    )


def stream_record_and_warn(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Record the timed submissions and raise each warning in the same micro-batch as the
    transaction that causes it, stamped with that submission's arrival time."""
    out_root = out_root or work_dir(spark, "stream_record_and_warn")
    outcomes = _record_stream(
        spark, root, out_root, max_files_per_trigger, "stream_record_and_warn", "timed_submissions", ("arrived_at",), F.col("arrived_at")
    )
    return outcomes.select(
        "seq", "tx_id", "user_id", "category_id", "date", "amount", "balance", "accepted", "reason", "warning_id", "created_at"
    )


def _accepted_batches(spark: SparkSession, root: str, out_root: str, name: str, max_files_per_trigger, on_batch) -> None:
    """Run a stream of accepted submissions where each micro-batch, after dropping seqs
    already applied by earlier batches, is handed to on_batch(rows, batch_id). Only JVM
    operators: the seen-set is the staged seqs of earlier batches, read back with a seq
    range filter that reaches the Parquet scan."""
    lg = load_ledger(spark, root)
    accepted = check_references(submission_stream(spark, root, max_files_per_trigger), lg.users, lg.categories).where(
        "accepted"
    ).select("seq", "user_id", "date", "amount")
    staging = f"{name}_staging"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        staged = sinks.write_batch(batch.dropDuplicates(["seq"]), out_root, staging, batch_id)
        bounds = staged.agg(F.min("seq"), F.max("seq")).first()
        seen = sinks.earlier_batches(session, out_root, staging, batch_id)
        if seen is not None and bounds[0] is not None:
            staged = staged.join(
                seen.where(F.col("seq").between(bounds[0], bounds[1])).select("seq"), "seq", "left_anti"
            )
        on_batch(staged, batch_id)

    _run(accepted, handle, f"{out_root}/_checkpoints/{name}")


def stream_current_balances(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Every user's current balance, row count and last applied seq, kept up to date from
    the submission stream on top of the stored ledger. Each micro-batch appends one delta
    row per user it touches; the current state is the stored totals plus all deltas."""
    out_root = out_root or work_dir(spark, "stream_current_balances")

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        deltas = rows.groupBy("user_id").agg(
            F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"), F.max("seq").alias("last_seq")
        )
        sinks.write_batch(deltas, out_root, "balance_deltas", batch_id)

    _accepted_batches(spark, root, out_root, "balances", max_files_per_trigger, on_batch)
    lg = load_ledger(spark, root)
    stored = lg.transactions.groupBy("user_id").agg(F.sum("amount").alias("_sb"), F.count(F.lit(1)).alias("_sn"))
    deltas = sinks.read_if_exists(spark, batch_path(out_root, "balance_deltas"))
    if deltas is None:
        deltas = spark.createDataFrame([], "user_id bigint, amount decimal(20,2), n bigint, last_seq bigint")
    streamed = deltas.groupBy("user_id").agg(
        F.sum("amount").alias("_db"), F.sum("n").alias("_dn"), F.max("last_seq").alias("last_seq")
    )
    return (
        lg.users.select("user_id").join(stored, "user_id", "left").join(streamed, "user_id", "left")
        .select(
            "user_id",
            as_total(F.coalesce(F.col("_sb"), zero()) + F.coalesce(F.col("_db"), zero())).alias("balance"),
            (F.coalesce(F.col("_sn"), F.lit(0)) + F.coalesce(F.col("_dn"), F.lit(0))).cast("long").alias("tx_count"),
            "last_seq",
        )
    )


def stream_monthly_income_expense(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Income and expense per user and booking month, stored rows plus accepted submissions.
    Each micro-batch appends the changes of the months it touches, back-dated months
    included; the current totals are the stored totals plus all changes."""
    out_root = out_root or work_dir(spark, "stream_monthly_income_expense")

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        deltas = rows.groupBy("user_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
            F.sum(income_part(F.col("amount"))).alias("income"), F.sum(expense_part(F.col("amount"))).alias("expense")
        )
        sinks.write_batch(deltas, out_root, "month_deltas", batch_id)

    _accepted_batches(spark, root, out_root, "months", max_files_per_trigger, on_batch)
    lg = load_ledger(spark, root)
    stored = lg.transactions.select(
        "user_id", F.year("date").alias("year"), F.month("date").alias("month"),
        income_part(F.col("amount")).cast("decimal(20,2)").alias("income"),
        expense_part(F.col("amount")).cast("decimal(20,2)").alias("expense"),
    )
    deltas = sinks.read_if_exists(spark, batch_path(out_root, "month_deltas"))
    rows = stored if deltas is None else stored.unionByName(
        deltas.select(
            "user_id", "year", "month",
            F.col("income").cast("decimal(20,2)").alias("income"), F.col("expense").cast("decimal(20,2)").alias("expense"),
        )
    )
    return rows.groupBy("user_id", "year", "month").agg(
        as_total(F.sum("income")).alias("total_income"), as_total(F.sum("expense")).alias("total_expense")
    )
