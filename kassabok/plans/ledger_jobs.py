"""Jobs that change the ledger: loading, recording client inputs, generated activity and
cascading deletes, plus the SQL view and function.

Jobs read the ledger folder `root` and write their results as Parquet tables under
`out_root`, by default a fresh folder under the session's spark.checkpoint.dir. Written
tables also cut the lineage: the DataFrame a job returns reads what was written, so
looking at it does not recompute the job. New rows are appended to the ledger tables under
`out_root`; pass the ledger folder itself as out_root to append in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassabok.functions.ids import assign_ids, largest_id
from kassabok.functions.prefix import global_rank
from kassabok.operators import balances, cascade, grouping, importing, ingest, quality, synthetic, versions
from kassabok.plans.catalog import register_monthly_balance, register_negative_view
from kassabok.session import work_dir
from kassabok.sources import Ledger, load_ledger, read_table, table_path
from kassabok.sources.tables import laid_out, put_in_place, same_folder
from kassabok.streaming import recording, sinks

# Parameters of the registered runs.
GENERATE_AS_OF = dt.date(2025, 12, 31)
GENERATE_SEED = 42
DELETE_USER_IDS = (1, 2, 3, 101, 1001)
DELETE_CATEGORY_IDS = (1, 101, 1101, 2, 3)
DEFAULT_BATCHES = 10


class LedgerRejected(ValueError):
    """A bulk load found invalid rows; nothing was written."""


def _save(df: DataFrame, out_root: str, name: str, mode: str = "overwrite", partition_by: str | None = None) -> DataFrame:
    writer = laid_out(df, name).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(table_path(out_root, name))
    return df.sparkSession.read.parquet(table_path(out_root, name))


def _with_appended(spark: SparkSession, root: str, out_root: str, name: str) -> DataFrame:
    """A stored table and the rows that earlier runs appended to it under out_root."""
    stored = read_table(spark, root, name)
    return stored if same_folder(root, out_root) else stored.unionByName(read_table(spark, out_root, name))


def _ledger_with_appended(spark: SparkSession, root: str, out_root: str) -> Ledger:
    names = ("budget_users", "budget_categories", "budget_transactions", "balance_warnings")
    return Ledger(*[_with_appended(spark, root, out_root, name) for name in names])


def load_ledger_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the four ledger tables with their declared types, register them as views under
    their stored names, and count rows per table."""
    lg = load_ledger(spark, root, register_views=True)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in lg.frames().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_negative_transactions_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish the negative_transactions view over the stored transactions and read it."""
    register_negative_view(read_table(spark, root, "budget_transactions"))
    return spark.table("negative_transactions")


# Evaluates the SQL function once per balance request.
MONTHLY_BALANCE_CALLS_SQL = """
SELECT request_id, user_id, month, year, monthly_balance(user_id, month, year) AS balance
FROM balance_requests
"""


def register_monthly_balance_function(spark: SparkSession, root: str) -> DataFrame:
    """Register monthly_balance(user_id, month, year) and call it from SQL for every request."""
    register_monthly_balance(spark, read_table(spark, root, "budget_transactions"))
    read_table(spark, root, "balance_requests").createOrReplaceTempView("balance_requests")
    return spark.sql(MONTHLY_BALANCE_CALLS_SQL)


def bulk_load_ledger(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Validate users, categories and transactions carrying their own ids as one batch and,
    only if every rule holds, write them and one warning per transaction that leaves its
    user below zero (in tx_id order) into the empty ledger at out_root."""
    out_root = out_root or work_dir(spark, "bulk_load_ledger")
    filled = [name for name, df in load_ledger(spark, out_root).frames().items() if not df.isEmpty()]
    if filled:
        raise LedgerRejected(f"bulk load refused, the ledger already holds rows: {', '.join(filled)}")
    lg = load_ledger(spark, root)
    broken = (
        quality.ledger_integrity_audit(lg.users, lg.categories, lg.transactions)
        .where(F.col("violations") > 0).collect()
    )
    if broken:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in broken)
        raise LedgerRejected(f"bulk load refused, nothing written: {detail}")
    warned = balances.negative_balance_warnings(lg.transactions)
    warnings = assign_ids(warned, "tx_id", "warning_id", 0).select(
        "warning_id", "tx_id", "user_id", "message", F.date_trunc("second", F.current_timestamp()).alias("created_at")
    )
    # The tables are written aside and moved together, so a failed load leaves the ledger empty.
    aside = f"{out_root.rstrip('/')}/_loading-{uuid.uuid4().hex[:12]}"
    loaded = Ledger(lg.users, lg.categories, lg.transactions, warnings).frames()
    for name, df in loaded.items():
        _save(df, aside, name)
    put_in_place(spark, aside, out_root, list(loaded))
    return cascade.table_counts(load_ledger(spark, out_root), "rows_written")


def add_users(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Check sign-ups, append accepted users with new ids, report every sign-up."""
    out_root = out_root or work_dir(spark, "add_users")
    users = _with_appended(spark, root, out_root, "budget_users")
    outcomes = ingest.add_users(read_table(spark, root, "user_signups"), users, largest_id(users, "user_id"))
    outcomes = _save(outcomes, out_root, "signup_outcomes")
    sinks.append_batch(outcomes.where("accepted").select("user_id", "name", "email"), out_root, "budget_users")
    return outcomes


def add_categories(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Check category requests, append accepted ones with new ids, report every request."""
    out_root = out_root or work_dir(spark, "add_categories")
    cats = _with_appended(spark, root, out_root, "budget_categories")
    outcomes = ingest.add_categories(
        read_table(spark, root, "category_requests"), _with_appended(spark, root, out_root, "budget_users"),
        largest_id(cats, "category_id"),
    )
    outcomes = _save(outcomes, out_root, "category_outcomes")
    sinks.append_batch(outcomes.where("accepted").select("category_id", "user_id", "name"), out_root, "budget_categories")
    return outcomes


def record_transactions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Sign, check and record submitted transactions; quarantine rejected ones; flag rows
    that leave their user's balance below zero and append a warning for each. Submissions that
    any job has recorded in out_root before keep that outcome."""
    out_root = out_root or work_dir(spark, "record_transactions")
    recorder = recording.Recorder(spark, root, out_root, table_path(root, "tx_submissions"))
    lg = _ledger_with_appended(spark, root, out_root)
    recorder.record(ingest.check_references(read_table(spark, root, "tx_submissions"), lg.users, lg.categories))
    return recorder.outcomes().select(*ingest.OUTCOME_COLUMNS)


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return ingest.rejection_summary(read_table(spark, root, "tx_submissions"), lg.users, lg.categories)


def suspected_wrong_signs(spark: SparkSession, root: str, min_count: int = 5, share: float = 0.9) -> DataFrame:
    lg = load_ledger(spark, root)
    checked = ingest.check_submissions(read_table(spark, root, "tx_submissions"), lg.users, lg.categories)
    return quality.suspected_wrong_signs(checked, lg.transactions, min_count, share)


def batched_record_transactions(
    spark: SparkSession, root: str, batches: int = DEFAULT_BATCHES, out_root: str | None = None
) -> DataFrame:
    """Record submissions in `batches` consecutive seq ranges of near-equal count. Each batch
    starts from the ids and balances that the one before it left, and appends its accepted
    rows and warnings before the next one starts.

    Running the job again in the same out_root records what no job has recorded there yet: after
    a failure the batches that are missing, later on new submissions in further batches. `batch`
    is null for submissions that another job recorded."""
    out_root = out_root or work_dir(spark, "batched_record_transactions")
    recorder = recording.Recorder(spark, root, out_root, table_path(root, "tx_submissions"))
    lg = _ledger_with_appended(spark, root, out_root)
    done = recorder.outcomes().agg(F.max("part")).first()[0] or 0
    rest = ingest.check_references(read_table(spark, root, "tx_submissions"), lg.users, lg.categories)
    rest = _save(recorder.unrecorded(rest), work_dir(spark, "unrecorded"), "tx_submissions")
    total = rest.count()
    parts = min(batches - done if done < batches else batches, total)
    if total:
        number = F.lit(done + 1) + F.floor((F.col("_n") - 1) * F.lit(parts) / F.lit(total))
        numbered = global_rank(rest, "seq", "_n", total_rows=total).withColumn("batch", number.cast("int")).drop("_n")
        cut = _save(numbered, work_dir(spark, "submission-batches"), "tx_submissions", partition_by="batch")
        for batch in range(done + 1, done + parts + 1):
            recorder.record(cut.where(F.col("batch") == batch).drop("batch"), part=batch, rows=-(-total // parts))
    return recorder.outcomes().select("seq", F.col("part").alias("batch"), "tx_id", "accepted", "reason", "balance", "warned")


def generate_test_data(
    spark: SparkSession, root: str, as_of=GENERATE_AS_OF, seed: int = GENERATE_SEED, out_root: str | None = None
) -> DataFrame:
    """Add five starter categories to every user and fifty generated transactions, recorded
    like any other transaction (new ids, balances, warnings). Returns the generated rows."""
    out_root = out_root or work_dir(spark, "generate_test_data")
    lg = _ledger_with_appended(spark, root, out_root)
    new_cats = _save(
        synthetic.starter_categories(lg.users, largest_id(lg.categories, "category_id")), out_root, "generated_categories"
    )
    generated = _save(
        synthetic.generate_transactions(lg.users, lg.categories.unionByName(new_cats), as_of, seed),
        out_root, "generated_transactions",
    )
    sinks.append_batch(new_cats, out_root, "budget_categories")
    # Arrival order of generated rows: by user, then draw number.
    as_checked = generated.select(
        (F.col("user_id") * F.lit(64) + F.col("draw")).alias("seq"), "user_id", "category_id", "date", "amount",
        "description", F.lit(None).cast("string").alias("tx_type"), F.lit(True).alias("accepted"),
        F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("submitted_date"),
        F.lit(None).cast("double").alias("submitted_amount"),
    )
    # Every run adds rows anew, so each is a source of its own.
    recording.Recorder(spark, root, out_root, f"generated {uuid.uuid4().hex}").record(as_checked, rows=generated.count())
    return generated.select("user_id", "category_id", "date", "amount", "description")


def import_ledger(
    spark: SparkSession, root: str, incoming_root: str | None = None, out_root: str | None = None
) -> DataFrame:
    """Add the users, categories and transactions of the ledger in incoming_root to this one, under
    new ids, with a warning for each transaction that leaves its user below zero.

    Returns one row per incoming row: table_name, old_id, new_id (null if rejected) and, for
    accepted transactions, balance. Without incoming_root, a copy of this ledger is imported:
    its users with an email are known, all others are new ones. Every run is an import of its own."""
    out_root = out_root or work_dir(spark, "import_ledger")
    incoming = load_ledger(spark, incoming_root or root)
    stored = _ledger_with_appended(spark, root, out_root)
    aside = work_dir(spark, "imported")
    users = _save(importing.import_users(incoming.users, stored.users, largest_id(stored.users, "user_id")), aside, "users")
    cats = _save(importing.import_categories(incoming.categories, users, largest_id(stored.categories, "category_id")), aside, "categories")
    checked = _save(importing.import_transactions(incoming.transactions, users, cats), aside, "transactions")
    recorder = recording.Recorder(spark, root, out_root, f"imported {uuid.uuid4().hex}")
    # What is appended here must not change what is read above, so all of that is written first.
    sinks.append_batch(users.where("accepted").select("user_id", "name", "email"), out_root, "budget_users")
    sinks.append_batch(cats.where("accepted").select("category_id", "user_id", "name"), out_root, "budget_categories")
    recorder.record(checked, rows=checked.count())
    nothing = F.lit(None).cast("decimal(16,2)").alias("balance")
    return (
        users.select(F.lit("users").alias("table_name"), F.col("seq").alias("old_id"), F.col("user_id").alias("new_id"), nothing)
        .unionByName(cats.select(F.lit("categories").alias("table_name"), F.col("seq").alias("old_id"), F.col("category_id").alias("new_id"), nothing))
        .unionByName(recorder.outcomes().select(F.lit("transactions").alias("table_name"), F.col("seq").alias("old_id"), F.col("tx_id").alias("new_id"), "balance"))
    )


def ledger_version_diff(spark: SparkSession, root: str, other_root: str) -> DataFrame:
    """Every row added, removed or changed from the ledger in root to the one in other_root."""
    return versions.ledger_diff(load_ledger(spark, root), load_ledger(spark, other_root))


def _write_ledger(spark: SparkSession, ledger: Ledger, root: str, out_root: str) -> Ledger:
    """Write a complete new ledger, warnings included; never over the one it is read from."""
    if same_folder(root, out_root):
        raise ValueError("this job writes a new ledger: out_root must differ from the ledger folder")
    return Ledger(
        users=_save(ledger.users, out_root, "budget_users"),
        categories=_save(ledger.categories, out_root, "budget_categories"),
        transactions=_save(ledger.transactions, out_root, "budget_transactions"),
        warnings=_save(ledger.warnings, out_root, "balance_warnings"),
    )


def delete_users_cascade(
    spark: SparkSession, root: str, user_ids=DELETE_USER_IDS, out_root: str | None = None
) -> DataFrame:
    """Delete users, their categories and every transaction reached through either; write
    the remaining tables (warnings stay as they are) and count the rows left."""
    out_root = out_root or work_dir(spark, "delete_users_cascade")
    kept = _write_ledger(spark, cascade.delete_users(load_ledger(spark, root), user_ids), root, out_root)
    return cascade.table_counts(kept, "rows_remaining")


def delete_categories_cascade(
    spark: SparkSession, root: str, category_ids=DELETE_CATEGORY_IDS, out_root: str | None = None
) -> DataFrame:
    """Delete categories and every transaction filed under them; users and warnings stay."""
    out_root = out_root or work_dir(spark, "delete_categories_cascade")
    kept = _write_ledger(spark, cascade.delete_categories(load_ledger(spark, root), category_ids), root, out_root)
    return cascade.table_counts(kept, "rows_remaining")


def category_rename_merge(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Merge each user's categories whose names match ignoring case and accents, and write the
    ledger with its transactions moved to the kept ones. Returns the removed categories."""
    out_root = out_root or work_dir(spark, "category_rename_merge")
    lg = load_ledger(spark, root)
    removed = _save(grouping.matching_categories(lg.categories, lg.transactions), out_root, "merged_categories")
    categories, tx = grouping.merge_categories(lg.categories, lg.transactions, removed)
    _write_ledger(spark, Ledger(lg.users, categories, tx, lg.warnings), root, out_root)
    return removed


# Reference SQL (DuckDB) for the ingest jobs, over the input tables as stored.

# Every submission checked, signed and numbered: the outcome record_transactions reports.
RECORD_TRANSACTIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM tx_submissions ORDER BY seq),
c AS (
  SELECT s.*,
    CASE WHEN s.user_id IS NULL OR s.user_id NOT IN (SELECT user_id FROM budget_users WHERE user_id IS NOT NULL)
           THEN 'bad_user'
         WHEN s.category_id IS NULL
              OR s.category_id NOT IN (SELECT category_id FROM budget_categories WHERE category_id IS NOT NULL)
           THEN 'bad_category'
         WHEN s.date IS NULL OR NOT regexp_full_match(s.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR try_strptime(s.date, '%Y-%m-%d') IS NULL THEN 'bad_date'
         WHEN s.amount IS NULL OR isnan(s.amount) OR isinf(s.amount)
              OR abs(TRY_CAST(CAST(s.amount AS VARCHAR) AS DECIMAL(38,2))) > 99999999.99 THEN 'bad_amount'
         WHEN s.tx_type IS NULL THEN 'bad_type'
         WHEN length(s.description) > 255 THEN 'bad_description' END AS reason
  FROM s),
a AS (
  SELECT c.*, reason IS NULL AS accepted,
         CASE WHEN reason IS NULL THEN CAST(CASE WHEN lower(tx_type) = 'expense' THEN -1 ELSE 1 END
              * abs(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,2))) AS DECIMAL(10,2)) END AS signed
  FROM c),
n AS (
  SELECT a.*,
         CASE WHEN accepted THEN (SELECT coalesce(max(tx_id), 0) FROM budget_transactions)
              + row_number() OVER (PARTITION BY accepted ORDER BY seq) END AS tx_id,
         CASE WHEN accepted THEN
           coalesce((SELECT sum(amount) FROM budget_transactions t WHERE t.user_id = a.user_id), 0)
           + sum(signed) OVER (PARTITION BY accepted, user_id ORDER BY seq) END AS bal
  FROM a)
SELECT seq, tx_id, user_id, category_id,
       CASE WHEN accepted THEN CAST(date AS DATE) END AS date, signed AS amount,
       CAST(bal AS DECIMAL(16,2)) AS balance, accepted, reason, coalesce(bal < 0, false) AS warned
FROM n
"""

# Submissions per outcome and the distinct users each affects.
REJECTION_SUMMARY_SQL = f"""
WITH o AS ({RECORD_TRANSACTIONS_SQL})
SELECT coalesce(reason, 'accepted') AS reason, count(*) AS submissions, count(DISTINCT user_id) AS users
FROM o GROUP BY ALL
"""

# Submissions against the usual sign of their category (at least 5 amounts, 90 % of one sign).
SUSPECTED_WRONG_SIGNS_SQL = f"""
WITH o AS ({RECORD_TRANSACTIONS_SQL}),
u AS (
  SELECT category_id, sign(amount) AS usual, count(*) AS usual_count,
         sum(count(*)) OVER (PARTITION BY category_id) AS total
  FROM budget_transactions WHERE amount <> 0 GROUP BY category_id, sign(amount))
SELECT o.seq, o.user_id, o.category_id, t.tx_type, o.amount, u.usual_count, CAST(2 * o.amount AS DECIMAL(12,2)) AS balance_error
FROM o JOIN u ON o.category_id = u.category_id JOIN (SELECT DISTINCT seq, tx_type FROM tx_submissions) t ON t.seq = o.seq
WHERE o.accepted AND total >= 5 AND usual_count * 10 >= total * 9 AND o.amount <> 0 AND sign(o.amount) <> usual
"""

# Every sign-up's outcome with the user id it is given.
ADD_USERS_SQL = """
WITH c AS (
  SELECT *, lower(strip_accents(email)) AS ek,
         CASE WHEN name IS NULL THEN 'name_missing' WHEN length(name) > 100 THEN 'name_too_long'
              WHEN length(email) > 100 THEN 'email_too_long' END AS r1
  FROM user_signups),
f AS (SELECT ek, min(seq) AS first_seq FROM c WHERE r1 IS NULL AND email IS NOT NULL GROUP BY ek),
o AS (
  SELECT c.*,
         CASE WHEN r1 IS NOT NULL THEN r1
              WHEN email IS NOT NULL AND (c.ek IN (SELECT lower(strip_accents(email)) FROM budget_users
                                                   WHERE email IS NOT NULL)
                                          OR f.first_seq <> c.seq) THEN 'email_taken' END AS reason
  FROM c LEFT JOIN f ON f.ek = c.ek)
SELECT seq,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(user_id), 0) FROM budget_users)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS user_id,
       name, email, reason IS NULL AS accepted, reason
FROM o
"""

# Every category request's outcome with the category id it is given.
ADD_CATEGORIES_SQL = """
WITH o AS (
  SELECT *,
         CASE WHEN user_id IS NULL THEN 'user_missing'
              WHEN user_id NOT IN (SELECT user_id FROM budget_users WHERE user_id IS NOT NULL) THEN 'unknown_user'
              WHEN name IS NULL THEN 'name_missing' WHEN length(name) > 50 THEN 'name_too_long' END AS reason
  FROM category_requests)
SELECT seq,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(category_id), 0) FROM budget_categories)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS category_id,
       user_id, name, reason IS NULL AS accepted, reason
FROM o
"""

# Rows left after deleting the registered user ids with everything they reach.
DELETE_USERS_CASCADE_SQL = """
WITH gone AS (SELECT unnest([1, 2, 3, 101, 1001]) AS user_id),
gc AS (SELECT category_id FROM budget_categories WHERE user_id IN (SELECT user_id FROM gone))
SELECT 'users' AS table_name, count(*) AS rows_remaining FROM budget_users WHERE user_id NOT IN (SELECT user_id FROM gone)
UNION ALL SELECT 'categories', count(*) FROM budget_categories WHERE user_id NOT IN (SELECT user_id FROM gone)
UNION ALL SELECT 'transactions', count(*) FROM budget_transactions
  WHERE user_id NOT IN (SELECT user_id FROM gone) AND category_id NOT IN (SELECT category_id FROM gc)
UNION ALL SELECT 'warnings', count(*) FROM balance_warnings
"""

# Rows left after deleting the registered category ids and their transactions.
DELETE_CATEGORIES_CASCADE_SQL = """
WITH gone AS (SELECT unnest([1, 101, 1101, 2, 3]) AS category_id)
SELECT 'users' AS table_name, count(*) AS rows_remaining FROM budget_users
UNION ALL SELECT 'categories', count(*) FROM budget_categories WHERE category_id NOT IN (SELECT category_id FROM gone)
UNION ALL SELECT 'transactions', count(*) FROM budget_transactions WHERE category_id NOT IN (SELECT category_id FROM gone)
UNION ALL SELECT 'warnings', count(*) FROM balance_warnings
"""

# Row counts of the four stored tables.
LOAD_LEDGER_TABLES_SQL = """
SELECT 'budget_users' AS table_name, count(*) AS row_count FROM budget_users
UNION ALL SELECT 'budget_categories', count(*) FROM budget_categories
UNION ALL SELECT 'budget_transactions', count(*) FROM budget_transactions
UNION ALL SELECT 'balance_warnings', count(*) FROM balance_warnings
"""

# The negative_transactions view's rows.
NEGATIVE_TRANSACTIONS_VIEW_SQL = "SELECT * FROM budget_transactions WHERE amount < 0"

# Categories merged into another of the same user whose name matches.
CATEGORY_RENAME_MERGE_SQL = """
WITH g AS (
  SELECT category_id, user_id, min(category_id) OVER w AS kept_id, min(name) OVER w AS name
  FROM budget_categories WINDOW w AS (PARTITION BY user_id, lower(strip_accents(name))))
SELECT *, (SELECT count(*) FROM budget_transactions t WHERE t.category_id = g.category_id) AS tx_moved
FROM g WHERE category_id <> kept_id
"""

# A copy of the ledger imported into itself: every row with its new id, transactions with balances.
IMPORT_LEDGER_SQL = """
WITH k AS (SELECT lower(strip_accents(email)) AS ek, min(user_id) AS known FROM budget_users WHERE email IS NOT NULL GROUP BY ek),
u AS (
  SELECT x.user_id AS old_id,
         coalesce(known, (SELECT max(user_id) FROM budget_users) + row_number() OVER (PARTITION BY known IS NULL ORDER BY x.user_id)) AS new_id
  FROM budget_users x LEFT JOIN k ON k.ek = lower(strip_accents(x.email))),
c AS (
  SELECT x.category_id AS old_id,
         CASE WHEN u.new_id IS NOT NULL THEN (SELECT max(category_id) FROM budget_categories)
              + row_number() OVER (PARTITION BY u.new_id IS NULL ORDER BY x.category_id) END AS new_id
  FROM budget_categories x LEFT JOIN u ON u.old_id = x.user_id),
m AS (
  SELECT x.tx_id AS old_id, u.new_id AS user_id, x.amount, u.new_id IS NOT NULL AND c.new_id IS NOT NULL AS accepted
  FROM budget_transactions x LEFT JOIN u ON u.old_id = x.user_id LEFT JOIN c ON c.old_id = x.category_id),
s AS (SELECT user_id, sum(amount) AS opening FROM budget_transactions GROUP BY user_id),
t AS (
  SELECT old_id, (SELECT max(tx_id) FROM budget_transactions) + row_number() OVER (ORDER BY old_id) AS new_id,
         coalesce(opening, 0) + sum(amount) OVER (PARTITION BY m.user_id ORDER BY old_id) AS balance
  FROM m LEFT JOIN s ON s.user_id = m.user_id WHERE accepted)
SELECT 'users' AS table_name, old_id, new_id, CAST(NULL AS DECIMAL(16,2)) AS balance FROM u
UNION ALL SELECT 'categories', old_id, new_id, NULL FROM c
UNION ALL SELECT 'transactions', m.old_id, t.new_id, CAST(t.balance AS DECIMAL(16,2)) FROM m LEFT JOIN t ON t.old_id = m.old_id
"""
