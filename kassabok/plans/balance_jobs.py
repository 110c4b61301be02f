"""Jobs on balances in arrival order and on the warning log, with reference SQL (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassabok.operators import alerts, balances
from kassabok.sources import load_ledger, read_table

# The running balance every reference query below starts from: arrival order is tx_id, and
# rows sharing a tx_id see each other (RANGE frame).
_RUNNING = """
rb AS (
  SELECT tx_id, user_id, category_id, date, amount,
         CAST(sum(amount) OVER (PARTITION BY user_id ORDER BY tx_id
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(16,2)) AS balance
  FROM budget_transactions)"""


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    return balances.running_balance(read_table(spark, root, "budget_transactions"))


RUNNING_BALANCE_SQL = f"WITH {_RUNNING} SELECT tx_id, user_id, date, amount, balance FROM rb"


def negative_balance_warnings(spark: SparkSession, root: str) -> DataFrame:
    return balances.negative_balance_warnings(read_table(spark, root, "budget_transactions"))


NEGATIVE_BALANCE_WARNINGS_SQL = f"""WITH {_RUNNING}
SELECT tx_id, user_id, balance, 'Saldo negativt: ' || CAST(balance AS VARCHAR) AS message
FROM rb WHERE balance < 0"""


def first_negative_transaction(spark: SparkSession, root: str) -> DataFrame:
    return balances.first_negative_transaction(read_table(spark, root, "budget_transactions"))


FIRST_NEGATIVE_TRANSACTION_SQL = f"""WITH {_RUNNING}
SELECT user_id, min(tx_id) AS tx_id, arg_min(date, tx_id) AS date, arg_min(balance, tx_id) AS balance
FROM rb WHERE balance < 0 GROUP BY user_id"""


def lowest_balance_per_user(spark: SparkSession, root: str) -> DataFrame:
    return balances.lowest_balance_per_user(read_table(spark, root, "budget_transactions"))


LOWEST_BALANCE_PER_USER_SQL = f"""WITH {_RUNNING},
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY balance, tx_id) AS rn FROM rb)
SELECT user_id, balance AS lowest_balance, tx_id, date FROM r WHERE rn = 1"""


def overdraft_episodes(spark: SparkSession, root: str) -> DataFrame:
    return balances.overdraft_episodes(read_table(spark, root, "budget_transactions"))


OVERDRAFT_EPISODES_SQL = f"""WITH {_RUNNING},
g AS (SELECT *, sum(CASE WHEN balance >= 0 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY tx_id
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             max(tx_id) OVER (PARTITION BY user_id) AS last_tx FROM rb)
SELECT user_id, min(tx_id) AS start_tx_id, max(tx_id) AS end_tx_id, count(*) AS tx_count,
       min(balance) AS lowest_balance, max(tx_id) < max(last_tx) AS closed
FROM g WHERE balance < 0 GROUP BY user_id, run"""


def overdrawn_users(spark: SparkSession, root: str) -> DataFrame:
    return balances.overdrawn_users(read_table(spark, root, "budget_transactions"))


OVERDRAWN_USERS_SQL = f"""WITH {_RUNNING},
u AS (SELECT user_id, CAST(sum(amount) AS DECIMAL(20,2)) AS balance, count(*) AS tx_count, max(tx_id) AS last_tx_id,
             max(tx_id) FILTER (WHERE balance >= 0) AS last_ok
      FROM rb GROUP BY user_id)
SELECT u.user_id, u.balance, u.tx_count, u.last_tx_id,
       (SELECT min(tx_id) FROM rb WHERE rb.user_id = u.user_id AND (u.last_ok IS NULL OR rb.tx_id > u.last_ok))
         AS negative_since_tx_id
FROM u WHERE u.balance < 0"""


def warnings_by_category_name(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return alerts.warnings_by_category_name(lg.transactions, lg.categories)


WARNINGS_BY_CATEGORY_NAME_SQL = f"""WITH {_RUNNING}
SELECT min(c.name) AS category, count(*) AS warnings, count(DISTINCT rb.user_id) AS users,
       count(*) FILTER (WHERE rb.amount >= 0) AS income_warnings
FROM rb JOIN budget_categories c ON rb.category_id = c.category_id
WHERE rb.balance < 0 GROUP BY lower(strip_accents(c.name))"""


def warnings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return alerts.warnings_reconciliation(lg.warnings, lg.transactions)


WARNINGS_RECONCILIATION_SQL = f"""WITH {_RUNNING},
e AS (SELECT tx_id, user_id, 'Saldo negativt: ' || CAST(balance AS VARCHAR) AS message FROM rb WHERE balance < 0),
s AS (SELECT w.tx_id, count(*) AS stored_count,
             bool_or(NOT (w.user_id IS NOT DISTINCT FROM e.user_id AND w.message IS NOT DISTINCT FROM e.message)) AS differs
      FROM balance_warnings w LEFT JOIN e ON e.tx_id = w.tx_id WHERE w.tx_id IS NOT NULL GROUP BY w.tx_id)
SELECT coalesce(e.tx_id, s.tx_id) AS tx_id,
       CASE WHEN s.tx_id IS NULL THEN 'missing' WHEN e.tx_id IS NULL THEN 'extra' ELSE 'mismatch' END AS status,
       e.message AS expected_message, coalesce(s.stored_count, 0) AS stored_count
FROM e FULL OUTER JOIN s ON e.tx_id = s.tx_id
WHERE s.tx_id IS NULL OR e.tx_id IS NULL OR s.differs"""


def latest_warnings(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return alerts.latest_warnings(read_table(spark, root, "balance_warnings"), n)


LATEST_WARNINGS_SQL = """
SELECT * FROM balance_warnings ORDER BY created_at DESC NULLS LAST, warning_id DESC LIMIT 50
"""


def warning_counts_by_user_month(spark: SparkSession, root: str) -> DataFrame:
    return alerts.warning_counts_by_user_month(
        read_table(spark, root, "balance_warnings"), spark.conf.get("spark.sql.session.timeZone")
    )


WARNING_COUNTS_BY_USER_MONTH_SQL = r"""
SELECT user_id, CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS month, count(*) AS warnings,
       min(CASE WHEN regexp_full_match(message, 'Saldo negativt: [+-]?[0-9]+(\.[0-9]{1,2})?')
                THEN CAST(substr(message, 17) AS DECIMAL(20,2)) END) AS lowest_balance
FROM balance_warnings WHERE user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
"""
