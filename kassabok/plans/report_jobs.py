"""Report jobs over a ledger folder, each with reference SQL (DuckDB dialect) stating the
same result over tables registered under their stored names.

Defaults: reports that take a date use AS_OF (year 2025), the month report uses MONTH.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kassabok.operators import analytics, grouping, history, quality, reports, spellings
from kassabok.sources import load_ledger, read_table

AS_OF = dt.date(2025, 6, 30)
MONTH = 2
LATE_AS_OF = dt.date(2025, 12, 31)
CUTOFF = dt.date(2024, 12, 31)
DORMANT_DAYS = 180
COMPARE_YEAR = 2025


def transactions_report(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    lg = load_ledger(spark, root)
    return reports.transactions_report(lg.transactions, lg.categories, user_id)


TRANSACTIONS_REPORT_SQL = """
SELECT t.user_id, t.date, c.name AS category, t.amount, t.description
FROM budget_transactions t JOIN budget_categories c ON t.category_id = c.category_id
"""


def transactions_with_user_report(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    lg = load_ledger(spark, root)
    return reports.transactions_with_user_report(lg.transactions, lg.users, lg.categories, user_id)


TRANSACTIONS_WITH_USER_REPORT_SQL = """
SELECT t.user_id, t.date, u.name AS user_name, c.name AS category, t.amount, t.description
FROM budget_transactions t
JOIN budget_users u ON t.user_id = u.user_id
JOIN budget_categories c ON t.category_id = c.category_id
"""


def monthly_category_totals(spark: SparkSession, root: str, month: int | None = MONTH, as_of=AS_OF,
                            user_id: int | None = None) -> DataFrame:
    lg = load_ledger(spark, root)
    return reports.monthly_category_totals(lg.transactions, lg.categories, month, as_of, user_id)


MONTHLY_CATEGORY_TOTALS_SQL = """
SELECT t.user_id, min(c.name) AS category, CAST(sum(t.amount) AS DECIMAL(20,2)) AS total
FROM budget_transactions t JOIN budget_categories c ON t.category_id = c.category_id
WHERE year(t.date) = 2025 AND month(t.date) = 2
GROUP BY t.user_id, lower(strip_accents(c.name))
"""


def yearly_income_expense_summary(spark: SparkSession, root: str, as_of=AS_OF, user_id: int | None = None) -> DataFrame:
    return reports.yearly_income_expense_summary(read_table(spark, root, "budget_transactions"), as_of, user_id)


YEARLY_INCOME_EXPENSE_SUMMARY_SQL = """
SELECT user_id, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(CASE WHEN amount >= 0 THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS total_income,
       CAST(sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS DECIMAL(20,2)) AS total_expense
FROM budget_transactions WHERE year(date) = 2025
GROUP BY user_id, month(date)
"""


def monthly_balance(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_balance(
        read_table(spark, root, "budget_transactions"), read_table(spark, root, "balance_requests")
    )


MONTHLY_BALANCE_SQL = """
SELECT r.request_id, r.user_id, r.month, r.year,
       CAST(coalesce((SELECT sum(t.amount) FROM budget_transactions t
                      WHERE t.user_id = r.user_id AND month(t.date) = r.month AND year(t.date) = r.year), 0)
            AS DECIMAL(10,2)) AS balance
FROM balance_requests r
"""


def current_balance(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return reports.current_balance(lg.users, lg.transactions)


CURRENT_BALANCE_SQL = """
SELECT u.user_id, CAST(coalesce((SELECT sum(amount) FROM budget_transactions t WHERE t.user_id = u.user_id), 0)
                       AS DECIMAL(20,2)) AS balance
FROM budget_users u
"""


def balance_as_of_date(spark: SparkSession, root: str, cutoff=CUTOFF) -> DataFrame:
    lg = load_ledger(spark, root)
    return reports.balance_as_of_date(lg.users, lg.transactions, cutoff)


BALANCE_AS_OF_DATE_SQL = """
SELECT u.user_id,
       CAST(coalesce((SELECT sum(amount) FROM budget_transactions t
                      WHERE t.user_id = u.user_id AND t.date <= DATE '2024-12-31'), 0) AS DECIMAL(20,2)) AS balance,
       (SELECT count(*) FROM budget_transactions t WHERE t.user_id = u.user_id AND t.date <= DATE '2024-12-31')
         AS tx_count
FROM budget_users u
"""


def monthly_net_flow_all(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_net_flow_all(read_table(spark, root, "budget_transactions"))


MONTHLY_NET_FLOW_ALL_SQL = """
SELECT user_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(amount) AS DECIMAL(20,2)) AS balance, count(*) AS tx_count
FROM budget_transactions GROUP BY ALL
"""


def category_totals_all_months(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return reports.category_totals_all_months(lg.transactions, lg.categories)


CATEGORY_TOTALS_ALL_MONTHS_SQL = """
SELECT t.user_id, CAST(year(t.date) AS INTEGER) AS year, CAST(month(t.date) AS INTEGER) AS month,
       min(c.name) AS category, CAST(sum(t.amount) AS DECIMAL(20,2)) AS total, count(*) AS tx_count
FROM budget_transactions t JOIN budget_categories c ON t.category_id = c.category_id
GROUP BY t.user_id, year(t.date), month(t.date), lower(strip_accents(c.name))
"""


def spending_by_category_name(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return reports.spending_by_category_name(lg.transactions, lg.categories)


SPENDING_BY_CATEGORY_NAME_SQL = """
SELECT CAST(year(t.date) AS INTEGER) AS year, CAST(month(t.date) AS INTEGER) AS month,
       min(c.name) AS category, CAST(-sum(t.amount) AS DECIMAL(20,2)) AS expense,
       count(DISTINCT t.user_id) AS users, count(*) AS tx_count
FROM budget_transactions t JOIN budget_categories c ON t.category_id = c.category_id
WHERE t.amount < 0
GROUP BY year(t.date), month(t.date), lower(strip_accents(c.name))
"""


def category_year_over_year(spark: SparkSession, root: str, year: int = COMPARE_YEAR) -> DataFrame:
    lg = load_ledger(spark, root)
    return reports.category_year_over_year(lg.transactions, lg.categories, year)


CATEGORY_YEAR_OVER_YEAR_SQL = """
WITH g AS (
  SELECT t.user_id, min(c.name) AS category,
         CAST(coalesce(-sum(t.amount) FILTER (WHERE year(t.date) = 2025 AND t.amount < 0), 0) AS DECIMAL(20,2))
           AS expense_this,
         CAST(coalesce(-sum(t.amount) FILTER (WHERE year(t.date) = 2024 AND t.amount < 0), 0) AS DECIMAL(20,2))
           AS expense_prev,
         count(*) FILTER (WHERE t.amount < 0) AS neg
  FROM budget_transactions t JOIN budget_categories c ON t.category_id = c.category_id
  WHERE year(t.date) IN (2024, 2025)
  GROUP BY t.user_id, lower(strip_accents(c.name)))
SELECT user_id, category, expense_this, expense_prev,
       CAST(expense_this - expense_prev AS DECIMAL(20,2)) AS change FROM g WHERE neg > 0
"""


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return reports.user_activity_summary(lg.users, lg.categories, lg.transactions)


USER_ACTIVITY_SUMMARY_SQL = """
WITH t AS (
  SELECT user_id, count(*) AS tx_count, min(date) AS first_date, max(date) AS last_date,
         sum(CASE WHEN amount >= 0 THEN amount ELSE 0 END) AS income,
         sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS expense,
         count(DISTINCT category_id) AS categories_used
  FROM budget_transactions GROUP BY user_id),
c AS (SELECT user_id, count(*) AS categories_owned FROM budget_categories GROUP BY user_id)
SELECT u.user_id, coalesce(t.tx_count, 0) AS tx_count, t.first_date, t.last_date,
       CAST(coalesce(t.income, 0) AS DECIMAL(20,2)) AS income,
       CAST(coalesce(t.expense, 0) AS DECIMAL(20,2)) AS expense,
       CAST(coalesce(t.income, 0) - coalesce(t.expense, 0) AS DECIMAL(20,2)) AS balance,
       coalesce(t.categories_used, 0) AS categories_used, coalesce(c.categories_owned, 0) AS categories_owned
FROM budget_users u LEFT JOIN t ON t.user_id = u.user_id LEFT JOIN c ON c.user_id = u.user_id
"""


def dormant_users(spark: SparkSession, root: str, as_of=LATE_AS_OF, days: int = DORMANT_DAYS) -> DataFrame:
    lg = load_ledger(spark, root)
    return reports.dormant_users(lg.users, lg.transactions, as_of, days)


DORMANT_USERS_SQL = """
WITH s AS (
  SELECT user_id,
         count(*) FILTER (WHERE date > DATE '2025-12-31' - INTERVAL 180 DAY AND date <= DATE '2025-12-31') AS recent,
         max(date) FILTER (WHERE date <= DATE '2025-12-31') AS last_date,
         count(*) AS n, sum(amount) AS s
  FROM budget_transactions GROUP BY user_id)
SELECT u.user_id, s.last_date, coalesce(s.n, 0) AS tx_count, CAST(coalesce(s.s, 0) AS DECIMAL(20,2)) AS balance
FROM budget_users u LEFT JOIN s ON s.user_id = u.user_id
WHERE coalesce(s.recent, 0) = 0
"""


def future_dated_transactions(spark: SparkSession, root: str, as_of=LATE_AS_OF) -> DataFrame:
    return reports.future_dated_transactions(read_table(spark, root, "budget_transactions"), as_of)


FUTURE_DATED_TRANSACTIONS_SQL = """
SELECT tx_id, user_id, date, amount, CAST(date - DATE '2025-12-31' AS INTEGER) AS days_ahead
FROM budget_transactions WHERE date > DATE '2025-12-31'
"""


def top_expense_categories_per_user(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    lg = load_ledger(spark, root)
    return analytics.top_expense_categories_per_user(lg.transactions, lg.categories, k)


TOP_EXPENSE_CATEGORIES_PER_USER_SQL = """
WITH g AS (
  SELECT t.user_id, CAST(year(t.date) AS INTEGER) AS year, min(c.name) AS category,
         CAST(-sum(t.amount) FILTER (WHERE t.amount < 0) AS DECIMAL(20,2)) AS expense,
         count(*) FILTER (WHERE t.amount < 0) AS neg
  FROM budget_transactions t JOIN budget_categories c ON t.category_id = c.category_id
  GROUP BY t.user_id, year(t.date), lower(strip_accents(c.name))),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id, year ORDER BY expense DESC, category ASC) AS INTEGER)
             AS rank FROM g WHERE neg > 0)
SELECT user_id, year, rank, category, expense FROM r WHERE rank <= 3
"""


def largest_expenses_per_user(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return analytics.largest_expenses_per_user(read_table(spark, root, "budget_transactions"), k)


LARGEST_EXPENSES_PER_USER_SQL = """
WITH r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY amount ASC, tx_id ASC) AS INTEGER) AS rank
  FROM budget_transactions WHERE amount < 0)
SELECT user_id, rank, tx_id, date, amount, description FROM r WHERE rank <= 5
"""


def deficit_months(spark: SparkSession, root: str) -> DataFrame:
    return analytics.deficit_months(read_table(spark, root, "budget_transactions"))


DEFICIT_MONTHS_SQL = """
WITH m AS (
  SELECT user_id, year(date) * 12 + month(date) - 1 AS mi, sum(amount) AS net
  FROM budget_transactions GROUP BY user_id, year(date) * 12 + month(date) - 1),
d AS (SELECT *, mi - row_number() OVER (PARTITION BY user_id ORDER BY mi) AS grp FROM m WHERE net < 0)
SELECT user_id, CAST(mi // 12 AS INTEGER) AS year, CAST(mi % 12 + 1 AS INTEGER) AS month,
       CAST(-net AS DECIMAL(20,2)) AS shortfall,
       CAST(row_number() OVER (PARTITION BY user_id, grp ORDER BY mi) AS INTEGER) AS streak
FROM d
"""


def monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_statement(read_table(spark, root, "budget_transactions"))


MONTHLY_STATEMENT_SQL = """
WITH f AS (
  SELECT user_id, year(date) * 12 + month(date) - 1 AS mi,
         sum(CASE WHEN amount >= 0 THEN amount ELSE 0 END) AS income,
         sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS expense
  FROM budget_transactions GROUP BY ALL),
s AS (SELECT user_id, min(mi) AS lo, max(mi) AS hi FROM f GROUP BY user_id),
m AS (SELECT user_id, unnest(range(lo, hi + 1)) AS mi FROM s),
x AS (
  SELECT m.user_id, m.mi, coalesce(f.income, 0) AS income, coalesce(f.expense, 0) AS expense
  FROM m LEFT JOIN f ON f.user_id = m.user_id AND f.mi = m.mi),
o AS (
  SELECT *, coalesce(sum(income - expense) OVER (PARTITION BY user_id ORDER BY mi
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening FROM x)
SELECT user_id, CAST(mi // 12 AS INTEGER) AS year, CAST(mi % 12 + 1 AS INTEGER) AS month,
       CAST(opening AS DECIMAL(20,2)) AS opening, CAST(income AS DECIMAL(20,2)) AS income,
       CAST(expense AS DECIMAL(20,2)) AS expense, CAST(opening + income - expense AS DECIMAL(20,2)) AS closing
FROM o
"""


def approx_active_users_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_active_users_by_month(read_table(spark, root, "budget_transactions"))


def approx_expense_percentiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return analytics.approx_expense_percentiles_by_category(lg.transactions, lg.categories)


def ledger_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return quality.ledger_integrity_audit(lg.users, lg.categories, lg.transactions)


# Violations per rule; repeats count rows beyond the first per key, emails compare ignoring
# case and accents, and null references count only as missing.
LEDGER_INTEGRITY_AUDIT_SQL = """
SELECT 'users_key_missing' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM budget_users
UNION ALL SELECT 'users_key_repeated', count(user_id) - count(DISTINCT user_id) FROM budget_users
UNION ALL SELECT 'users_name_missing', count(*) FILTER (WHERE name IS NULL) FROM budget_users
UNION ALL SELECT 'users_name_too_long', count(*) FILTER (WHERE length(name) > 100) FROM budget_users
UNION ALL SELECT 'users_email_too_long', count(*) FILTER (WHERE length(email) > 100) FROM budget_users
UNION ALL SELECT 'users_email_repeated',
  count(email) - count(DISTINCT lower(strip_accents(email))) FROM budget_users
UNION ALL SELECT 'categories_key_missing', count(*) FILTER (WHERE category_id IS NULL) FROM budget_categories
UNION ALL SELECT 'categories_key_repeated', count(category_id) - count(DISTINCT category_id) FROM budget_categories
UNION ALL SELECT 'categories_required_missing', count(*) FILTER (WHERE user_id IS NULL OR name IS NULL)
  FROM budget_categories
UNION ALL SELECT 'categories_user_unknown', count(*) FROM budget_categories
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM budget_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'categories_name_too_long', count(*) FILTER (WHERE length(name) > 50) FROM budget_categories
UNION ALL SELECT 'transactions_key_missing', count(*) FILTER (WHERE tx_id IS NULL) FROM budget_transactions
UNION ALL SELECT 'transactions_key_repeated', count(tx_id) - count(DISTINCT tx_id) FROM budget_transactions
UNION ALL SELECT 'transactions_required_missing',
  count(*) FILTER (WHERE user_id IS NULL OR category_id IS NULL OR date IS NULL OR amount IS NULL)
  FROM budget_transactions
UNION ALL SELECT 'transactions_user_unknown', count(*) FROM budget_transactions
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM budget_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'transactions_category_unknown', count(*) FROM budget_transactions
  WHERE category_id IS NOT NULL
    AND category_id NOT IN (SELECT category_id FROM budget_categories WHERE category_id IS NOT NULL)
UNION ALL SELECT 'transactions_description_too_long', count(*) FILTER (WHERE length(description) > 255)
  FROM budget_transactions
"""


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_transactions(read_table(spark, root, "budget_transactions"))


DUPLICATE_TRANSACTIONS_SQL = """
SELECT min(tx_id) AS first_tx_id, user_id, category_id, date, amount, description, count(*) AS copies,
       list(tx_id ORDER BY tx_id)[2:] AS later_tx_ids
FROM budget_transactions
GROUP BY user_id, category_id, date, amount, description
HAVING count(*) >= 2
"""


def back_dated_transactions(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return quality.back_dated_transactions(read_table(spark, root, "budget_transactions"), days)


BACK_DATED_TRANSACTIONS_SQL = """
WITH p AS (
  SELECT tx_id, user_id, date,
         max(date) OVER (PARTITION BY user_id ORDER BY tx_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS prior_max_date
  FROM budget_transactions)
SELECT tx_id, user_id, date, prior_max_date, CAST(prior_max_date - date AS INTEGER) AS days_back
FROM p WHERE prior_max_date - date > 30
"""


def cross_user_category_use(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return quality.cross_user_category_use(lg.transactions, lg.categories)


CROSS_USER_CATEGORY_USE_SQL = """
SELECT t.tx_id, t.user_id, t.category_id, c.user_id AS owner_id, c.name AS category, t.amount
FROM budget_transactions t JOIN budget_categories c ON t.category_id = c.category_id
WHERE c.user_id <> t.user_id
"""


def duplicate_category_names(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return quality.duplicate_category_names(lg.categories, lg.transactions)


DUPLICATE_CATEGORY_NAMES_SQL = """
WITH g AS (
  SELECT user_id, lower(strip_accents(name)) AS k, min(name) AS name, list(category_id ORDER BY category_id) AS category_ids
  FROM budget_categories GROUP BY user_id, lower(strip_accents(name)) HAVING count(*) >= 2)
SELECT g.user_id, g.name, g.category_ids,
       (SELECT count(*) FROM budget_transactions t WHERE list_contains(g.category_ids, t.category_id)) AS tx_count
FROM g
"""


def recurring_expenses(spark: SparkSession, root: str, min_months: int = analytics.RECURRING_MIN_MONTHS) -> DataFrame:
    return analytics.recurring_expenses(read_table(spark, root, "budget_transactions"), min_months)


RECURRING_EXPENSES_SQL = """
WITH m AS (
  SELECT user_id, lower(trim(split_part(description, ' - ', 1))) AS merchant,
         year(date) * 12 + month(date) - 1 AS mi, count(*) AS n, sum(amount) AS s, min(date) AS d0, max(date) AS d1
  FROM budget_transactions WHERE amount < 0 AND description IS NOT NULL GROUP BY ALL)
SELECT user_id, merchant, count(*) AS months, sum(n) AS tx_count, CAST(-sum(s) AS DECIMAL(20,2)) AS total_expense,
       min(d0) AS first_date, max(d1) AS last_date
FROM m GROUP BY user_id, merchant HAVING count(*) >= 3
"""


def account_statement(
    spark: SparkSession, root: str, user_id: int | None = None, year: int | None = None, month: int | None = None
) -> DataFrame:
    lg = load_ledger(spark, root)
    return history.account_statement(lg.transactions, lg.categories, user_id, year, month)


ACCOUNT_STATEMENT_SQL = """
SELECT t.tx_id, t.user_id, t.date, c.name AS category, t.amount, t.description,
       CAST(sum(t.amount) OVER (PARTITION BY t.user_id ORDER BY t.date, t.tx_id) AS DECIMAL(20,2)) AS balance
FROM budget_transactions t LEFT JOIN budget_categories c ON t.category_id = c.category_id
"""


def balance_as_known_on(spark: SparkSession, root: str) -> DataFrame:
    return history.balance_as_known_on(
        read_table(spark, root, "budget_transactions"), read_table(spark, root, "budget_arrivals")
    )


# Every pair of month ends per user, of which those stay that tell something new.
BALANCE_AS_KNOWN_ON_SQL = """
WITH t AS (
  SELECT t.user_id, t.date, t.amount, v.arrived_on
  FROM budget_transactions t LEFT JOIN budget_arrivals v ON t.tx_id = v.tx_id),
m AS (
  SELECT user_id, unnest(generate_series(date_trunc('month', min(arrived_on)), date_trunc('month', max(arrived_on)),
                                         INTERVAL 1 MONTH)) AS start
  FROM t WHERE arrived_on IS NOT NULL GROUP BY user_id),
e AS (SELECT user_id, last_day(CAST(start AS DATE)) AS day FROM m),
p AS (
  SELECT b.user_id, b.day AS booked_until, k.day AS known_on,
         coalesce(sum(CASE WHEN t.date <= b.day AND (t.arrived_on IS NULL OR t.arrived_on <= k.day) THEN t.amount END), 0) AS balance
  FROM e b JOIN e k ON k.user_id = b.user_id AND k.day >= b.day JOIN t ON t.user_id = b.user_id
  GROUP BY b.user_id, b.day, k.day),
c AS (SELECT *, lag(balance) OVER (PARTITION BY user_id, booked_until ORDER BY known_on) AS before FROM p)
SELECT user_id, booked_until, known_on, CAST(balance AS DECIMAL(20,2)) AS balance
FROM c WHERE known_on = booked_until OR balance <> before
"""


def monthly_balance_history(spark: SparkSession, root: str) -> DataFrame:
    return history.monthly_balance_history(
        read_table(spark, root, "budget_transactions"), read_table(spark, root, "budget_arrivals")
    )


MONTHLY_BALANCE_HISTORY_SQL = """
WITH a AS (
  SELECT t.*, v.arrived_on, sum(amount) OVER (PARTITION BY user_id ORDER BY t.tx_id) AS running
  FROM budget_transactions t LEFT JOIN budget_arrivals v ON t.tx_id = v.tx_id),
m AS (
  SELECT user_id, unnest(generate_series(date_trunc('month', min(arrived_on)), date_trunc('month', max(arrived_on)),
                                         INTERVAL 1 MONTH)) AS start
  FROM a WHERE arrived_on IS NOT NULL GROUP BY user_id)
SELECT m.user_id, CAST(year(m.start) AS INTEGER) AS year, CAST(month(m.start) AS INTEGER) AS month,
       CAST(coalesce(sum(amount) FILTER (WHERE arrived_on IS NULL OR arrived_on < m.start + INTERVAL 1 MONTH), 0)
            AS DECIMAL(20,2)) AS balance,
       CAST(coalesce(sum(amount) FILTER (WHERE date < m.start + INTERVAL 1 MONTH), 0) AS DECIMAL(20,2)) AS booked_balance,
       count(*) FILTER (WHERE running < 0 AND date_trunc('month', arrived_on) = m.start) AS warnings
FROM m JOIN a ON a.user_id = m.user_id GROUP BY m.user_id, m.start
"""


def independent_account_groups(spark: SparkSession, root: str) -> DataFrame:
    lg = load_ledger(spark, root)
    return grouping.independent_account_groups(lg.users, lg.categories, lg.transactions)


INDEPENDENT_ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE l AS (
  SELECT DISTINCT t.user_id AS a, c.user_id AS b
  FROM budget_transactions t JOIN budget_categories c ON t.category_id = c.category_id
  WHERE t.user_id IN (SELECT user_id FROM budget_users) AND c.user_id IN (SELECT user_id FROM budget_users)),
e AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
r AS (SELECT user_id, user_id AS other FROM budget_users
      UNION SELECT r.user_id, e.b FROM r JOIN e ON e.a = r.other),
g AS (SELECT user_id, min(other) AS group_id FROM r GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS members FROM g
"""


def unusual_expenses(spark: SparkSession, root: str, factor: float = 10, min_count: int = 5) -> DataFrame:
    lg = load_ledger(spark, root)
    return grouping.unusual_expenses(lg.transactions, lg.categories, factor, min_count)


UNUSUAL_EXPENSES_SQL = """
WITH e AS (
  SELECT t.tx_id, t.user_id, t.date, c.name, -t.amount AS expense, lower(strip_accents(c.name)) AS k
  FROM budget_transactions t JOIN budget_categories c ON t.category_id = c.category_id WHERE t.amount < 0),
n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, k ORDER BY expense) AS i, count(*) OVER (PARTITION BY user_id, k) AS n FROM e),
g AS (
  SELECT user_id, k, min(name) AS category,
         CAST(sum(expense) FILTER (WHERE i IN ((n + 1) // 2, n // 2 + 1)) * 1000
              / count(*) FILTER (WHERE i IN ((n + 1) // 2, n // 2 + 1)) AS BIGINT) AS mills
  FROM n GROUP BY user_id, k HAVING count(*) >= 5)
SELECT e.tx_id, e.user_id, e.date, g.category, e.expense, CAST(g.mills / 1000 AS DECIMAL(12,3)) AS typical
FROM e JOIN g ON e.user_id = g.user_id AND e.k = g.k WHERE e.expense * 1000 > 10 * g.mills
"""


def similar_descriptions(spark: SparkSession, root: str, factor: float = 10) -> DataFrame:
    return spellings.similar_descriptions(read_table(spark, root, "budget_transactions"), factor)


SIMILAR_DESCRIPTIONS_SQL = """
WITH d AS (
  SELECT description, count(*) AS uses, nfc_normalize(lower(nfc_normalize(trim(description)))) AS form,
         regexp_replace(description, '[^0-9]', '', 'g') AS digits
  FROM budget_transactions WHERE trim(description) != '' GROUP BY description),
pairs AS (
  SELECT a.description, a.uses, b.description AS correction, b.uses AS correction_uses, a.form != b.form AS error
  FROM d a JOIN d b ON a.digits = b.digits AND b.uses >= 10 * a.uses
  WHERE a.form = b.form
     OR (length(a.form) >= 5 AND length(b.form) >= 5 AND damerau_levenshtein(a.form, b.form) = 1))
SELECT description, uses, correction, correction_uses FROM pairs
QUALIFY row_number() OVER (PARTITION BY description ORDER BY error, correction_uses DESC, correction) = 1
"""
