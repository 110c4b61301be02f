"""Report and balance jobs against their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from kassabok.plans import balance_jobs, ledger_jobs, report_jobs
from tests.oracle import assert_same, duck

CASES = [
    (report_jobs.transactions_report, report_jobs.TRANSACTIONS_REPORT_SQL),
    (report_jobs.transactions_with_user_report, report_jobs.TRANSACTIONS_WITH_USER_REPORT_SQL),
    (report_jobs.monthly_category_totals, report_jobs.MONTHLY_CATEGORY_TOTALS_SQL),
    (report_jobs.yearly_income_expense_summary, report_jobs.YEARLY_INCOME_EXPENSE_SUMMARY_SQL),
    (report_jobs.monthly_balance, report_jobs.MONTHLY_BALANCE_SQL),
    (report_jobs.current_balance, report_jobs.CURRENT_BALANCE_SQL),
    (report_jobs.balance_as_of_date, report_jobs.BALANCE_AS_OF_DATE_SQL),
    (report_jobs.monthly_net_flow_all, report_jobs.MONTHLY_NET_FLOW_ALL_SQL),
    (report_jobs.category_totals_all_months, report_jobs.CATEGORY_TOTALS_ALL_MONTHS_SQL),
    (report_jobs.spending_by_category_name, report_jobs.SPENDING_BY_CATEGORY_NAME_SQL),
    (report_jobs.category_year_over_year, report_jobs.CATEGORY_YEAR_OVER_YEAR_SQL),
    (report_jobs.user_activity_summary, report_jobs.USER_ACTIVITY_SUMMARY_SQL),
    (report_jobs.dormant_users, report_jobs.DORMANT_USERS_SQL),
    (report_jobs.future_dated_transactions, report_jobs.FUTURE_DATED_TRANSACTIONS_SQL),
    (report_jobs.top_expense_categories_per_user, report_jobs.TOP_EXPENSE_CATEGORIES_PER_USER_SQL),
    (report_jobs.largest_expenses_per_user, report_jobs.LARGEST_EXPENSES_PER_USER_SQL),
    (report_jobs.deficit_months, report_jobs.DEFICIT_MONTHS_SQL),
    (report_jobs.monthly_statement, report_jobs.MONTHLY_STATEMENT_SQL),
    (report_jobs.duplicate_transactions, report_jobs.DUPLICATE_TRANSACTIONS_SQL),
    (report_jobs.back_dated_transactions, report_jobs.BACK_DATED_TRANSACTIONS_SQL),
    (report_jobs.cross_user_category_use, report_jobs.CROSS_USER_CATEGORY_USE_SQL),
    (report_jobs.duplicate_category_names, report_jobs.DUPLICATE_CATEGORY_NAMES_SQL),
    (report_jobs.recurring_expenses, report_jobs.RECURRING_EXPENSES_SQL),
    (report_jobs.ledger_integrity_audit, report_jobs.LEDGER_INTEGRITY_AUDIT_SQL),
    (report_jobs.account_statement, report_jobs.ACCOUNT_STATEMENT_SQL),
    (report_jobs.monthly_balance_history, report_jobs.MONTHLY_BALANCE_HISTORY_SQL),
    (report_jobs.balance_as_known_on, report_jobs.BALANCE_AS_KNOWN_ON_SQL),
    (report_jobs.independent_account_groups, report_jobs.INDEPENDENT_ACCOUNT_GROUPS_SQL),
    (report_jobs.unusual_expenses, report_jobs.UNUSUAL_EXPENSES_SQL),
    (report_jobs.similar_descriptions, report_jobs.SIMILAR_DESCRIPTIONS_SQL),
    (ledger_jobs.category_rename_merge, ledger_jobs.CATEGORY_RENAME_MERGE_SQL),
    (balance_jobs.running_balance, balance_jobs.RUNNING_BALANCE_SQL),
    (balance_jobs.negative_balance_warnings, balance_jobs.NEGATIVE_BALANCE_WARNINGS_SQL),
    (balance_jobs.first_negative_transaction, balance_jobs.FIRST_NEGATIVE_TRANSACTION_SQL),
    (balance_jobs.lowest_balance_per_user, balance_jobs.LOWEST_BALANCE_PER_USER_SQL),
    (balance_jobs.overdraft_episodes, balance_jobs.OVERDRAFT_EPISODES_SQL),
    (balance_jobs.overdrawn_users, balance_jobs.OVERDRAWN_USERS_SQL),
    (balance_jobs.warnings_by_category_name, balance_jobs.WARNINGS_BY_CATEGORY_NAME_SQL),
    (balance_jobs.warnings_reconciliation, balance_jobs.WARNINGS_RECONCILIATION_SQL),
    (balance_jobs.latest_warnings, balance_jobs.LATEST_WARNINGS_SQL),
    (balance_jobs.warning_counts_by_user_month, balance_jobs.WARNING_COUNTS_BY_USER_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_root, job, sql):
    assert_same(job(spark, small_root), duck(small_root), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, job, sql):
    """The odd tables hold nulls, repeated rows and repeated keys."""
    assert_same(job(spark, odd_root), duck(odd_root), sql)
