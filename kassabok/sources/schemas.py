"""Declared column types of the stored ledger and of the raw client inputs.

Ids are 64-bit: a ledger of this size passes 2^31 rows. Money is exact: DECIMAL(10,2) when
stored, DECIMAL(16,2) for running balances and DECIMAL(20,2) for totals.
"""

from pyspark.sql import types as T

AMOUNT = T.DecimalType(10, 2)
BALANCE = T.DecimalType(16, 2)
TOTAL = T.DecimalType(20, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("user_id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()))

CATEGORIES = _schema(("category_id", T.LongType()), ("user_id", T.LongType()), ("name", T.StringType()))

TRANSACTIONS = _schema(
    ("tx_id", T.LongType()),
    ("user_id", T.LongType()),
    ("category_id", T.LongType()),
    ("date", T.DateType()),
    ("amount", AMOUNT),
    ("description", T.StringType()),
)

WARNINGS = _schema(
    ("warning_id", T.LongType()),
    ("tx_id", T.LongType()),
    ("user_id", T.LongType()),
    ("message", T.StringType()),
    ("created_at", T.TimestampType()),
)

USER_SIGNUPS = _schema(("seq", T.LongType()), ("name", T.StringType()), ("email", T.StringType()))

CATEGORY_REQUESTS = _schema(("seq", T.LongType()), ("user_id", T.LongType()), ("name", T.StringType()))

TX_SUBMISSIONS = _schema(
    ("seq", T.LongType()),
    ("user_id", T.LongType()),
    ("category_id", T.LongType()),
    ("date", T.StringType()),
    ("amount", T.DoubleType()),
    ("tx_type", T.StringType()),
    ("description", T.StringType()),
)

# A second feed of submissions, stamped with the time each first arrived.
TIMED_SUBMISSIONS = T.StructType([*TX_SUBMISSIONS.fields, T.StructField("arrived_at", T.TimestampType())])

ARRIVALS = _schema(("tx_id", T.LongType()), ("arrived_on", T.DateType()))

BALANCE_REQUESTS = _schema(
    ("request_id", T.LongType()), ("user_id", T.LongType()), ("month", T.IntegerType()), ("year", T.IntegerType())
)

# Stored table name -> declared schema, for the four ledger tables.
LEDGER_TABLES = {
    "budget_users": USERS,
    "budget_categories": CATEGORIES,
    "budget_transactions": TRANSACTIONS,
    "balance_warnings": WARNINGS,
}

# Every table a job may read, with its declared schema.
ALL_TABLES = {
    **LEDGER_TABLES,
    "user_signups": USER_SIGNUPS,
    "category_requests": CATEGORY_REQUESTS,
    "tx_submissions": TX_SUBMISSIONS,
    "balance_requests": BALANCE_REQUESTS,
    "timed_submissions": TIMED_SUBMISSIONS,
    "budget_arrivals": ARRIVALS,
}
