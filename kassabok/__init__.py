"""kassabok: a budget ledger (users, categories, signed transactions, negative-balance
warnings) processed as Spark DataFrame jobs over all account holders at once.

Layout:
  sources/    table schemas, typed reads and writes of the stored ledger
  functions/  column helpers: money, dates, name matching, skew-safe running totals, ids
  operators/  DataFrame -> DataFrame operators (reports, balances, ingest, deletes, ...)
  plans/      runnable jobs over a ledger folder, SQL views and the SQL function
  streaming/  Structured Streaming ingest of submitted transactions
"""

__version__ = "0.1.0"
