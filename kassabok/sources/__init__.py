"""Stored ledger tables: declared schemas, strict typed reads and writes."""

from kassabok.sources.schemas import (
    ALL_TABLES,
    BALANCE_REQUESTS,
    CATEGORIES,
    CATEGORY_REQUESTS,
    LEDGER_TABLES,
    TRANSACTIONS,
    TX_SUBMISSIONS,
    USER_SIGNUPS,
    USERS,
    WARNINGS,
)
from kassabok.sources.tables import Ledger, SchemaMismatch, load_ledger, read_table, table_path

__all__ = [
    "ALL_TABLES", "BALANCE_REQUESTS", "CATEGORIES", "CATEGORY_REQUESTS", "LEDGER_TABLES",
    "TRANSACTIONS", "TX_SUBMISSIONS", "USER_SIGNUPS", "USERS", "WARNINGS",
    "Ledger", "SchemaMismatch", "load_ledger", "read_table", "table_path",
]
