"""DataFrame operators over the ledger. Each takes and returns DataFrames and reads nothing."""
