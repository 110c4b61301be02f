"""Runnable jobs: each reads a ledger folder (one Parquet table per name) and returns a
DataFrame. Parameters have documented defaults; every job reads whole tables."""
