"""Structured Streaming over submitted transactions: checks, ids, balances and monthly
totals kept up to date per micro-batch, resumable from a checkpoint."""
