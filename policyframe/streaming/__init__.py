"""Batch merges and Structured Streaming jobs for rows that keep arriving."""
