"""Structured Streaming jobs: summaries, landing monitor and workbook ingest.

Each stream is stateless inside Spark: every micro-batch is merged into
stored tables idempotently (by key, or by its batch id), so re-running a
batch after a restart from the checkpoint neither loses nor double-counts
rows, and no state store grows with the data.
"""
