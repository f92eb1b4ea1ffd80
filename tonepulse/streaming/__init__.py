"""Structured Streaming jobs: ingest and label posts, keep windows and counts.

Each micro-batch is handled in ``foreachBatch`` with ordinary DataFrame code:
it is labelled by the lexicon join, written under its batch id (so a replay
replaces rather than adds), and optional steps maintain the recent window,
running counts and report tables from versioned per-batch snapshots.
"""
