"""Column-level building blocks: payload codec, time handling and text tokens.

Each function maps columns to a column and runs inside whole-stage code
generation; none calls Python per row.
"""
