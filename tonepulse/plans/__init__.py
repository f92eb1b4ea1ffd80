"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads its tables, applies the operators and returns a DataFrame; jobs
that maintain stores or streams also write them. Jobs with a DuckDB statement
of their result keep it in ``sql/<job>.sql`` beside this package, over views
named after the tables.
"""
