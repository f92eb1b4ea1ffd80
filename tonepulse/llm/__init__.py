"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface, plus a job function
``job(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
