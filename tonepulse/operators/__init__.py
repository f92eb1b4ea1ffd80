"""DataFrame operators: scoring, windows, reports, audits and rankings.

Every operator maps DataFrames to a DataFrame and leaves planning to Catalyst.
"""
