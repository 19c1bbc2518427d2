"""Operators that turn raw text, web pages and vectors into training data.

Each module holds one operator; :mod:`fleetgauge.llm.queries` applies them to
tables kept as Parquet.  Nothing outside this package depends on it.
"""
