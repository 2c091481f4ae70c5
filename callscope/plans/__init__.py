"""Queries over the landed feeds.

Each query is a pure DataFrame function of its input tables, plus a ``*_job(spark, data_dir)``
that reads them from a landing folder. Where SQL can state what a query returns, a DuckDB
statement of the same result sits beside it as a ``*_SQL`` constant; the tests run both and
compare.
"""
