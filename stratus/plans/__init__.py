"""Whole jobs: each reads the tables of one folder and returns its result DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters with defaults. Where a
result can be stated in SQL, the module also holds that SQL as a constant named for
what it computes; it runs on DuckDB over the same tables and serves as an independent
check of the Spark plan.
"""
