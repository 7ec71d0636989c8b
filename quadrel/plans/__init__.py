"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The input tables are declared in `quadrel.sources.tables`. Each `*_sql` module reimplements its sibling module's
queries in DuckDB SQL, as an independent reference implementation for the tests.
"""
