"""Batch jobs and reports, grouped by domain.

Each is a DataFrame transformation followed by a *query*: a `(spark, data_dir)` entry point that
runs it on the tables in a data directory with production settings. A `.sql` file named after the
query holds the equivalent plain SQL, and the tests check that both return the same result.
"""
