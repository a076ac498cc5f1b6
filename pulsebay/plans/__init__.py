"""Runnable jobs: each takes a SparkSession and a folder of tables and returns a
DataFrame. Where a query's result can be stated in SQL, a ``*_SQL`` constant beside
it gives the same result over the same tables in DuckDB; the tests compare both."""
