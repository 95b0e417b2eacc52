"""Named queries over a directory of Parquet tables.

Each query is a function of `(spark, data_dir)` that reads its inputs, runs one of the library's
jobs with standard parameters and returns a DataFrame. Jobs that write tables use scratch space and
read the result back. The `sql` directory holds independent reference queries for the tests.
"""
