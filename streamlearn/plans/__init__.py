"""Predefined jobs that run on a directory of tables.

Each job is a function that takes a SparkSession and that directory, processes all available data
and returns the result. Anything it writes (checkpoints, quarantined rows, state, output) goes to
a new directory under `spark.checkpoint.dir`, named after the job.

Where a result can be expressed in SQL, the matching `_sql` module provides a DuckDB reference
query that is independent of the Spark code. The tests compare the two.
"""
