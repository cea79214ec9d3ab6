"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs with an `output_dir` parameter also write their tables, reports and quarantined rows to that
directory. It defaults to a new directory under `spark.checkpoint.dir`.

Each `<name>_sql` module holds DuckDB SQL reference implementations of the jobs in `<name>`, used by the tests.
"""
