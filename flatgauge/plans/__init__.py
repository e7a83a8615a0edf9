"""Predefined queries. Each takes a SparkSession and a directory of `<table>.parquet` tables, and returns a DataFrame.

A query combines operators and jobs with fixed parameters. Any output is written to a new directory under
`spark.checkpoint.dir`; call the job directly to set the output path. SQL equivalents, where possible, are in `sql/`.
"""
