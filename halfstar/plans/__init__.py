"""Batch jobs, grouped by topic. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each topic has a companion ``*_sql`` module that computes the same results in plain
DuckDB SQL, as an independent reference implementation for the tests.
"""
