"""Batch jobs.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write output
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module has a companion ``*_sql.py`` with equivalent DuckDB reference queries for the tests.
"""
