"""Batch jobs.

Each job takes a Spark session and the directory containing the input tables, and returns its
result. Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds plain DuckDB reference queries for the
corresponding job module, and the tests compare their results.
"""
