"""Batch jobs.

Every job takes a SparkSession and ``data``, which specifies the input table locations (see
``sporeprint.sources.catalog``), and returns its result as a DataFrame. Jobs that write files also take
``output_dir``, which defaults to a new directory under the session's shared directory.

The ``*_sql`` modules contain equivalent DuckDB reference queries, which the tests use to validate job output.
"""
