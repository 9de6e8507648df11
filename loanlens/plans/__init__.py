"""Spark jobs, with one package per subject area.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``. The ``.sql`` file named after a job holds the equivalent DuckDB query; the tests compare their results.
"""
