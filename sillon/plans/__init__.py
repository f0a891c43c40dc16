"""Batch jobs.

Every job is a function that takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that
publish files also take ``output_dir``, which defaults to a new directory in shared storage.
The ``*_sql`` modules provide DuckDB SQL reference implementations that the tests compare against.
"""
