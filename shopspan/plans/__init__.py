"""Batch jobs, grouped by domain.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``. Jobs are composed of DataFrame transformations. A ``.sql`` file next to a job holds the
equivalent query in plain DuckDB SQL, and the tests compare the two results.
"""
