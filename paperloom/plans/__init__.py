"""Batch jobs.

Every job is a function that takes ``(spark, data_dir, out_dir=None)`` and returns a DataFrame.
``data_dir`` holds the landed tables and is read-only. ``out_dir`` holds the output tables; jobs
that share it can read each other's results. See ``sources.warehouse``.
"""
