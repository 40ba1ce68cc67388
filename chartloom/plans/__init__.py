"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each
module also defines the DataFrame transformations that its jobs are built from.

In all jobs, strings are compared byte for byte, dates are in UTC, and duplicate rows are counted.
"""
