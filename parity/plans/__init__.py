"""Comparison and repair jobs over named tables in one folder.

Each job is a function ``(spark, folder)`` that reads ``<folder>/<table>.parquet``
and returns a DataFrame. Jobs that write reports, staged changes or repaired
tables put them in a fresh run folder under the session's
``spark.checkpoint.dir``.
"""
