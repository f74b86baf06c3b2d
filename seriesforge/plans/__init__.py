"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` read the landing tables in that directory and return a
DataFrame. Those that write also take a ``warehouse`` or ``output`` directory, which defaults to a
new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module with a DuckDB SQL reference implementation, written
independently of the Spark code. The tests compare their results.
"""
