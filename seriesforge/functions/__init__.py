"""Scalar SQL expression builders.

Each helper takes and returns Spark SQL strings for use in ``selectExpr``, ``where`` or ``expr``.
This lets a wide projection use a single JVM call instead of several per column. None of the
expressions depends on the session's time zone, locale or ANSI mode.
"""
