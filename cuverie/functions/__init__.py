"""Scalar transformations.

Most functions here take and return Spark SQL expression strings, as in ``fold(trim("winery"))``. Strings compose
inside lambdas, work in ``selectExpr``, ``where`` and ``spark.sql`` alike, and let a wide projection be built with one
JVM call per column instead of one per operator. ``cuverie.rules`` exposes them as Column and SQL functions. Only
``markup``, ``similarity``, ``ranking`` and ``warc_records`` run in Python workers.
"""
