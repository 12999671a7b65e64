"""Scalar functions.

``sql``, ``numbers``, ``text`` and ``strict_json`` take and return Spark SQL expression strings for
use in ``selectExpr``, ``where``, ``expr`` or ``spark.sql``; they run in the JVM. ``markup``,
``front_matter`` and ``fuzzy`` are small Python helpers for operations with no Spark built-in,
and ``arrow`` applies such a helper to a column as an Arrow UDF.
"""
