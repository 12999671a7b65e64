"""Predefined queries. Each takes a SparkSession and the folder containing the input tables.

Queries only wire tables to operators and jobs. Any query that writes output uses a new folder under
``spark.checkpoint.dir``. The accompanying ``.sql`` files are reference implementations in plain
DuckDB SQL, which the tests compare results against.
"""
