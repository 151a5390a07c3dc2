"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the directory containing the tables as ``<name>.parquet``.
Queries that write output use a new directory under ``spark.checkpoint.dir``. Where possible, a
query is paired with equivalent DuckDB SQL, which the tests use as a reference.
"""
