"""Predefined queries that run the jobs on a directory of input tables.

Each query takes a SparkSession and the directory, and returns a DataFrame. Queries that write data
use a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide reference
implementations in plain DuckDB SQL, which the tests compare against.
"""
