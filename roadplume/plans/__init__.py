"""Batch jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write output also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain DuckDB SQL reference implementations that
the tests compare the corresponding jobs against.
"""
