"""Spark jobs, organized into one package per domain.

Each job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write files accept
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each package's ``sql`` directory
holds DuckDB SQL reference implementations of its exact jobs, which the tests use to verify the results.
"""
