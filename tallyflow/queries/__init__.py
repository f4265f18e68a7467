"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

The folder contains one Parquet table per dataset; see :mod:`tallyflow.sources.tables`. Queries that
run a full job write to a new folder under ``spark.checkpoint.dir``. Each module has a companion
``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
