"""Predefined queries over a data directory.

Each is a function of ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per
table. Queries that persist data write to a new folder under ``spark.checkpoint.dir`` and never
modify ``data_dir``. The ``*_sql`` modules provide equivalent DuckDB SQL queries for the tests.
"""
