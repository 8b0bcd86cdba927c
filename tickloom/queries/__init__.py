"""Predefined queries that run each operator and job against a dataset directory.

A dataset directory contains one ``<table>.parquet`` per feed and table. Each query takes a session and such
a directory and returns a DataFrame. Queries that write operate on copies in a temporary directory under
``spark.checkpoint.dir`` and return what they read back; the dataset itself is never modified.

The ``*_sql`` modules provide reference implementations in DuckDB SQL, and the tests compare the results.
"""
