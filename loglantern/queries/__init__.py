"""Predefined queries over a snapshot: a directory with one ``NAME.parquet`` table per input.

Each query is a function of ``(spark, data_dir)``. Each query module has a matching ``*_sql`` module
with the equivalent DuckDB SQL, and the tests compare their results.
"""
