"""Predefined jobs that run on a folder of Parquet tables.

Each job takes ``(spark, folder)`` and returns a DataFrame. The folder is never modified. Jobs that
write use a new warehouse under ``spark.checkpoint.dir`` and return what they stored there, so they
are safe for dry runs on production data.

Most modules have a companion ``*_sql`` module with reference queries in plain DuckDB SQL. The
tests compare each job's output against them.
"""
