"""Predefined queries that expose each report and job as ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a directory of Parquet extracts. Each job runs in full and writes its tables to a
new sandbox warehouse, so the extracts are never modified. ``sql/`` contains equivalent DuckDB SQL
for most queries, and the tests compare the results of the two.
"""
