"""Predefined queries over a directory of Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame`` that passes the tables to a job, an
analysis, a model or a stream. Queries that write output use a new directory under
``spark.checkpoint.dir`` and return the data read back from it.

Each ``<module>_sql.py`` contains reference implementations of ``<module>.py`` in plain DuckDB SQL.
The tests compare their results.
"""
