"""Predefined jobs that run on a data directory containing the tables in ``schemas.TABLES``.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The data directory is never
modified: load and export jobs write to a new directory under ``spark.checkpoint.dir``.

Each module's ``*_sql.py`` counterpart provides equivalent DuckDB SQL where possible.
"""
