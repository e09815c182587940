"""Preconfigured jobs and reports that run on a folder of Parquet tables.

Each plan is a function ``(spark, folder) -> DataFrame``. Plans that write output use a new scratch
directory in the shared folder and return the written data. The ``*_sql`` modules define the expected
results of the corresponding plans in DuckDB SQL.
"""
