"""Named queries over a directory of Parquet tables; each is a function of ``(spark, data_dir)``.

A query module's companion ``<module>_sql`` holds the equivalent DuckDB SQL, which the tests use
to compute expected results.
"""
