"""Built-in queries over a data directory, each with the signature ``(spark, data_dir)``.

The directory contains one ``<table>.parquet`` per table and is treated as read-only; queries write
to a new scratch directory. Most queries have a matching ``<NAME>_SQL``, an unoptimized reference
implementation in DuckDB SQL. It documents the query, and the tests compare the two results.
"""
