"""Named queries over a snapshot folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify the snapshot: those that run a write job write to a scratch folder and read the
result back from there. The ``*_sql`` modules define the equivalent queries in DuckDB SQL.
"""
