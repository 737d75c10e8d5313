"""Predefined queries and jobs over an archive directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs also take an ``output_dir`` for the
tables and models they publish; if omitted, they write to scratch space scoped to the Spark
application. Each ``*_sql`` module holds DuckDB SQL reference implementations of its companion
module, which the tests compare against.
"""
