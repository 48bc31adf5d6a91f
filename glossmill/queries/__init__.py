"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

Each runs one operator or job over the input tables in ``data_dir`` with the settings in
``presets``. Jobs run in a new workspace in the cluster's shared directory, so ``data_dir`` is never
modified. The ``*_sql`` modules provide equivalent DuckDB queries for results expressible in SQL.
"""
