"""Predefined queries over a directory of flight datasets.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, a ``*_SQL``
constant next to the query holds the DuckDB equivalent, and the tests compare the two.
"""
