"""Predefined queries with the signature ``query(spark, data_dir)`` that read a directory of input tables.

Queries that write use a scratch folder and return the data read back from it; the input is never
modified. Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query holds the
DuckDB equivalent, and the tests compare the two results.
"""
