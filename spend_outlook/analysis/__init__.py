"""Questions about spend, and the transformations that answer them. Nothing here changes a stored table.

A query is a function of a session and ``tables``, and returns a DataFrame. The tables may be a folder that holds each
as ``NAME.parquet``, a catalog, a database or DataFrames by name. Beside the modules, ``sql/`` states the same results
in plain SQL, which the tests compare them with.
"""
