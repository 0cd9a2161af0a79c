"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.  The
run date of the layer build is fixed per query (``AS_OF``) so that results are
reproducible; library callers pass their own date to the operators.
"""
