"""Named queries and warehouse jobs.

Every query is a function ``(spark, folder, **parameters) -> DataFrame`` over a
folder holding the staged tables as ``<name>.parquet``.
"""
