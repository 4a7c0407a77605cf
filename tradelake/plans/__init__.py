"""Queries of the flow: each is a function ``(spark, data_dir) -> DataFrame`` over the landing
tables found in ``data_dir``."""
