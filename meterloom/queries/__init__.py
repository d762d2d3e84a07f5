"""Predefined queries and jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that depend on a pricing run take ``settings``. Jobs that write output take ``output_root``, which
defaults to a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in plain SQL,
``sql/<name>.sql`` is the reference implementation that the tests compare the query against.
"""
