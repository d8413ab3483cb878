"""Predefined queries over a directory of crawled Parquet tables.

Each query is a function of ``(spark, data_dir)`` that reads only the columns it needs and returns a
DataFrame. Queries that write a table also take an ``output`` directory, which defaults to a scratch
directory. Queries expressible in SQL have an equivalent in ``sql/``, and the tests compare the two.
"""
