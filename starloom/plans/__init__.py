"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, folder)``.

Each ``x_sql`` module holds DuckDB reference SQL for the queries in module ``x``, over the same
tables. The tests compare the results of the two.
"""
