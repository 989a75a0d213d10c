"""Batch jobs. Jobs that take ``(spark, data_dir)`` read their tables from that directory.

Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
