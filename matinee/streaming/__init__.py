"""Structured Streaming jobs. Those that take ``(spark, data_dir)`` process all available data in
the directory's tables and return the stored results.

Each ``*_sql`` module holds DuckDB reference queries used to test the corresponding job module.
"""
