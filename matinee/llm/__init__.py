"""Operators that turn raw text and web pages into training data for language models.

Each operator reads only the specified columns, so other columns may have any name. Text offsets
are zero-based code point positions, and a span's end is exclusive.
"""
