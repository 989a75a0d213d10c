"""Data sources: Parquet tables, text files, message topics and archive replays."""
