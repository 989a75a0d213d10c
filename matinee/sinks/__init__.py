"""Output sinks: Parquet tables with idempotent writes, the result store and the rating archive."""
