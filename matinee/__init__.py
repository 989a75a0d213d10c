"""Movie-rating ingest, reports and recommendations as PySpark batch and streaming jobs."""
