"""Health-insurance market analytics on Spark: ingest, star schema, checks and reports."""

__version__ = "0.1.0"
