"""Parquet storage for the star schema: tables with atomic commits, loads and export."""
