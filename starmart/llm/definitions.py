"""Brute-force DuckDB reference queries for testing the deduplication jobs."""

from importlib.resources import files

_FOLDER = files(__package__) / "sql"

EXACT_DUPLICATES_SQL = (_FOLDER / "exact_duplicates.sql").read_text(encoding="utf-8")
NEAR_DUPLICATES_SQL = (_FOLDER / "near_duplicates.sql").read_text(encoding="utf-8")
REPEATED_PASSAGES_SQL = (_FOLDER / "repeated_passages.sql").read_text(encoding="utf-8")
