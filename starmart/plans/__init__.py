"""Lazy DataFrame plans for cleaning, data quality checks and reports."""
