"""Layouts and delimited file readers for the regulator's four sources."""
