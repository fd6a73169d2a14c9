"""Tests for the corpus operators. All texts, addresses and insults are synthetic test data."""
