"""Reusable column expressions that take columns and return a column."""
