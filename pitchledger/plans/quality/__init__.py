"""Data quality checks for validating the archive and diagnosing data test failures."""
