"""League tables, team records and match statistics."""
