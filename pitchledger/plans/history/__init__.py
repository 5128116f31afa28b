"""Change history and point-in-time queries over snapshots."""
