"""Ingestion of configured leagues into validated snapshots, and raw document maintenance."""
