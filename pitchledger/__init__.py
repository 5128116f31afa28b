"""Spark pipelines that build marts, quality checks and models from football league snapshots."""

__version__ = "0.1.0"
