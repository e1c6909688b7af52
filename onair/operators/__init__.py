"""Reusable DataFrame operators built from built-in Spark operations."""
