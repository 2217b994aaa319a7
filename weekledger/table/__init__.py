"""Keyed tables stored as plain Parquet folders: commits, time travel, catalog sync and maintenance."""
