"""Readers and writers for CSV batches, typed Parquet batches and quarantined rows, on any Hadoop file system."""
