"""Restartable batch jobs composed from the library's steps."""
