"""Structured Streaming jobs that keep tables, monitors and the export up to date."""
