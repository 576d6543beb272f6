"""Ingestion, cleansing, syncing and monitoring for the deposit, withdrawal and wallet feeds."""
