"""Bulk loading and auditing of rosters: wide spreadsheets with one account per row."""
