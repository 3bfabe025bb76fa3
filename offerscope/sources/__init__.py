"""Readers for the offer tables, the raw landing feed and header CSV exports."""
