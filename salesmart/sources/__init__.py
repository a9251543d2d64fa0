"""Readers of the raw exports and the bronze, silver and gold table store."""
