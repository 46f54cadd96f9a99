"""Data sources for the shop's operational records."""
