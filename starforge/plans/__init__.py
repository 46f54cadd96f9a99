"""Batch jobs that compose extract, transform and load steps into refreshes and backfills."""
