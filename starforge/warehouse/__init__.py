"""Star schema definitions and the Parquet storage layer that writes and publishes the tables."""
