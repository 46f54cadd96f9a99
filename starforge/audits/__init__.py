"""Source data quality audits and warehouse reconciliation checks."""
