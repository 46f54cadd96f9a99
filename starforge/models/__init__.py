"""Predictive models on the fact tables, each trained only on data known before its cutoff date.

Like the reports, the entry points take the `location` of a warehouse or of polled source tables.
"""

from datetime import date

TRAINING_CUTOFF = date(2026, 1, 1)

# Floating-point sums vary slightly with task order; rounding keeps scores reproducible.
SCORE_DIGITS = 6
