"""Default dates and timestamps for the predefined queries."""

from datetime import date, datetime
from typing import NamedTuple


class Tick(NamedTuple):
    """A scheduled run's source polling cutoff (None reads all available data) and run date."""

    as_of: datetime | None
    run_date: date


REPORT_DATE = date(2026, 3, 31)
PREVIOUS_RUN = datetime(2026, 3, 1)

MONTH_START = Tick(PREVIOUS_RUN, PREVIOUS_RUN.date())
LAST_MORNING = Tick(datetime(2026, 3, 31, 6), REPORT_DATE)
MONTH_END = Tick(None, REPORT_DATE)
MID_MONTH = Tick(datetime(2026, 3, 16), date(2026, 3, 16))
NEXT_DAY = Tick(None, date(2026, 4, 1))

# An initial load, an incremental run on a later day, and a second run on that same day.
THREE_RUNS = (MONTH_START, LAST_MORNING, MONTH_END)
