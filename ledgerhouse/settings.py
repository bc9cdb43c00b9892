"""Business defaults shared by all jobs. Jobs that depend on a date take it as a parameter."""

from datetime import date

BASE_CURRENCY = "UAH"

# Ages, days of inactivity and open periods are calculated as of this date, never the system date.
REPORTING_DATE = date(2025, 1, 1)

# A replayed refresh starts from the warehouse state after this date's batch was loaded.
REPLAY_CUTOFF = date(2024, 11, 30)
