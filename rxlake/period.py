"""Default reporting period for queries.

No job reads the wall clock, so reruns are deterministic.
"""

from datetime import UTC, date, datetime

FIRST_DAY = date(2025, 10, 1)
FIRST_CHECK_DAY = date(2025, 10, 2)
LAST_DAY = date(2026, 3, 31)
REPORTING_DAY = date(2026, 4, 1)

PERIOD_START = datetime(2025, 10, 1, tzinfo=UTC)
MID_PERIOD = datetime(2026, 1, 1, tzinfo=UTC)
PERIOD_END = datetime(2026, 4, 1, tzinfo=UTC)
LAST_REORDER_RUN = datetime(2026, 3, 31, 23, tzinfo=UTC)

DEMAND_FORECAST_START = date(2026, 3, 4)
LEAD_TIME_FORECAST_START = datetime(2026, 2, 1, tzinfo=UTC)
