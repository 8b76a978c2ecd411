"""Default dates and date ranges for the predefined queries."""

from datetime import date

from paymart.operators.runs import DailyRuns

# The existing warehouse is loaded up to 00:00 on this date, where the backfill starts.
CUTOVER = date(2022, 10, 1)
CATCH_UP = DailyRuns(CUTOVER, date(2022, 11, 2))
# The source still sends late-arriving events for the ten days before the cutover.
LATE_CATCH_UP = DailyRuns(date(2022, 9, 21), CATCH_UP.last_day)
# A previously loaded day whose mart rows are stale.
REFRESHED_DAY = date(2022, 9, 27)
