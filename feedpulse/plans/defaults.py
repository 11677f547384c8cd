"""Default run parameters of the jobs: the span of the event logs and the report day.

Every job takes these as keyword arguments; the defaults describe the logs the
jobs were built for (Monday 2026-01-05 to Sunday 2026-04-05).
"""

import datetime as dt

LOG_START = dt.date(2026, 1, 5)
LOG_END = dt.date(2026, 4, 5)
AS_OF = LOG_END
# Cohort deep dive: the ads-day cohort under study.
TARGET_COHORT = dt.date(2026, 3, 13)
AUDIENCE_SOURCE = "ads"
# Alert check time and the replayed day (the day of the service outage).
ALERT_NOW = dt.datetime(2026, 3, 18, 10, 7, 0)
ALERT_DAY = dt.date(2026, 3, 18)
# Hours of that outage.
DROP_START = dt.datetime(2026, 3, 18, 9)
DROP_END = dt.datetime(2026, 3, 18, 13)
# Forecast of the last week: train through this date, predict the next seven days.
FORECAST_TRAIN_END = dt.date(2026, 3, 29)
