"""Date parameters for the predefined queries. The underlying functions accept any dates."""

import datetime as dt

from paxledger.functions.times import DateRange

# Two full seasonal cycles and a single month, in the report's YYYYMMDD parameter format.
REPORT_PERIOD = ("20180301", "20200229")
MONTHLY_REPORT_PERIOD = ("20190401", "20190430")

BACKFILL_DAYS = DateRange(dt.date(2019, 4, 10), dt.date(2019, 5, 20))
TREND_DAYS = DateRange(dt.date(2018, 1, 1), dt.date(2020, 3, 31))
FORECAST_DAYS = DateRange(dt.date(2020, 1, 1), dt.date(2020, 3, 31))
TRIP_START = dt.date(2019, 4, 1)
# New routes are evaluated on flights up to this date.
LAUNCH_REVIEW_DAY = dt.date(2020, 2, 29)
# Models are trained on departures before this date.
TRAINING_CUTOFF = dt.date(2019, 10, 1)
