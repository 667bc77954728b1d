"""Default job dates, covering the autumn 2015 reporting period."""

from datetime import date

from touchmark.params import DateWindow, ReportParams

REPORT_WINDOW = DateWindow("2015-10-01", "2015-11-30")
DEFAULT_REPORT_PARAMS = ReportParams(REPORT_WINDOW)

# The full date range of the logs.
LOG_WINDOW = DateWindow("2015-09-21", "2016-01-04")

# The two reporting months. The second starts a day early to pick up late-arriving rows from the first.
FIRST_MONTH = DateWindow("2015-10-01", "2015-10-31")
SECOND_MONTH = DateWindow("2015-10-31", "2015-11-30")
LAST_MONTH = DateWindow("2015-11-01", "2015-11-30")

# Rolling 60-day windows for the last two nightly runs of the reporting period.
LAST_TWO_NIGHTLY_WINDOWS = (
    DateWindow("2015-10-01", "2015-11-29"),
    DateWindow("2015-10-02", "2015-11-30"),
)

# Incremental jobs and stream replays start a new batch on each of these days.
BATCH_CUTOFFS = (date(2015, 11, 1), date(2015, 12, 1))

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START = date(2015, 11, 16)

FORECAST_START = date(2015, 11, 23)
AUDIENCE_DATE = date(2015, 12, 1)
