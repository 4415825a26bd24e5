"""Default dates and periods for the queries."""

from datetime import date

from saldo.periods import Period

JANUARY = Period(date(2018, 1, 1), date(2018, 1, 31))
FEBRUARY = Period(date(2018, 2, 1), date(2018, 2, 28))
MARCH = Period(date(2018, 3, 1), date(2018, 3, 31))
QUARTER = Period(JANUARY.start, MARCH.end)

# A month's report date is the first day of the following month.
REPORT_DATES = (date(2018, 2, 1), date(2018, 3, 1), date(2018, 4, 1))
JANUARY_REPORT_DATE = REPORT_DATES[0]


def get_period_since_opening(end_date: date) -> Period:
    """Return the period from the first accounting day through ``end_date``."""
    return Period(JANUARY.start, end_date)
