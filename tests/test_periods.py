from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from saldo.functions.dates import report_period
from saldo.periods import Period, get_covering_periods


@pytest.mark.parametrize(
    "dates",
    [
        "2018-02-01 2018-01-01 2018-01-31 2017-12-31",
        "2018-03-31 2018-02-01 2018-02-28 2018-01-31",
        "2020-03-15 2020-02-01 2020-02-29 2020-01-31",
        "2018-01-01 2017-12-01 2017-12-31 2017-11-30",
    ],
)
def test_report_period_is_previous_calendar_month(spark, dates):
    report_date, *expected = map(date.fromisoformat, dates.split())
    month = Period.month_before(report_date)
    assert [month.start, month.end, month.eve] == expected
    assert (
        list(spark.range(1).select(*report_period(lit(report_date))).first())
        == expected
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period(date(2018, 1, 2), date(2018, 1, 1))


@given(st.sets(st.dates(date(2017, 1, 1), date(2019, 1, 1))), st.integers(1, 120))
def test_covering_periods_contain_each_day_exactly_once(days, max_length):
    periods = get_covering_periods(days, max_length)
    assert all(len(period) <= max_length for period in periods)
    assert all(sum(day in period for period in periods) == 1 for day in days)
