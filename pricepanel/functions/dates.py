"""Calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricepanel.functions.numbers import as_column

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The Unix epoch (1970-01-01) was a Thursday.
EPOCH_WEEKDAY = 3


def week_of_month(date: Column | str) -> Column:
    return ((F.dayofmonth(date) + 6) / 7).cast("int")


CALENDAR_PARTS = {
    "day_of_month": F.dayofmonth,
    "day_of_week": F.weekday,
    "week_of_month": week_of_month,
    "month": F.month,
    "quarter": F.quarter,
    "year": F.year,
}


def day_name(day_of_week: Column) -> Column:
    """Return the English name for a day-of-week number (Monday = 0)."""
    return F.get(F.lit(list(DAY_NAMES)), day_of_week)


def is_business_day(date: Column | str) -> Column:
    """Check whether ``date`` is Monday to Friday. Holidays vary by exchange and count as business days."""
    return F.weekday(date) < 5


def business_days_after(date: Column | str, calendar_days: int) -> Column:
    """Return an array of the business days within the ``calendar_days`` days after ``date``."""
    return F.filter(
        F.sequence(F.date_add(date, 1), F.date_add(date, calendar_days)),
        is_business_day,
    )


def next_business_day(date: Column | str) -> Column:
    return business_days_after(date, 3)[0]


def count_business_days(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the business days from ``start_date`` (exclusive) to ``end_date`` (inclusive)."""

    def business_days_since_epoch(date):
        days = F.unix_date(date) + EPOCH_WEEKDAY
        return F.floor(days / 7) * 5 + F.least(F.pmod(days, 7), F.lit(4))

    return (
        business_days_since_epoch(end_date) - business_days_since_epoch(start_date)
    ).cast("int")


def count_weekday(
    day_of_week: Column, start_date: Column | str, end_date: Column | str
) -> Column:
    """Count the occurrences of ``day_of_week`` from ``start_date`` to ``end_date``, both inclusive."""
    days_until_first = F.pmod(day_of_week - F.weekday(start_date), 7)
    return F.floor((F.datediff(end_date, start_date) - days_until_first) / 7) + 1


def weekend_adjusted_horizon(horizon_days: int, weekend_days: int = 2) -> int:
    """Estimate the number of trading days in a span of calendar days."""
    return horizon_days - horizon_days * weekend_days // 7


def minutes(count: Column | int) -> Column:
    return F.make_dt_interval(mins=F.lit(count))


def to_exchange_time(utc_time: Column | str, offset_minutes: Column | str) -> Column:
    """Convert a UTC timestamp to the exchange's local time."""
    return as_column(utc_time) + minutes(as_column(offset_minutes))


def bar_start(timestamp: Column | str, interval_minutes: Column | int) -> Column:
    """Floor ``timestamp`` to the start of its bar. Bars are tumbling windows aligned to midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + minutes(minute_of_day - minute_of_day % interval_minutes)
