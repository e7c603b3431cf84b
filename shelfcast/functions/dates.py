"""Date and time helpers that operate in the shop's local time, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    dayofmonth,
    hour,
    lit,
    make_dt_interval,
    month,
    sequence,
    substring,
    trunc,
    weekday,
)

DateTimeLike = str | dt.date | dt.datetime


def to_naive_datetime(value: DateTimeLike) -> dt.datetime:
    """Convert `value` to a naive datetime, discarding any UTC offset. A date without a time maps to midnight."""
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)


def timestamp_literal(value: DateTimeLike) -> Column:
    """Return `value` as a `timestamp_ntz` literal for comparison with order timestamps."""
    return lit(to_naive_datetime(value).isoformat()).cast("timestamp_ntz")


def subtract_days(timestamp: Column, days: int) -> Column:
    """Subtract `days` 24-hour periods from `timestamp`."""
    return timestamp - make_dt_interval(lit(days))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return trunc(timestamp.cast("date"), "month")


def format_year_month(timestamp: Column) -> Column:
    """Format `timestamp` as YYYY-MM."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour. Avoids `date_trunc`, which shifts hours that fall in a DST gap."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def next_n_dates(date: Column, num_days: int) -> Column:
    """Return an array of the `num_days` dates following `date`."""
    return sequence(date_add(date, 1), date_add(date, num_days))


def calendar_features(
    timestamp: Column, names: tuple[str, ...] = ("dow", "dom", "mon")
) -> list[Column]:
    """Return day of week (Monday is 0), day of month and month, in that order, limited to one column per name."""
    date = timestamp.cast("date")
    return [
        extract(date).alias(name)
        for extract, name in zip((weekday, dayofmonth, month), names)
    ]
