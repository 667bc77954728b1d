"""Column expressions for calendar bucketing and elapsed time.

Log timestamps have no time zone and are never converted to zoned timestamps here, so results do not depend on the
session time zone or on daylight saving.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def midnight(calendar_date: date) -> Column:
    """Return the start of a date as a constant timestamp suitable for predicate pushdown."""
    return F.lit(calendar_date.isoformat()).cast("timestamp_ntz")


def duration(*, hours: int = 0, minutes: int = 0) -> Column:
    """Return an interval literal for timestamp arithmetic."""
    return F.expr(f"INTERVAL {60 * hours + minutes} MINUTES")


def day(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(timestamp).cast("date")


def week_label(timestamp: Column | str) -> Column:
    """Return a timestamp's week label. Weeks run Monday to Sunday and are labelled with the preceding Sunday."""
    return F.date_sub(day(timestamp), F.weekday(day(timestamp)) + 1)


def month_label(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day(timestamp), "month")


def year_month(timestamp: Column | str) -> Column:
    """Return a timestamp's month as a ``yyyymm`` integer."""
    return F.year(day(timestamp)) * 100 + F.month(day(timestamp))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def calendar_periods(timestamp: Column | str, grains: tuple[str, ...]) -> Column:
    """Return an array of ``(grain, period)`` structs for a timestamp. The grain 'all' has a null period."""
    labels = {
        "day": day(timestamp),
        "week": week_label(timestamp),
        "month": month_label(timestamp),
        "all": F.lit(None).cast("date"),
    }
    if not grains or not set(grains) <= set(labels):
        raise ValueError(f"grains must be some of {', '.join(labels)}; got {grains}")
    return F.array(
        *(
            F.struct(F.lit(g).alias("grain"), labels[g].alias("period"))
            for g in dict.fromkeys(grains)
        )
    )


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive. ``end`` must not precede ``start``."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end)),
        lambda days: F.date_from_unix_date(days),
    )


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def time_bucket(timestamp: Column | str, bucket_seconds: int = HOUR_SECONDS) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp. The index is monotonically non-decreasing."""
    seconds_since_midnight = elapsed_seconds(
        day(timestamp).cast("timestamp_ntz"), timestamp
    )
    return F.floor(
        (
            F.unix_date(day(timestamp)).cast("bigint") * DAY_SECONDS
            + seconds_since_midnight
        )
        / bucket_seconds
    )


def _at_least_one(value: Column) -> Column:
    """Clamp a value to a minimum of 1. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 1, 1).otherwise(value)


def period_24h(installed_at: Column | str, active_at: Column | str) -> Column:
    """Return the 1-based 24-hour period since install. Only whole hours count, so period 2 starts at 25 hours."""
    hours = F.floor(elapsed_seconds(installed_at, active_at) / HOUR_SECONDS)
    return F.ceil(_at_least_one(hours) / 24)


def period_day(installed_at: Column | str, active_at: Column | str) -> Column:
    """Return the calendar days since install. The install day, the next day and all earlier days are period 1."""
    return _at_least_one(F.datediff(day(active_at), day(installed_at)))
