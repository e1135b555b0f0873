"""Text time and calendar parts of an epoch-millisecond timestamp, in UTC.

All parts are computed from the UTC day number and the millisecond of the day,
so they do not depend on the session time zone. Times are truncated to the
whole second toward the past.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _ms(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def utc_date(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(_ms(ts) / MS_PER_DAY).cast("int"))


def _ms_of_day(ts: Column | str) -> Column:
    return F.pmod(_ms(ts), F.lit(MS_PER_DAY))


def start_time(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of the instant in UTC; NULL for a NULL ts."""
    ms = _ms_of_day(ts)
    clock = F.format_string(
        "%02d:%02d:%02d",
        (ms / 3_600_000).cast("int"),
        ((ms / 60_000) % 60).cast("int"),
        ((ms / 1000) % 60).cast("int"),
    )
    return F.when(_ms(ts).isNotNull(), F.concat_ws(" ", utc_date(ts).cast("string"), clock))


def time_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def time_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def time_week(ts: Column | str) -> Column:
    """ISO week number, 1 to 53 (2018-12-31 falls in week 1)."""
    return F.weekofyear(utc_date(ts))


def time_weekday(ts: Column | str) -> Column:
    """Day of the week, Sunday 1 to Saturday 7."""
    return F.dayofweek(utc_date(ts))


def time_day(ts: Column | str) -> Column:
    """Day of the year, 1 to 366."""
    return F.dayofyear(utc_date(ts))


def time_hour(ts: Column | str) -> Column:
    """Hour of the day, 0 to 23."""
    return (_ms_of_day(ts) / 3_600_000).cast("int")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """The time table's derived columns, by name."""
    return {
        "start_time": start_time(ts),
        "year": time_year(ts),
        "month": time_month(ts),
        "week": time_week(ts),
        "weekday": time_weekday(ts),
        "day": time_day(ts),
        "hour": time_hour(ts),
    }
