"""Wall-clock time expressions.

Trip times are local wall-clock values without a zone (``TIMESTAMP_NTZ``).
``date_trunc`` and ``date_format`` pass such values through the session time
zone, which shifts the hour skipped by a daylight-saving change.  Every
expression here is built from the timestamp's own calendar fields instead, so
2023-03-12 02:30 keeps hour 02 whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.schemas import DAY_NAMES_SUNDAY_FIRST


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(ts: Column | str) -> Column:
    """Start of the wall-clock hour of ``ts`` as ``TIMESTAMP_NTZ``."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def hour_key(ts: Column | str) -> Column:
    """Ten-character ``yyyyMMddHH`` key of the wall-clock hour; null for a null time."""
    t = _col(ts)
    number = (
        F.year(t).cast("long") * 1_000_000
        + F.month(t) * 10_000
        + F.dayofmonth(t) * 100
        + F.hour(t)
    )
    return F.lpad(number.cast("string"), 10, "0")


def year_month(ts: Column | str) -> Column:
    """``YYYY-MM`` of the wall-clock date."""
    t = _col(ts)
    return F.concat(
        F.lpad(F.year(t).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(t).cast("string"), 2, "0")
    )


def calendar_parts(ts: Column | str) -> list[Column]:
    """Year, month, day of month and hour of ``ts`` as integer columns."""
    t = _col(ts)
    return [
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
    ]


def weekday_sunday1(ts: Column | str) -> Column:
    """Weekday numbered Sunday 1 to Saturday 7 (the hour dimension's numbering)."""
    return F.dayofweek(_col(ts))


def weekday_sunday0(ts: Column | str) -> Column:
    """Weekday numbered Sunday 0 to Saturday 6 (the reports' numbering)."""
    return F.dayofweek(_col(ts)) - 1


def weekday_monday0(ts: Column | str) -> Column:
    """Weekday numbered Monday 0 to Sunday 6 (the fare model's numbering)."""
    return F.weekday(_col(ts))


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday; false, not null, for a null time."""
    return F.coalesce(F.dayofweek(_col(ts)).isin(1, 7), F.lit(False))


def day_name(dow_sunday0: Column | str) -> Column:
    """Full English name of a Sunday-0 weekday number."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES_SUNDAY_FIRST])
    return F.element_at(names, _col(dow_sunday0).cast("int") + 1)


def _micros(interval: Column) -> Column:
    """A day-time interval as a whole number of microseconds."""
    whole = F.extract(F.lit("DAY"), interval) * F.lit(24).cast("long") + F.extract(F.lit("HOUR"), interval)
    whole = (whole * 60 + F.extract(F.lit("MINUTE"), interval)) * 60_000_000
    return whole + F.rint(F.extract(F.lit("SECOND"), interval).cast("double") * 1e6).cast("long")


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of the wall-clock time itself, as if it were UTC.

    Differences of these values are wall-clock durations.  Converting through
    the session zone instead would move times inside a skipped
    daylight-saving hour (02:30 on a spring-forward day becomes 03:30).
    """
    return _micros(_col(ts).cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def wall_clock_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock minutes from ``start`` to ``end``, never shifted by a time zone."""
    return _micros(_col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")) / F.lit(60_000_000.0)
