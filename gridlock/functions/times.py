"""Timestamp parsing and calendar features.

Incident times arrive as text in several layouts: naive ``yyyy-MM-dd HH:mm:ss``
(meaning UTC), ISO 8601 with an offset or ``Z``, and a bare date. Anything else
(``pending``, ``0000-00-00 00:00:00``, day-first dates) is unparseable and
becomes NULL. Parsing never depends on the session time zone: text without an
offset is pinned to UTC before the cast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlock.functions.nulls import col_of

_HAS_ZONE = r"(Z|[+-]\d{2}:?\d{2})\s*$"
_BARE_DATE = r"^\s*\d{4}-\d{2}-\d{2}\s*$"

# Hour-of-day bins used for rush-hour features: (label, first hour, last hour).
HOUR_BINS = (
    ("night", 0, 5),
    ("morning_rush", 6, 9),
    ("midday", 10, 15),
    ("evening_rush", 16, 19),
    ("late_night", 20, 23),
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_utc(c: str | Column) -> Column:
    """Text time to a TIMESTAMP; naive text and bare dates are read as UTC."""
    s = col_of(c)
    pinned = (
        F.when(s.rlike(_BARE_DATE), F.concat(F.trim(s), F.lit(" 00:00:00Z")))
        .when(s.rlike(_HAS_ZONE), s)
        .otherwise(F.concat(s, F.lit("Z")))
    )
    return F.try_to_timestamp(pinned)


def parse_required(c: str | Column, what: str) -> Column:
    """Like :func:`parse_utc` but stops the job when the text cannot be parsed."""
    ts = parse_utc(c)
    return F.when(ts.isNull(), F.raise_error(F.concat(F.lit(f"unparseable {what}: "), F.coalesce(col_of(c), F.lit("NULL"))))).otherwise(ts)


def local_time(ts: str | Column, tz: str = "UTC") -> Column:
    """Wall-clock time in `tz` of an absolute timestamp (session zone must be UTC)."""
    ts = col_of(ts)
    return ts if tz == "UTC" else F.from_utc_timestamp(ts, tz)


def hour_bin(hour: str | Column) -> Column:
    h = col_of(hour)
    expr = None
    for label, lo, hi in HOUR_BINS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def day_of_week(ts: str | Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(col_of(ts))


def calendar_columns(ts: str | Column, tz: str = "UTC") -> dict[str, Column]:
    """hour_of_day, day_of_week, month, is_weekend and their sin/cos encodings."""
    t = local_time(ts, tz)
    hour = F.hour(t)
    dow = day_of_week(t)
    month = F.month(t)
    two_pi = 2.0 * math.pi
    return {
        "hour_of_day": hour,
        "day_of_week": dow,
        "month": month,
        "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)),
        "hour_sin": F.sin(hour * two_pi / 24.0),
        "hour_cos": F.cos(hour * two_pi / 24.0),
        "dow_sin": F.sin(dow * two_pi / 7.0),
        "dow_cos": F.cos(dow * two_pi / 7.0),
        "month_sin": F.sin(month * two_pi / 12.0),
        "month_cos": F.cos(month * two_pi / 12.0),
        "hour_bin": hour_bin(hour),
    }


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / float(MICROS_PER_MINUTE)
