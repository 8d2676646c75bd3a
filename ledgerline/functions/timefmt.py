"""Time expressions that do not depend on the session time zone.

Event times arrive as ISO 8601 text. Text without a zone is read as UTC, a
trailing ``Z`` or ``+hh:mm`` offset is honoured, and any other form (for
example ``dd/MM/yyyy HH:mm:ss``) does not parse. Dates, hours and weekdays are
taken in UTC from microseconds since the epoch, so the result is the same
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T', time, optional fraction, optional zone.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_ZONED = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_event_time(text: Column) -> Column:
    """Event-time text to TIMESTAMP, or null when the text does not parse."""
    zoned = F.when(text.rlike(_ZONED), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_EVENT_TIME), zoned.try_cast("timestamp"))


def utc_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP."""
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0-23."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_day_of_week(ts: Column) -> Column:
    """UTC day of week, 1 = Sunday to 7 = Saturday (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    return (F.pmod(days + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_day(ts: Column) -> Column:
    return F.dayofmonth(utc_date(ts))


def floor_to(ts: Column, micros: int) -> Column:
    """Start of the fixed-size UTC period of ``micros`` that holds ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def period_micros(period: str) -> int:
    """Length of a period name ('hour', 'day', '1 hour', '1 day') in microseconds."""
    p = period.strip().lower()
    if p.startswith("1 "):
        p = p[2:]
    p = p.rstrip("s")
    if p == "hour":
        return MICROS_PER_HOUR
    if p == "day":
        return MICROS_PER_DAY
    raise ValueError(f"unsupported period: {period!r}")
