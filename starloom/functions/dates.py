"""Epoch text to calendar keys, computed in UTC whatever the session zone.

A date key is the ``yyyyMMdd`` text of a UTC calendar day. It is built from
the day number since 1970-01-01 with plain arithmetic, so neither the session
time zone nor the machine zone can shift it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First instant of the UTC years 1 and 10000, in epoch seconds.
FIRST_EPOCH_SECOND = -62135596800
END_EPOCH_SECOND = 253402300800

# The stored calendar's documented range, as date keys.
CALENDAR_FIRST_KEY = "20091231"
CALENDAR_LAST_KEY = "20210101"

_EPOCH_DAY0 = "1970-01-01"


def epoch_seconds(text: Column) -> Column:
    """Read text as a decimal number of seconds; NULL when it is not a number.

    Spaces around the number are allowed. ``try_cast`` keeps a bad value from
    failing the job under ANSI mode; it gives NULL instead.
    """
    return F.trim(text).try_cast("decimal(38,6)")


def epoch_day(text: Column) -> Column:
    """UTC day number since 1970-01-01, or NULL when the text is no usable time.

    The seconds are floored first and divided as whole numbers, as dividing a
    decimal would round an instant late in a day up to the next one.
    """
    secs = epoch_seconds(text)
    in_range = (secs >= F.lit(FIRST_EPOCH_SECOND)) & (secs < F.lit(END_EPOCH_SECOND))
    whole = F.when(in_range, F.floor(secs)).cast("long")
    return ((whole - F.pmod(whole, F.lit(86400))) / F.lit(86400)).cast("int")


def epoch_date(text: Column) -> Column:
    """UTC calendar date of epoch-seconds text, or NULL."""
    return F.date_add(F.lit(_EPOCH_DAY0).cast("date"), epoch_day(text))


def date_key_of(date: Column) -> Column:
    """Format a date as ``yyyyMMdd``.

    Casting a date to text needs no time zone (unlike formatting a timestamp),
    so the key is the same in every session.
    """
    return F.translate(date.cast("string"), "-", "")


def date_key(text: Column) -> Column:
    """The ``yyyyMMdd`` key of epoch-seconds text; NULL for NULL, empty or bad text."""
    return date_key_of(epoch_date(text))


def key_year(key: Column) -> Column:
    """Year of a ``yyyyMMdd`` key."""
    return F.substring(key, 1, 4).cast("int")


def key_month(key: Column) -> Column:
    """Month of a ``yyyyMMdd`` key."""
    return F.substring(key, 5, 2).cast("int")


def in_calendar(key: Column) -> Column:
    """True when the key lies in the stored calendar's range."""
    return key.between(F.lit(CALENDAR_FIRST_KEY), F.lit(CALENDAR_LAST_KEY))


def utc_day_number(ts: Column) -> Column:
    """UTC day number of a timestamp, independent of the session zone."""
    return F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")
