"""Date text as it appears in the order export and in chat messages.

All parsing is strict: a value is either a real calendar day in one of the
accepted layouts or NULL.  Nothing falls back to a lenient cast, which would
turn a damaged value such as ``12:05.3`` into today's date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional time of day after a date: H:mm, or H:mm:ss with an optional fraction.
_TIME = r"(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?"
# Month-first export layout, M/d/yyyy with an optional time.
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + _TIME + r"\z"
# ISO-like layout, yyyy-M-d with an optional time.
_ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + _TIME + r"\z"
# A chat message that is exactly a year-month-day date.
_REQUEST_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_export_date(col: Column | str) -> Column:
    """Parse one date field of the order export.

    Accepts ``M/d/yyyy`` and ``yyyy-M-d`` (one- or two-digit month and day),
    optionally followed by one space and ``H:mm`` or ``H:mm:ss[.f]``; the
    time is dropped.  Anything else -- damaged times with no date, impossible
    days, surrounding spaces -- gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    # The layouts are checked as a whole, so what stands before a space is the day.
    day = F.split_part(c, F.lit(" "), F.lit(1))
    return (
        F.when(c.rlike(_US_DATE), F.try_to_date(day, "M/d/yyyy"))
        .when(c.rlike(_ISO_DATE), F.try_to_date(day, "yyyy-M-d"))
        .otherwise(F.lit(None).cast("date"))
    )


def parse_request_date(col: Column | str) -> Column:
    """The day named by a message that is, as a whole, ``yyyy-M-d``; else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_REQUEST_DATE), F.try_to_date(c, "yyyy-M-d")).otherwise(F.lit(None).cast("date"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(c) / hour_us) * hour_us)
