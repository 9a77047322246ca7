"""Event times: strict parsing of the wire text, and UTC calendar helpers
that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# year-month-day hour:minute:second; four-digit year, one or two digits elsewhere.
_WIRE_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])$"


def _parts(text: Column) -> list[Column]:
    return [F.regexp_extract(text, _WIRE_TIME, i) for i in range(1, 7)]


def parse_event_time(text: Column) -> Column:
    """The wire time read as UTC, as TIMESTAMP; NULL unless it is a real
    calendar date and time written exactly as ``yyyy-M-d H:m:s``."""
    y, mo, d, h, mi, s = _parts(text)
    ts = F.try_make_timestamp(
        y.try_cast("int"), mo.try_cast("int"), d.try_cast("int"),
        h.try_cast("int"), mi.try_cast("int"), s.try_cast("decimal(16,6)"), F.lit("UTC"),
    )
    return F.when(text.rlike(_WIRE_TIME), ts)


def parse_event_time_ntz(text: Column) -> Column:
    """The wire time as a local time without zone (TIMESTAMP_NTZ)."""
    y, mo, d, h, mi, s = _parts(text)
    ts = F.try_make_timestamp_ntz(
        y.try_cast("int"), mo.try_cast("int"), d.try_cast("int"),
        h.try_cast("int"), mi.try_cast("int"), s.try_cast("decimal(16,6)"),
    )
    return F.when(text.rlike(_WIRE_TIME), ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def weekday_name(ts: Column) -> Column:
    """English day name ('Monday' .. 'Sunday') of a TIMESTAMP's UTC date."""
    return F.date_format(utc_date(ts), "EEEE")


def utc_text(ts: Column) -> Column:
    """A TIMESTAMP written as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    second_of_day = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86400))
    return F.format_string(
        "%s %02d:%02d:%02d", F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.floor(second_of_day / 3600).cast("int"),
        F.floor(F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    )
