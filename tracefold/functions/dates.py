"""Date and time expressions that never depend on the session time zone.

Export dates are written as ``M/D/YY h:mm:ss AM``.  They are parsed field by
field with a regular expression and assembled with ``try_make_timestamp_ntz``,
so no zone conversion or daylight-saving shift can touch them, and an
impossible date (February 30) becomes null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/two-digit-year, whitespace, hour:minute:second, whitespace, AM or PM.
EXPORT_DATETIME_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\s+"
    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\s+([AaPp][Mm])\z"
)

# Two-digit years from this value up mean 19xx; below it, 20xx.
CENTURY_PIVOT = 69


def parse_export_datetime(raw: Column, datetime_format: str | None = None) -> Column:
    """Parse export date text into a TIMESTAMP_NTZ, or null when it does not read.

    Month 1-12, a day valid for the month, a two-digit year (69-99 -> 1969-1999,
    00-68 -> 2000-2068), hour 1-12 with AM/PM in any case, minute and second
    0-59.  Runs of white space between the date, the time and AM/PM count as
    one space; anything else gives null.  With ``datetime_format``, a Spark datetime
    pattern, text of that form is read instead.
    """
    if datetime_format is not None:
        # Read as UTC, so that the session's time zone has no say.
        instant = F.try_to_timestamp(F.concat(raw, F.lit(" +0000")), F.lit(f"{datetime_format} Z"))
        return ntz_from_epoch_micros(F.unix_micros(instant))
    matched = F.coalesce(raw.rlike(EXPORT_DATETIME_PATTERN), F.lit(False))

    def part(i: int) -> Column:
        return F.regexp_extract(raw, EXPORT_DATETIME_PATTERN, i).try_cast("int")

    month, day, yy = part(1), part(2), part(3)
    hour12, minute, second = part(4), part(5), part(6)
    pm = F.upper(F.regexp_extract(raw, EXPORT_DATETIME_PATTERN, 7)) == F.lit("PM")
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    hour24 = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    fields_ok = (
        hour12.between(1, 12) & minute.between(0, 59) & second.between(0, 59)
        & month.between(1, 12) & day.between(1, 31)
    )
    return F.when(
        matched & fields_ok,
        F.try_make_timestamp_ntz(year, month, day, hour24, minute, second),
    )


def hour_floor(ts: Column) -> Column:
    """Start of the clock hour of a TIMESTAMP_NTZ, still without zone."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_of(ts: Column) -> Column:
    """Calendar date of a TIMESTAMP_NTZ, without zone shift."""
    return F.to_date(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond precision (double).

    Subtracting two TIMESTAMP_NTZ values gives a day-time interval without
    any zone arithmetic (``timestamp_diff`` would move times that fall in a
    daylight-saving gap of the session zone); the interval converts exactly to
    seconds.
    """
    return (end - start).cast("decimal(20,6)").cast("double")


EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, zone-free."""
    since = ts - F.lit(EPOCH_NTZ).cast("timestamp_ntz")
    return (since.cast("decimal(20,6)") * F.lit(1_000_000)).cast("long")


def ntz_from_epoch_micros(micros: Column) -> Column:
    """The TIMESTAMP_NTZ that lies ``micros`` microseconds after 1970-01-01 00:00."""
    day = F.lit(86_400_000_000)
    days = F.floor(micros / day).cast("int")
    rest = ((micros - days.cast("long") * day).cast("decimal(20,0)") / F.lit(1_000_000)).cast(
        "decimal(18,6)"
    )
    return F.lit(EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), F.lit(0), rest)
