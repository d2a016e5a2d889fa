"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_wall_clock(ts: Column | str) -> Column:
    """An instant as a TIMESTAMP_NTZ holding its UTC wall-clock value."""
    micros_of_day = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    midnight = utc_date(ts).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros_of_day, midnight)


def ntz_micros(ntz: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ wall-clock value."""
    c = _col(ntz)
    day = c.cast("date")
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY) + F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"), c)


def wall_clock_to_instant(ntz: Column | str) -> Column:
    """A TIMESTAMP_NTZ read as UTC wall clock, turned into an instant."""
    return F.timestamp_micros(ntz_micros(ntz))


def utc_instant(value) -> Column:
    """A time literal read as UTC (a naive datetime or text without offset means UTC).

    A plain cast of text to TIMESTAMP would read it in the session time zone.
    """
    import datetime as dt

    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = value.isoformat(sep=" ")
    else:
        text = str(value).strip()
    has_offset = text.endswith("Z") or (len(text) > 6 and text[-6] in "+-" and text[-3] == ":")
    if len(text) == 10:
        text += " 00:00:00"
    return F.lit(text if has_offset else text + "Z").cast("timestamp")


def day_of_week(d: Column | str) -> Column:
    """Weekday with Monday 0 through Sunday 6 (``dayofweek`` would make Monday 2)."""
    return F.weekday(_col(d))


def _fixed_date_holiday(d: Column) -> Column:
    # US federal holidays on a fixed calendar date: New Year's Day, Juneteenth
    # (from 2021), Independence Day, Veterans Day and Christmas Day.
    m, day, y = F.month(d), F.dayofmonth(d), F.year(d)
    return (
        ((m == 1) & (day == 1))
        | ((m == 6) & (day == 19) & (y >= 2021))
        | ((m == 7) & (day == 4))
        | ((m == 11) & (day == 11))
        | ((m == 12) & (day == 25))
    )


def us_federal_holiday(d: Column | str) -> Column:
    """True on US federal holidays and on their observed weekdays.

    Floating holidays: third Monday of January and of February, last Monday
    of May, first Monday of September, second Monday of October and fourth
    Thursday of November.  A fixed-date holiday on a Saturday is observed the
    Friday before, on a Sunday the Monday after.  Evaluated per row as a
    plain expression, so flagging dates needs no calendar join.
    """
    c = _col(d)
    m, day, dow = F.month(c), F.dayofmonth(c), day_of_week(c)
    monday = dow == 0
    floating = (
        (monday & (m == 1) & day.between(15, 21))
        | (monday & (m == 2) & day.between(15, 21))
        | (monday & (m == 5) & (day >= 25))
        | (monday & (m == 9) & (day <= 7))
        | (monday & (m == 10) & day.between(8, 14))
        | ((dow == 3) & (m == 11) & day.between(22, 28))
    )
    observed = ((dow == 4) & _fixed_date_holiday(F.date_add(c, 1))) | (
        monday & _fixed_date_holiday(F.date_sub(c, 1))
    )
    return F.coalesce(_fixed_date_holiday(c) | floating | observed, F.lit(False))
