"""Date parsing and calendar expressions."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs (nothing else)."""
    return F.trim(text, F.lit(" \t"))


def _date_as_written(text: Column) -> Column:
    """A real date written ``yyyy-MM-dd`` with nothing around it. The cast takes
    nothing but digits between the dashes, so their places and the last digit
    settle the shape; that takes a small part of the time of a regular expression."""
    dashes = (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
    ends_in_digit = F.substring(text, 10, 1).between("0", "9")
    return F.when((F.length(text) == 10) & dashes & ends_in_digit, text.try_cast("date"))


def strict_iso_date(text: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd`` after trimming spaces and
    tabs; NULL for anything else (other formats, day 00, February 30,
    invisible characters). Only text that is no date as it stands is trimmed."""
    return F.coalesce(_date_as_written(text), _date_as_written(strip_blanks(text)))


def weekday_name(d: Column) -> Column:
    """Full English weekday name, ``Monday`` to ``Sunday``."""
    # A missing position would count as some position, so it is not looked up.
    name = F.element_at(F.array(*[F.lit(name) for name in WEEKDAYS]), F.weekday(d) + 1)
    return F.when(d.isNotNull(), name)


def weekday_index(d: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(d)


def week_start(d: Column) -> Column:
    """The Monday on or before ``d``."""
    return F.trunc(d, "week")


def utc_date(ts: Column, session_time_zone: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    if session_time_zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        return F.to_date(ts)
    return F.to_date(F.to_utc_timestamp(ts, session_time_zone))


def after_cutoff(d: Column, as_of, days: int) -> Column:
    """``d > as_of - days``, with no upper bound (later dates pass)."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return d > F.date_sub(as_of_col, days)


def zone_names() -> list[str]:
    """Names of the time zones of the world, in their exact spelling. Two
    entries of the database name no zone."""
    return sorted(available_timezones() - {"Factory", "localtime"})


def zone_date(ts: Column, zone: Column, session_time_zone: str) -> Column:
    """Calendar date of a timestamp in the time zone that ``zone`` names."""
    # The runtime knows this zone by its other name only.
    name = F.when(zone == "ROC", F.lit("Asia/Taipei")).otherwise(zone)
    return F.to_date(F.from_utc_timestamp(F.to_utc_timestamp(ts, session_time_zone), name))


def month_start(d: Column) -> Column:
    """The first day of the month of ``d``."""
    return F.trunc(d, "month")


def months_after(later: Column, earlier: Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to that of ``later``."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
