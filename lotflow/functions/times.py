"""Clock-text parsing, durations and display formats for zone-less times.

Every time in the lot is a local clock reading without a zone, so all columns
are ``TIMESTAMP_NTZ``. The helpers here never depend on the session time zone:
durations use ``timestampdiff`` and display texts are assembled from the
date-time fields, which for ``TIMESTAMP_NTZ`` are plain clock fields.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored time text: date, space, clock time, then an optional point and
# one to six fraction digits, e.g. '2024-11-05 08:12:44.123456'.
CLOCK_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

MICROS_PER_HOUR = 3.6e9


def parse_clock_text(text: Column) -> Column:
    """Reads a stored time text as ``TIMESTAMP_NTZ``; NULL when it is unreadable.

    The text must match :data:`CLOCK_TEXT_PATTERN` and name a real calendar date
    and clock time (``2025-02-30`` or ``24:00:00`` are unreadable).
    """
    return F.when(text.rlike(CLOCK_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def is_readable_clock_text(text: Column) -> Column:
    """True when :func:`parse_clock_text` gives a time."""
    return parse_clock_text(text).isNotNull()


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def report_hours(start: Column, end: Column) -> Column:
    """Duration shown in reports: microseconds / 3.6e9; NULL while ``end`` is NULL."""
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def billed_hours(start: Column, end: Column) -> Column:
    """Duration used for billing: microseconds / 1e6 / 3600, in that order.

    The order of operations is part of the tariff: it decides the last bit of
    the double, and so the rounding of an exact half cent.
    """
    return micros_between(start, end) / F.lit(1e6) / F.lit(3600.0)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less time (monotone in ``ts``)."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def day_start(day: _dt.date) -> Column:
    """The first instant of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def within_days(ts: Column, first: _dt.date, last: _dt.date) -> Column:
    """``ts`` at or after ``first`` 00:00 and before the day after ``last``.

    A half-open range on the raw column, so Parquet and partition filters apply.
    """
    return (ts >= day_start(first)) & (ts < day_start(last + _dt.timedelta(days=1)))


def hour_start(ts: Column) -> Column:
    """The start of the clock hour of ``ts``, in plain clock fields."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def short_text(ts: Column) -> Column:
    """'dd/MM HH:mm', the report and parked-list form."""
    return F.concat(
        _two(F.dayofmonth(ts)), F.lit("/"), _two(F.month(ts)), F.lit(" "), _two(F.hour(ts)), F.lit(":"), _two(F.minute(ts))
    )


def ticket_text(ts: Column) -> Column:
    """'dd/MM/yyyy HH:mm:ss', the ticket form."""
    return F.concat(
        _two(F.dayofmonth(ts)),
        F.lit("/"),
        _two(F.month(ts)),
        F.lit("/"),
        F.lpad(F.year(ts).cast("string"), 4, "0"),
        F.lit(" "),
        _two(F.hour(ts)),
        F.lit(":"),
        _two(F.minute(ts)),
        F.lit(":"),
        _two(F.second(ts)),
    )


def sheet_text(ts: Column) -> Column:
    """'dd/MM/yyyy HH:mm', the spreadsheet export form."""
    return F.concat(
        _two(F.dayofmonth(ts)),
        F.lit("/"),
        _two(F.month(ts)),
        F.lit("/"),
        F.lpad(F.year(ts).cast("string"), 4, "0"),
        F.lit(" "),
        _two(F.hour(ts)),
        F.lit(":"),
        _two(F.minute(ts)),
    )


def as_date(value) -> _dt.date:
    """Accepts a ``date``, a ``datetime`` or ISO text 'yyyy-MM-dd'."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def parse_day_month_year(text: str) -> _dt.date:
    """Reads a form date 'dd/MM/yyyy'; raises ``ValueError`` on bad text."""
    return _dt.datetime.strptime(text.strip(), "%d/%m/%Y").date()


def month_bounds(month: str) -> tuple[_dt.date, _dt.date]:
    """First and last day of a 'yyyy-MM' month."""
    first = _dt.date.fromisoformat(f"{month}-01")
    nxt = _dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return first, nxt - _dt.timedelta(days=1)


def br_date(day: _dt.date) -> str:
    """'dd/MM/yyyy' for titles and period labels."""
    return day.strftime("%d/%m/%Y")
