"""Stay reports: the joined base rows, period selections, ordered listings and display text.

Every report is the stays table joined to the current registry on
``vehicle_id`` (an inner join, so stays of deleted vehicles drop out and an
edited vehicle reclassifies its past stays), filtered by **entry** time.
Period filters are half-open ranges on ``entry_ts`` so they reach the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotflow.functions.money import one_decimal, reais
from lotflow.functions.times import as_date, epoch_micros, month_bounds, report_hours, short_text, within_days
from lotflow.operators import scan

ALL_TYPES = "Todos"

FULL = ["stay_id", "plate", "vehicle_type", "entry_ts", "exit_ts", "hours", "fee"]
COMPACT = ["stay_id", "plate", "model", "entry_ts", "exit_ts", "fee"]


def stay_details(stays: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each stay with its vehicle's plate, model and type, its hours and fee.

    ``hours`` is exit minus entry in microseconds / 3.6e9, NULL while open and
    negative when the exit precedes the entry.
    """
    reg = vehicles.select("vehicle_id", "plate", "model", "vehicle_type")
    joined = stays.join(reg, "vehicle_id", "inner")
    return joined.select(
        "stay_id",
        "plate",
        "model",
        "vehicle_type",
        "entry_ts",
        "exit_ts",
        report_hours(F.col("entry_ts"), F.col("exit_ts")).alias("hours"),
        "fee",
    )


def _layout(details: DataFrame, layout: str) -> DataFrame:
    if layout == "full":
        return details.select(*FULL)
    if layout == "compact":
        return details.select(*COMPACT)
    raise ValueError(f"unknown layout {layout!r}")


def entered_between(stays: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Stays entering from ``first`` 00:00 up to, not including, the day after ``last``."""
    return stays.filter(within_days(F.col("entry_ts"), first, last))


def range_report(stays: DataFrame, vehicles: DataFrame, start, end, layout: str = "full") -> DataFrame:
    """Stays that entered between two dates, both days included; reversed bounds give none."""
    first, last = as_date(start), as_date(end)
    return _layout(stay_details(entered_between(stays, first, last), vehicles), layout)


def daily_report(stays: DataFrame, vehicles: DataFrame, day, layout: str = "full") -> DataFrame:
    """Stays that entered on one calendar day, whatever their exit."""
    return range_report(stays, vehicles, day, day, layout)


def monthly_report(stays: DataFrame, vehicles: DataFrame, month: str, layout: str = "full") -> DataFrame:
    """Stays that entered in one calendar month ('yyyy-MM')."""
    first, last = month_bounds(month)
    return range_report(stays, vehicles, first, last, layout)


def numbered(df: DataFrame, order: list[Column]) -> DataFrame:
    """Adds ``position`` (1, 2, ...) in the given order and sorts by it.

    The rows are sorted into ranges and stored once; each range counts its own
    rows and adds the number of rows in earlier ranges.
    """
    names = [f"_o{i}" for i in range(len(order))]
    sliced = scan.in_slices(df.select("*", *[o.alias(n) for o, n in zip(order, names)]), names)
    counted = scan.running(sliced, [], names, [scan.Prior("_before", "sum", F.lit(1))])
    return counted.select((F.col("_before") + F.lit(1)).cast("long").alias("position"), *df.columns).orderBy("position")


def filtered_report(stays: DataFrame, vehicles: DataFrame, end, start=None, vehicle_type: str = ALL_TYPES) -> DataFrame:
    """The main report: stays entering in ``[start, end]``, optionally of one type, newest first.

    ``start`` defaults to ``end`` minus 7 days (eight dates). ``'Todos'`` means
    any type; another type must equal ``vehicle_type`` exactly. Ties on entry
    time are broken by ``stay_id``.
    """
    last = as_date(end)
    first = as_date(start) if start is not None else last - _dt.timedelta(days=7)
    rows = range_report(stays, vehicles, first, last, "full")
    if vehicle_type != ALL_TYPES:
        rows = rows.filter(F.col("vehicle_type") == F.lit(vehicle_type))
    return numbered(rows, [F.lit(0) - epoch_micros(F.col("entry_ts")), F.col("stay_id")])


def stay_history(stays: DataFrame, vehicles: DataFrame, day=None) -> DataFrame:
    """Compact rows, oldest entry first, for one entry day or for all time."""
    if day is not None:
        stays = entered_between(stays, as_date(day), as_date(day))
    rows = _layout(stay_details(stays, vehicles), "compact")
    return numbered(rows, [F.col("entry_ts"), F.col("stay_id")])


def dash_or(value: Column, text: Column) -> Column:
    """'-' for a NULL or zero value, else the text."""
    return F.when(value.isNull() | (value == F.lit(0)), F.lit("-")).otherwise(text)


def display_columns() -> list[Column]:
    """The report's display texts from ``plate, vehicle_type, entry_ts, exit_ts, hours, fee``."""
    return [
        F.col("plate"),
        F.col("vehicle_type"),
        short_text(F.col("entry_ts")).alias("entry_text"),
        F.when(F.col("exit_ts").isNull(), F.lit("-")).otherwise(short_text(F.col("exit_ts"))).alias("exit_text"),
        dash_or(F.col("hours"), F.concat(one_decimal(F.col("hours")), F.lit("h"))).alias("hours_text"),
        dash_or(F.col("fee"), reais(F.col("fee"))).alias("fee_text"),
    ]


def format_report(details: DataFrame) -> DataFrame:
    """Display texts: 'dd/MM HH:mm' times, '2.5h' hours, 'R$ 12.50' fees, '-' for NULL or zero."""
    return details.select("stay_id", *display_columns())


def open_stays(stays: DataFrame) -> DataFrame:
    """Stays with no exit yet, whatever their age; orphans included."""
    return stays.filter(F.col("exit_ts").isNull()).select("stay_id", "vehicle_id", "entry_ts")


def parked_vehicles(stays: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per open stay of a registered vehicle, with the entry shown as 'dd/MM HH:mm'."""
    reg = vehicles.select("vehicle_id", "plate", "model", "color", "vehicle_type")
    joined = open_stays(stays).join(reg, "vehicle_id", "inner")
    return joined.select(
        "stay_id", "plate", "model", "color", "vehicle_type", "entry_ts", short_text(F.col("entry_ts")).alias("entry_text")
    )
