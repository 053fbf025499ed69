"""Dashboard figures and report series.

The dashboard reads the stays table alone (no registry join, so stays of
deleted vehicles count): entries by entry day, exits and revenue by **exit**
day, and occupancy as every stay still open, whatever its day. The report
series read report rows (already joined) and group by **entry** day.

Each figure is one aggregate pass with partial aggregation; the per-day
series are at most one row per calendar day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.money import MONEY, one_decimal
from lotflow.functions.times import as_date, epoch_micros, hour_start, micros_between, report_hours, within_days


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), _zero()).cast(MONEY)


def _on(ts: str, day: _dt.date) -> Column:
    return within_days(F.col(ts), day, day)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def entries_on_day(stays: DataFrame, day) -> DataFrame:
    """Stays that began on ``day``; one row, 0 when none."""
    d = as_date(day)
    return stays.agg(_count_if(_on("entry_ts", d)).alias("entries")).select(F.lit(d).alias("day"), "entries")


def exits_on_day(stays: DataFrame, day) -> DataFrame:
    """Stays that ended on ``day``, whenever they began; one row, 0 when none."""
    d = as_date(day)
    return stays.agg(_count_if(_on("exit_ts", d)).alias("exits")).select(F.lit(d).alias("day"), "exits")


def revenue_on_day(stays: DataFrame, day) -> DataFrame:
    """Fees of stays that ended on ``day``; 0.00 when none."""
    d = as_date(day)
    return stays.agg(_money_sum(F.when(_on("exit_ts", d), F.col("fee"))).alias("revenue")).select(
        F.lit(d).alias("day"), "revenue"
    )


def occupancy(stays: DataFrame) -> DataFrame:
    """Stays open in the table now, with no date limit."""
    return stays.agg(_count_if(F.col("exit_ts").isNull()).alias("occupancy"))


def dashboard(stays: DataFrame, day) -> DataFrame:
    """The daily dashboard in one row and one pass: entries, exits, revenue, occupancy."""
    d = as_date(day)
    return stays.agg(
        _count_if(_on("entry_ts", d)).alias("entries"),
        _count_if(_on("exit_ts", d)).alias("exits"),
        _money_sum(F.when(_on("exit_ts", d), F.col("fee"))).alias("revenue"),
        _count_if(F.col("exit_ts").isNull()).alias("occupancy"),
    ).select(F.lit(d).alias("day"), "entries", "exits", "revenue", "occupancy")


def day_movement(stays: DataFrame, day) -> DataFrame:
    """Entries and exits of a day as two labelled rows ('Entradas', 'Saídas')."""
    d = as_date(day)
    counts = stays.agg(_count_if(_on("entry_ts", d)).alias("e"), _count_if(_on("exit_ts", d)).alias("x"))
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("Entradas").alias("label"), F.col("e").alias("stays")),
                F.struct(F.lit("Saídas").alias("label"), F.col("x").alias("stays")),
            )
        )
    )


def _share(part: Column, whole: Column) -> Column:
    """Percentage to one decimal, rounded on the exact binary value."""
    return one_decimal(F.lit(100.0) * part.cast("double") / whole.cast("double")).cast("double")


def revenue_goal(stays: DataFrame, day, goal: float = 100.0) -> DataFrame:
    """Splits a revenue goal into 'Faturado' and 'Restante' with their shares.

    No rows unless the day's revenue (by exit day) is positive. The remainder
    is the goal minus the revenue, at least 0.
    """
    rev = revenue_on_day(stays, day).filter(F.col("revenue") > F.lit(0))
    rest = F.greatest(F.lit(goal).cast(MONEY) - F.col("revenue"), _zero()).cast(MONEY)
    parts = rev.select(
        F.inline(
            F.array(
                F.struct(F.lit("Faturado").alias("label"), F.col("revenue").cast(MONEY).alias("amount")),
                F.struct(F.lit("Restante").alias("label"), rest.alias("amount")),
            )
        ),
        (F.col("revenue") + rest).alias("_whole"),
    )
    return parts.select("label", "amount", _share(F.col("amount"), F.col("_whole")).alias("share"))


def _calendar(stays: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest entry or exit day, gaps included."""
    bounds = stays.agg(
        F.least(F.min(F.to_date("entry_ts")), F.min(F.to_date("exit_ts"))).alias("lo"),
        F.greatest(F.max(F.to_date("entry_ts")), F.max(F.to_date("exit_ts"))).alias("hi"),
    )
    return bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))


def _exits_by_day(stays: DataFrame) -> DataFrame:
    closed = stays.filter(F.col("exit_ts").isNotNull())
    return closed.groupBy(F.to_date("exit_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("exits"), _money_sum(F.col("fee")).alias("revenue")
    )


def dashboard_by_day(stays: DataFrame) -> DataFrame:
    """The dashboard's entries, exits and revenue for every day of the history at once.

    Each stay counts once on its entry day and once on its exit day, in one pass;
    days without either are filled in up to the next day that has one.
    """
    moves = stays.select(
        F.inline(
            F.array(
                F.struct(F.to_date("entry_ts").alias("day"), F.lit(1).alias("entry"), F.lit(0).alias("exit"), F.lit(None).cast(MONEY).alias("fee")),
                F.struct(F.to_date("exit_ts").alias("day"), F.lit(0).alias("entry"), F.lit(1).alias("exit"), F.col("fee")),
            )
        )
    )
    daily = moves.filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("entry").alias("entries"), F.sum("exit").alias("exits"), _money_sum(F.col("fee")).alias("revenue")
    )
    # One row per calendar day from here on, so the ordered window is small.
    upto = F.date_sub(F.lead("day").over(Window.orderBy("day")), 1)
    filled = daily.withColumn("_upto", F.coalesce(upto, F.col("day"))).withColumn("_day", F.explode(F.sequence("day", "_upto")))
    busy = F.col("_day") == F.col("day")
    return filled.select(
        F.col("_day").alias("day"),
        F.when(busy, F.col("entries")).otherwise(F.lit(0)).cast("long").alias("entries"),
        F.when(busy, F.col("exits")).otherwise(F.lit(0)).cast("long").alias("exits"),
        F.when(busy, F.col("revenue")).otherwise(_zero()).cast(MONEY).alias("revenue"),
    )


def peak_occupancy_by_day(stays: DataFrame) -> DataFrame:
    """For each day the most stays parked at once, when that was first reached, and the mean number parked.

    A stay is parked from its entry until just before its exit; one that exits at
    or before its entry never is. Changes are summed per instant, followed within
    each hour, and carried from hour to hour, so no task holds a whole day.
    """
    parked = stays.filter(F.col("exit_ts").isNull() | (F.col("exit_ts") > F.col("entry_ts")))
    changes = parked.select(
        F.inline(F.array(F.struct(F.col("entry_ts").alias("ts"), F.lit(1).alias("change")), F.struct(F.col("exit_ts").alias("ts"), F.lit(-1).alias("change"))))
    ).filter(F.col("ts").isNotNull())
    # Every hour of the calendar starts with a change of nothing.
    hour_starts = _calendar(stays).select(
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"), F.col("day").cast("timestamp_ntz").alias("_d")
    ).select((F.col("_d") + F.make_dt_interval(hours=F.col("_h"))).alias("ts"), F.lit(0).alias("change"))
    levels = changes.unionByName(hour_starts).groupBy("ts").agg(F.sum("change").alias("change"))
    levels = levels.withColumn("hour", hour_start(F.col("ts")))
    in_hour = Window.partitionBy("hour").orderBy("ts")
    hour_end = F.col("hour") + F.make_dt_interval(hours=F.lit(1))
    levels = levels.select(
        "hour",
        "ts",
        "change",
        F.sum("change").over(in_hour).alias("level"),
        micros_between(F.col("ts"), F.coalesce(F.lead("ts").over(in_hour), hour_end)).alias("micros"),
    )
    first_peak = F.struct(F.col("level"), (F.lit(0) - epoch_micros(F.col("ts"))).alias("early"), F.col("ts"))
    hours = levels.groupBy("hour").agg(
        F.sum("change").alias("change"), F.max(first_peak).alias("top"), F.sum(F.col("level") * F.col("micros")).alias("area")
    )
    # 24 rows per calendar day, so this ordered window is small.
    carried = F.coalesce(F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.withColumn("_carried", carried)
    return hours.groupBy(F.to_date("hour").alias("day")).agg(
        F.max(F.struct((F.col("top.level") + F.col("_carried")).alias("level"), F.col("top.early").alias("early"), F.col("top.ts").alias("ts"))).alias("top"),
        (F.sum(F.col("area") + F.col("_carried") * F.lit(3_600_000_000)) / F.lit(86_400_000_000)).alias("mean_parked"),
    ).select("day", F.col("top.level").cast("long").alias("peak"), F.col("top.ts").alias("peak_ts"), "mean_parked")


def occupancy_at_day_end(stays: DataFrame) -> DataFrame:
    """Stays parked at the end of each day: entries so far minus exits so far."""
    daily = dashboard_by_day(stays)
    # One row per calendar day, so this ordered window is small.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", (F.sum("entries").over(upto) - F.sum("exits").over(upto)).cast("long").alias("parked"))


def revenue_by_exit_day(stays: DataFrame) -> DataFrame:
    """Exits and revenue per exit day, ascending."""
    return _exits_by_day(stays).select(
        F.col("day").alias("exit_day"), F.col("exits").alias("stays"), "revenue"
    ).orderBy("exit_day")


def revenue_by_entry_day(report: DataFrame) -> DataFrame:
    """Fees of a report summed by entry day, ascending; a day of only open stays gives 0.00."""
    return report.groupBy(F.to_date("entry_ts").alias("entry_day")).agg(_money_sum(F.col("fee")).alias("revenue")).orderBy(
        "entry_day"
    )


def revenue_by_entry_day_and_type(details: DataFrame) -> DataFrame:
    """Stays and revenue per entry day and vehicle type as stored (NULL is its own type)."""
    return details.groupBy(F.to_date("entry_ts").alias("entry_day"), "vehicle_type").agg(
        F.count(F.lit(1)).alias("stays"), _money_sum(F.col("fee")).alias("revenue")
    )


def type_distribution(report: DataFrame) -> DataFrame:
    """Stays per vehicle type, largest first, each with its share to one decimal.

    Rows with a NULL type count neither for their type nor in the total.
    """
    counts = report.filter(F.col("vehicle_type").isNotNull()).groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("stays"))
    # One row per distinct type here.
    total = F.sum("stays").over(Window.partitionBy(F.lit(1)))
    return counts.select("vehicle_type", "stays", _share(F.col("stays"), total).alias("share")).orderBy(
        F.desc("stays"), F.asc("vehicle_type")
    )


def avg_hours_by_entry_day(report: DataFrame) -> DataFrame:
    """Mean hours per entry day over closed stays; NULL for a day of only open stays."""
    return report.groupBy(F.to_date("entry_ts").alias("entry_day")).agg(F.avg("hours").alias("mean_hours")).orderBy(
        "entry_day"
    )


def report_totals(report: DataFrame) -> DataFrame:
    """Number of report rows (stays, open ones included) and their fee total."""
    return report.agg(F.count(F.lit(1)).cast("long").alias("stay_count"), _money_sum(F.col("fee")).alias("revenue"))


def month_text(ts: Column) -> Column:
    """'yyyy-MM' of a zone-less time."""
    return F.concat(F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(ts).cast("string"), 2, "0"))


def monthly_summary(details: DataFrame) -> DataFrame:
    """Stays entering each month (open included) and their revenue."""
    return details.groupBy(month_text(F.col("entry_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("stay_count"), _money_sum(F.col("fee")).alias("revenue")
    )


def vehicle_stay_summary(stays: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per vehicle: stays, open stays, hours over closed stays and fees paid.

    Aggregated per vehicle before the registry join, so a busy vehicle is one
    partial-aggregate row per task; orphans get a NULL plate.
    """
    per_vehicle = stays.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("stays"),
        _count_if(F.col("exit_ts").isNull()).alias("open_stays"),
        F.coalesce(F.sum(report_hours(F.col("entry_ts"), F.col("exit_ts"))), F.lit(0.0)).alias("hours"),
        _money_sum(F.col("fee")).alias("revenue"),
    )
    reg = vehicles.select("vehicle_id", "plate")
    return per_vehicle.join(reg, "vehicle_id", "left").select(
        "vehicle_id", "plate", "stays", "open_stays", "hours", "revenue"
    )


def stay_counts(plates: DataFrame, vehicles: DataFrame, stay_dump: DataFrame) -> DataFrame:
    """Stays (every dump row, readable or not) per requested plate; 0 if unknown or unused."""
    asked = plates.filter(F.col("plate").isNotNull()).select("plate").distinct()
    per_vehicle = stay_dump.groupBy(F.col("veiculo_id").alias("vehicle_id")).agg(F.count(F.lit(1)).alias("_n"))
    known = vehicles.select("plate", "vehicle_id").join(per_vehicle, "vehicle_id", "left")
    return asked.join(known, "plate", "left").select("plate", F.coalesce("_n", F.lit(0)).cast("long").alias("stays"))


def approx_distinct_vehicles_by_day(stays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles entering each day (HyperLogLog++, ``rsd`` relative error)."""
    return stays.groupBy(F.to_date("entry_ts").alias("entry_day")).agg(
        F.approx_count_distinct("vehicle_id", rsd).cast("long").alias("vehicles")
    )


def stay_hours_quantiles(stays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of closed-stay hours per entry month.

    Values are actual hours whose rank is within ``1/accuracy`` of the exact rank.
    """
    closed = stays.filter(F.col("exit_ts").isNotNull()).select(
        month_text(F.col("entry_ts")).alias("month"), report_hours(F.col("entry_ts"), F.col("exit_ts")).alias("hours")
    )
    q = closed.groupBy("month").agg(
        F.count(F.lit(1)).alias("stays"), F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("_q")
    )
    return q.select("month", "stays", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def day_totals(stays: DataFrame, vehicles: DataFrame) -> DataFrame:
    """What stays add to each calendar day's totals; ``sign`` is 1 for stays to count and -1 for stays to take back.

    Totals of parts of a table, or of changes to it, can be added up with
    :func:`added_totals`. Fees and durations by entry day leave out orphans.
    """
    joined = stays.join(vehicles.select("vehicle_id", F.lit(True).alias("_known")), "vehicle_id", "left")
    return added_totals(day_parts(joined, F.coalesce("_known", F.lit(False))))


def day_parts(stays: DataFrame, known: Column) -> DataFrame:
    """What each stay adds to the totals of its entry and exit day, for :func:`added_totals`; ``known`` is false for orphans."""
    over = F.col("exit_ts").isNotNull()
    amounts = {
        "entries": ("sign", None), "exits": (None, "sign"), "revenue": (None, F.col("fee") * F.col("sign")),
        "entry_revenue": (F.when(known, F.col("fee") * F.col("sign")), None), "closed": (F.when(known & over, F.col("sign")), None),
        "micros": (F.when(known & over, micros_between(F.col("entry_ts"), F.col("exit_ts")) * F.col("sign")), None),
    }

    def side(ts: str, k: int) -> Column:
        parts = [F.coalesce(F.col(a[k]) if isinstance(a[k], str) else F.lit(None) if a[k] is None else a[k], F.lit(0)).cast(_TOTALS[n]).alias(n) for n, a in amounts.items()]
        return F.struct(F.to_date(ts).alias("day"), *parts)

    return stays.select(F.inline(F.array(side("entry_ts", 0), side("exit_ts", 1)))).where("day is not null")


_TOTALS = {"entries": "long", "exits": "long", "revenue": "decimal(28,2)", "entry_revenue": "decimal(28,2)", "closed": "long", "micros": "decimal(38,0)"}
#: Columns of the totals per day.
DAY_TOTALS = ", ".join(["day date", *(f"{name} {kind}" for name, kind in _TOTALS.items())])


def added_totals(totals: DataFrame) -> DataFrame:
    """Totals per day of several parts as one row per day."""
    return totals.groupBy("day").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in _TOTALS.items()])


def day_figures(totals: DataFrame) -> DataFrame:
    """Dashboard and chart figures of every calendar day from stored totals alone, gaps included.

    ``parked`` counts the stays that entered on or before the day and had not left
    by its end, ``entry_revenue`` and ``mean_hours`` belong to the stays that entered
    that day.
    """
    busy = totals.where("entries != 0 or exits != 0")
    # One row per calendar day from here on, so the ordered window is small.
    days = busy.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where("lo is not null").select(F.explode(F.sequence("lo", "hi")).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(busy, "day", "left").fillna(0)
    return filled.select(
        "day", "entries", "exits", F.col("revenue").cast(MONEY).alias("revenue"), F.sum(F.col("entries") - F.col("exits")).over(upto).alias("parked"),
        F.col("entry_revenue").cast(MONEY).alias("entry_revenue"),
        F.when(F.col("closed") > 0, F.col("micros").cast("double") / F.col("closed") / F.lit(3.6e9)).alias("mean_hours"),
    )


def stored_dashboard(totals: DataFrame, day) -> DataFrame:
    """The daily dashboard of :func:`dashboard` from stored totals alone."""
    d = as_date(day)
    own = F.col("day") == F.lit(d)
    return totals.agg(
        *[F.coalesce(F.sum(F.when(own, F.col(c))), F.lit(0)).cast(kind).alias(c) for c, kind in (("entries", "long"), ("exits", "long"), ("revenue", MONEY))],
        F.coalesce(F.sum(F.col("entries") - F.col("exits")), F.lit(0)).alias("occupancy"),
    ).select(F.lit(d).alias("day"), "entries", "exits", "revenue", "occupancy")
