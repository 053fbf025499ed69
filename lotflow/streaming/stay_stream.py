"""The stored stays table kept current from the live gate feed.

Events may arrive late, up to a known delay, so the newest part of the log is never
final. Every micro-batch therefore keeps two versions of the table: the settled one,
with all events older than the delay, and the current one, with the events since
then applied on top. The next micro-batch starts again from the settled version. It
applies the same rules as a batch run (:mod:`lotflow.operators.gate`), which spread
a busy vehicle over many tasks, so no state row holds a vehicle's events.

Each micro-batch publishes one release: the stays, the totals behind the dashboard,
and the parked vehicles. Readers find it whole or not at all. Events that come again,
from the gate or from a restart, are either among those kept since the delay or too
old to count, so nothing is applied twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators import gate, metrics, reports
from lotflow.schemas import GATE_FEED
from lotflow.sources.releases import last_release, new_folder, publish
from lotflow.sources.stay_table import StayTable, apply_changes, store_stays, with_totals
from lotflow.sources.tables import write_table

DEFAULT_DELAY = _dt.timedelta(days=6)


def apply_events(spark: SparkSession, events: DataFrame, vehicles: DataFrame, out: str, delay: _dt.timedelta = DEFAULT_DELAY) -> None:
    """Brings the table below ``out`` up to date with newly arrived events and publishes it.

    ``delay`` must exceed the most by which an event's time lies before that of an
    event delivered earlier.
    """
    number, release = last_release(spark, out)
    folder, settled = new_folder(out), StayTable(**release["settled"])
    upto = _dt.datetime.fromisoformat(release["upto"]) if release.get("upto") else _dt.datetime.min
    fresh = events.select(GATE_FEED.names)
    if release.get("events"):
        fresh = fresh.unionByName(spark.read.schema(GATE_FEED).parquet(release["events"]))
    write_table(gate.distinct_events(fresh.where(F.col("ts") > F.lit(upto))), f"{folder}/events")
    kept = spark.read.schema(GATE_FEED).parquet(f"{folder}/events")
    newest = kept.agg(F.max("ts")).first()[0]
    if newest is None:
        return
    final = max(upto, newest - delay)
    old, recent = kept.where(F.col("ts") <= F.lit(final)), kept.where(F.col("ts") > F.lit(final))
    if not old.isEmpty():
        settled = _applied(spark, settled, old, vehicles, f"{folder}/settled")
    table = _applied(spark, settled, recent, vehicles, f"{folder}/current")
    write_table(reports.parked_vehicles(table.read_open(spark), vehicles), f"{folder}/parked")
    publish(
        spark, out, {"stays": table.content(), "parked": f"{folder}/parked", "settled": settled.content(), "events": f"{folder}/events", "upto": final.isoformat()}, after=number
    )


def _applied(spark: SparkSession, table: StayTable, events: DataFrame, vehicles: DataFrame, folder: str) -> StayTable:
    run = gate.apply_gate_log(events, vehicles, table.read_open(spark))
    return apply_changes(spark, table, run.new_stays, run.closed_open_stays, folder, vehicles)


def start_stays_table(
    events: DataFrame,
    vehicles: DataFrame,
    history: DataFrame,
    out: str,
    checkpoint: str,
    delay: _dt.timedelta = DEFAULT_DELAY,
    trigger: dict | None = None,
):
    """Keeps the stays table below ``out`` current from a streaming feed; returns the query.

    The table starts as ``history``, unless ``out`` has one already. ``trigger`` is
    passed to the writer, e.g. ``{"processingTime": "1 minute"}`` to run until
    stopped; by default the query ends when the input is read. It goes on from
    ``checkpoint`` after a stop.
    """
    spark = events.sparkSession
    if not last_release(spark, out)[0]:
        folder = new_folder(out)
        table = with_totals(spark, store_stays(spark, history, folder), vehicles, folder)
        write_table(reports.parked_vehicles(table.read_open(spark), vehicles), f"{folder}/parked")
        publish(spark, out, {"stays": table.content(), "parked": f"{folder}/parked", "settled": table.content()}, after=0)

    def apply(batch: DataFrame, _: int) -> None:
        apply_events(spark, batch, vehicles, out, delay)

    return events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).trigger(**(trigger or {"availableNow": True})).start()


def current_stays(spark: SparkSession, out: str) -> DataFrame:
    """The stays as of the last micro-batch."""
    return StayTable(**last_release(spark, out)[1]["stays"]).read(spark)


def current_dashboard(spark: SparkSession, out: str, day) -> DataFrame:
    """A day's dashboard as of the last micro-batch, from the stored totals alone."""
    return metrics.stored_dashboard(spark.read.parquet(last_release(spark, out)[1]["stays"]["totals"]), day)


def current_parked(spark: SparkSession, out: str) -> DataFrame:
    """The parked vehicles as of the last micro-batch."""
    return spark.read.parquet(last_release(spark, out)[1]["parked"])
