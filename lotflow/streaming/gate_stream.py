"""The gate rules applied continuously to a stream of gate events.

``start_stays_stream`` appends one transition per event to a table. Events with no
plate, an unusable exit rate or an unknown plate are told at once. The others wait
until the feed is ``delay`` past them, because a later event can no longer come
before them. Every micro-batch applies the rules of :mod:`lotflow.operators.gate` to
the events that still wait and the new ones, starting from the stays then open, so a
busy vehicle is spread over many tasks. What is kept between micro-batches are the
open stays, which never expire, and the events of the last ``delay``. An event that
arrives later than that is dropped; a batch run over the log recovers it.

``start_dashboard_stream``, ``start_parked_stream`` and ``start_outcome_counts_stream``
keep the daily figures, the parked list and the outcome counts current from the
transitions, with state bounded by the number of days and of vehicles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.functions.money import DEFAULT_HOURLY_RATE
from lotflow.functions.times import short_text
from lotflow.operators import gate
from lotflow.operators.gate import gate_outcome_counts
from lotflow.schemas import GATE_FEED
from lotflow.sources.releases import folder_names, last_release, new_folder, publish
from lotflow.sources.tables import write_table

TRANSITIONS = (
    "event_id long, ts timestamp_ntz, plate string, kind string, vehicle_id long, outcome string, "
    "entry_ts timestamp_ntz, fee decimal(18,2)"
)
#: Events as kept between micro-batches: transitions with the rate typed at the exit.
_EVENTS = f"{TRANSITIONS}, hourly_rate string"
_OPEN = "stay_id long, vehicle_id long, entry_ts timestamp_ntz"
#: Outcomes that depend on the event alone, not on what came before it.
REFUSED = ("missing_plate", "invalid_rate", "unknown_plate")


def append_transitions(
    spark: SparkSession, events: DataFrame, batch: int, vehicles: DataFrame, out: str, state: str, delay: str = "6 days", default_rate: float = DEFAULT_HOURLY_RATE
) -> None:
    """Appends to ``out`` the transitions that micro-batch number ``batch`` settles; what waits is kept below ``state``.

    A micro-batch that comes again after a stop appends only what is missing.
    """
    number, release = last_release(spark, state)
    if release.get("done") == batch:
        return
    folder, fresh, upto = new_folder(state), events.select(GATE_FEED.names), release.get("upto")
    waiting = spark.read.schema(GATE_FEED).parquet(release["events"]).where(F.col("ts") > _clock(upto)) if upto else spark.createDataFrame([], GATE_FEED)
    opened = spark.read.schema(_OPEN).parquet(release["open"]) if upto else spark.createDataFrame([], _OPEN)
    in_time = fresh.where(F.col("ts") > _clock(upto)) if upto else fresh

    # An outcome depends on earlier events only, so those up to the final time stand whatever follows.
    write_table(gate.told_events(in_time.unionByName(waiting), vehicles, opened, default_rate), f"{folder}/events")
    every = spark.read.schema(_EVENTS).parquet(f"{folder}/events")
    reached = every.agg((F.max("ts") - F.expr(f"interval {delay}")).alias("final")).first()["final"]
    if reached is None:
        return
    final = max(filter(None, [upto, reached.isoformat(" ", "microseconds")]))
    refused, settled = F.col("outcome").isin(*REFUSED), F.col("ts") <= _clock(final)
    latest = last_accepted(every.where(settled & (F.col("outcome") == F.lit("accepted"))))
    entered = latest.where(F.col("_last.kind") == F.lit(gate.ENTRY)).select(F.col("_last.event_id").alias("stay_id"), "vehicle_id", F.col("_last.ts").alias("entry_ts"))
    write_table(opened.join(latest, "vehicle_id", "left_anti").select(entered.columns).unionByName(entered), f"{folder}/open")

    new = every.where(refused | settled).drop("hourly_rate")
    if upto:
        # Refused events that waited were told when they arrived.
        before = spark.read.schema(_EVENTS).parquet(release["events"]).where(refused & (F.col("ts") > _clock(upto)))
        again = new.where(refused).join(before.select("event_id"), "event_id", "left_anti").select(new.columns)
        new = new.where(~refused).unionByName(again)
    if release.get("begun") == batch and folder_names(spark, out):
        new = new.join(spark.read.schema(TRANSITIONS).parquet(out).select("event_id"), "event_id", "left_anti").select(new.columns)
    number = publish(spark, state, release | {"begun": batch}, after=number)
    write_table(new, out, "append")
    publish(spark, state, {"done": batch, "events": f"{folder}/events", "open": f"{folder}/open", "upto": final}, after=number)


def _clock(text: str) -> F.Column:
    return F.lit(text).cast("timestamp_ntz")


def start_stays_stream(events: DataFrame, vehicles: DataFrame, out: str, checkpoint: str, delay: str = "6 days", trigger: dict | None = None):
    """Appends transitions to a Parquet table; restarts from ``checkpoint``. Returns the query.

    ``vehicles`` is a fixed registry snapshot. ``delay`` bounds how late an event may
    arrive after the latest time seen; copies of an event id within that delay count
    once. ``trigger`` is passed to the writer, e.g. ``{"processingTime": "10 seconds"}``
    to keep running; by default the query ends when the input is read.
    """
    spark = events.sparkSession

    def append(batch: DataFrame, number: int) -> None:
        append_transitions(spark, batch, number, vehicles, out, f"{checkpoint}/gate", delay)

    return events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).trigger(**(trigger or {"availableNow": True})).start()


def daily_figures(accepted: DataFrame) -> DataFrame:
    """Entries, exits and revenue per day of accepted transitions (a streaming aggregate)."""
    return accepted.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.when(F.col("kind") == F.lit("ENTRY"), F.lit(1))).cast("long").alias("entries"),
        F.count(F.when(F.col("kind") == F.lit("EXIT"), F.lit(1))).cast("long").alias("exits"),
        F.coalesce(F.sum(F.when(F.col("kind") == F.lit("EXIT"), F.col("fee"))), F.lit(0).cast("decimal(18,2)"))
        .cast("decimal(18,2)")
        .alias("revenue"),
    )


def with_parked(daily: DataFrame) -> DataFrame:
    """Adds the parked count: accepted entries minus exits up to each day (one row per day)."""
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day", "entries", "exits", "revenue", (F.sum("entries").over(upto) - F.sum("exits").over(upto)).cast("long").alias("parked")
    )


def start_dashboard_stream(transitions: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Keeps the daily dashboard table current; each micro-batch rewrites its few rows."""
    accepted = transitions.filter(F.col("outcome") == F.lit("accepted"))

    def write(batch: DataFrame, epoch: int) -> None:
        with_parked(batch).write.mode("overwrite").parquet(out)

    return (
        daily_figures(accepted)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_outcome_counts_stream(transitions: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Keeps the number of events per day, kind and outcome current; each micro-batch rewrites its few rows.

    The counts are the stream's own state, so a restart from ``checkpoint`` counts no event twice.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (
        gate_outcome_counts(transitions)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def last_accepted(accepted: DataFrame) -> DataFrame:
    """Each vehicle's latest accepted transition in (ts, event_id) order (a streaming aggregate)."""
    return accepted.groupBy("vehicle_id").agg(
        F.max_by(F.struct("kind", "ts", "event_id"), F.struct("ts", "event_id")).alias("_last")
    )


def parked_list(latest: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicles whose latest accepted transition is an entry, with registry values."""
    inside = latest.filter(F.col("_last.kind") == F.lit("ENTRY")).select("vehicle_id", F.col("_last.ts").alias("entry_ts"))
    joined = inside.join(vehicles.select("vehicle_id", "plate", "model", "color", "vehicle_type"), "vehicle_id")
    return joined.select(
        "vehicle_id", "plate", "model", "color", "vehicle_type", "entry_ts", short_text(F.col("entry_ts")).alias("entry_text")
    )


def start_parked_stream(transitions: DataFrame, vehicles: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Keeps the parked-vehicles table current from the transitions."""
    accepted = transitions.filter(F.col("outcome") == F.lit("accepted"))

    def write(batch: DataFrame, epoch: int) -> None:
        parked_list(batch, vehicles).write.mode("overwrite").parquet(out)

    return (
        last_accepted(accepted)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
