"""The gate: turning a log of entry and exit events into outcomes and priced stays.

The lot's rules, applied to each vehicle's events in ``(ts, event_id)`` order:

* an event with no plate is ``missing_plate``; an exit whose typed rate is not
  usable is ``invalid_rate``; a plate no vehicle has is ``unknown_plate``.
  These change nothing.
* an ENTRY is ``accepted`` when the vehicle has no open stay and opens one
  (keyed by the entry's ``event_id``), else ``already_parked``;
* an EXIT is ``accepted`` when the vehicle has an open stay and closes the one
  with the lowest ``stay_id``, priced at the exit's rate, else ``not_parked``.

The rules look sequential, but they have a closed form. Number a vehicle's
valid events by how many EXITs came before them (the *segment*). Let ``k`` be
the vehicle's open stays at the start. While fewer than ``k`` exits have
passed, every EXIT is accepted and closes the next open stay, and every ENTRY
is refused. After that the vehicle is parked exactly when its previous valid
event was an ENTRY, so an event is accepted exactly when its kind differs from
the previous event's kind. A segment is then a run of entries closed by one
exit: its first entry opens a stay and its exit closes that same stay.

Both values (exits before, previous kind) come from :func:`lotflow.operators.scan.running`,
which spreads a heavy vehicle over many tasks. Pairing entries with exits is
an equi-join on ``(vehicle_id, segment)``, a key with at most two rows.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.money import DEFAULT_HOURLY_RATE, price
from lotflow.functions.text import is_bad_rate, is_empty, parse_rate, upper_text
from lotflow.functions.times import epoch_micros, hour_start, micros_between, within_days
from lotflow.operators import scan
from lotflow.session import materialized

ENTRY = "ENTRY"
EXIT = "EXIT"
EVENT_ORDER = ["ts", "event_id"]


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per ``event_id``; redelivered copies are identical, so any copy will do."""
    return feed.dropDuplicates(["event_id"])


def dedupe_gate_events(feed: DataFrame) -> DataFrame:
    """The cleaned feed: one row per event, its copy count and how late it arrived.

    ``late_seconds`` is the largest ``ts`` among events delivered before it
    (smaller ``event_id``) minus its own ``ts``, or 0 when that is not positive.
    The running maximum is taken over ``event_id`` ranges, so no single task
    holds the feed.
    """
    events = feed.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("ts").alias("ts"),
        F.first("plate").alias("plate"),
        F.first("kind").alias("kind"),
        F.first("hourly_rate").alias("hourly_rate"),
    )
    sliced = scan.in_slices(events, ["event_id"])
    with_max = scan.running(sliced, [], ["event_id"], [scan.Prior("_latest_before", "max", F.col("ts"))])
    late = micros_between(F.col("ts"), F.col("_latest_before")) / F.lit(1e6)
    return with_max.select(
        "event_id",
        "ts",
        "plate",
        "kind",
        "hourly_rate",
        "copies",
        F.coalesce(F.greatest(late, F.lit(0.0)), F.lit(0.0)).alias("late_seconds"),
    )


def _precheck() -> F.Column:
    return F.when(is_empty(F.col("plate")), F.lit("missing_plate")).when(
        (F.col("kind") == F.lit(EXIT)) & is_bad_rate(F.col("hourly_rate")), F.lit("invalid_rate")
    )


def validate_gate_events(feed: DataFrame) -> DataFrame:
    """Flags events with no plate and exits whose typed rate is not usable.

    One row per event: ``event_id``, ``kind``, ``outcome`` (``missing_plate``,
    ``invalid_rate`` or ``valid``) and the usable ``rate`` of a valid event.
    """
    events = distinct_events(feed)
    outcome = F.coalesce(_precheck(), F.lit("valid"))
    return events.select(
        "event_id",
        "kind",
        outcome.alias("outcome"),
        F.when(outcome == F.lit("valid"), parse_rate(F.col("hourly_rate"))).alias("rate"),
    )


def resolve_plates(feed: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each event's upper-cased plate looked up in the registry, exact and case-sensitive.

    Events with a NULL or empty plate are left out. ``found`` tells whether a
    vehicle matched; its id and attributes are attached as stored.
    """
    events = distinct_events(feed).filter(~is_empty(F.col("plate")))
    events = events.select("event_id", upper_text(F.col("plate")).alias("plate"))
    reg = vehicles.select("plate", "vehicle_id", "model", "color", "owner", "vehicle_type")
    joined = events.join(reg, "plate", "left")
    return joined.select(
        "event_id",
        "plate",
        F.col("vehicle_id").isNotNull().alias("found"),
        "vehicle_id",
        "model",
        "color",
        "owner",
        "vehicle_type",
    )


@dataclass
class GateRun:
    """Everything one application of a gate log produces (all lazy DataFrames).

    ``events``: one row per distinct event with ``event_id, ts, plate, kind,
    hourly_rate, vehicle_id, outcome``.
    ``new_stays``: stays opened by accepted entries, closed if their exit came.
    ``closed_open_stays``: stays that were open before the log and that the log
    closed, with their new ``exit_ts`` and ``fee``.
    ``exit_links``: for each accepted exit, the stay it closed with that stay's
    ``entry_ts`` and ``fee``.
    ``classified``: the valid events with outcome and segment, which all the
    others derive from; a job that runs several actions persists it once.
    """

    events: DataFrame
    new_stays: DataFrame
    closed_open_stays: DataFrame
    exit_links: DataFrame
    classified: DataFrame

    def persist(self) -> "GateRun":
        """Keeps the classified events for the several outputs a job writes."""
        self.classified.persist()
        return self

    def unpersist(self) -> None:
        self.classified.unpersist()


def apply_gate_log(
    feed: DataFrame,
    vehicles: DataFrame,
    open_stays: DataFrame | None = None,
    default_rate: float = DEFAULT_HOURLY_RATE,
    slice_rows: int = scan.DEFAULT_SLICE_ROWS,
) -> GateRun:
    """Applies the lot's entry and exit rules to a gate log.

    ``open_stays`` (``stay_id, vehicle_id, entry_ts``) are the stays open
    before the log; ``None`` means every vehicle starts outside. Plates are
    upper-cased, never trimmed, and matched exactly against the registry.
    """
    classified, rejected = _classified(_resolved(feed, vehicles, slice_rows), open_stays)
    all_events = classified.select(*rejected.columns).unionByName(rejected)
    return GateRun(all_events, *paired_stays(classified, open_stays, default_rate), classified)


def _classified(resolved: DataFrame, open_stays: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The valid events as the rules take them, with ``segment`` and ``_draining``, and the events refused whatever came before."""
    rejected = resolved.filter(F.col("_reject").isNotNull()).select(
        "event_id", "ts", "plate", "kind", "hourly_rate", "vehicle_id", F.col("_reject").alias("outcome")
    )
    valid = resolved.filter(F.col("_reject").isNull()).drop("_reject")

    priors = _priors()
    if open_stays is not None:
        open_counts = open_stays.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_k"))
        scanned = scan.running(valid, ["vehicle_id"], EVENT_ORDER, priors, key_table=open_counts)
        k = F.coalesce(F.col("_k"), F.lit(0))
    else:
        scanned = scan.running(valid, ["vehicle_id"], EVENT_ORDER, priors)
        k = F.lit(0)

    draining = F.col("segment") < k
    classified = scanned.select(
        "event_id", "ts", "plate", "kind", "hourly_rate", "vehicle_id", _outcome(draining).alias("outcome"), "segment", draining.alias("_draining")
    )
    return classified, rejected


def _outcome(draining: F.Column) -> F.Column:
    """A valid event's outcome, from the vehicle's previous valid event and whether stays open at the start are left."""
    accepted = F.when(draining, F.col("kind") == F.lit(EXIT)).otherwise(
        F.col("kind") != F.coalesce(F.col("_prev_kind"), F.lit(EXIT))
    )
    return F.when(accepted, F.lit("accepted")).when(F.col("kind") == F.lit(ENTRY), F.lit("already_parked")).otherwise(F.lit("not_parked"))


def told_events(
    events: DataFrame,
    vehicles: DataFrame,
    open_stays: DataFrame,
    default_rate: float = DEFAULT_HOURLY_RATE,
    slice_rows: int = scan.DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """The events of :func:`apply_gate_log`, an accepted exit with the ``entry_ts`` and ``fee`` of the stay that it closed.

    All events of a plate meet in one group, which settles them in one pass. Plates
    with more than ``slice_rows`` events are spread over several tasks instead.
    Copies of an event count once.
    """
    plate = upper_text(F.col("plate"))
    busy = scan.heavy_keys(events.select(plate.alias("plate")).filter(F.col("plate").isNotNull()), ["plate"], slice_rows)
    if busy is None:
        return _told_by_plate(events, vehicles, open_stays, default_rate)
    # At most rows / slice_rows plates are busy.
    busy = F.broadcast(busy.select(F.col("plate").alias("_busy")))
    told = _told_by_plate(events.join(busy, plate == F.col("_busy"), "left_anti"), vehicles, open_stays, default_rate)
    spread = distinct_events(events.join(busy, plate == F.col("_busy"), "left_semi"))
    classified, rejected = _classified(_resolved(spread, vehicles, slice_rows, distinct=True), open_stays)
    classified = materialized(classified, "classified_events")
    rest = with_fees(classified, open_stays, default_rate).drop("segment", "_draining").unionByName(rejected, allowMissingColumns=True)
    return told.unionByName(rest)


def _told_by_plate(events: DataFrame, vehicles: DataFrame, open_stays: DataFrame, default_rate: float) -> DataFrame:
    """:func:`told_events` for plates with a moderate number of events: these are shuffled once."""
    waiting = open_stays.groupBy("vehicle_id").agg(F.sort_array(F.collect_list(F.struct("stay_id", "entry_ts"))).alias("_open"))
    known = vehicles.select("plate", "vehicle_id").join(waiting, "vehicle_id", "left").withColumnRenamed("plate", "_key")
    # Events without a plate concern no vehicle, so their ids spread them.
    typed = events.select("event_id", "ts", upper_text(F.col("plate")).alias("plate"), "kind", "hourly_rate", _precheck().alias("_reject"))
    typed = typed.withColumn("_key", F.coalesce("plate", F.col("event_id").cast("string")))
    rows = typed.join(known.hint("merge"), "_key", "left").withColumn("vehicle_id", F.when(F.col("plate").isNotNull(), F.col("vehicle_id")))

    order = Window.partitionBy("_key", "vehicle_id").orderBy(*EVENT_ORDER)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_reject", F.coalesce("_reject", F.when(F.col("vehicle_id").isNull(), F.lit("unknown_plate"))))
    valid, enters, leaves = F.col("_reject").isNull(), F.col("kind") == F.lit(ENTRY), F.col("kind") == F.lit(EXIT)
    # Copies of an event have its time too, so they follow each other, and leave the previous kind as it is.
    rows = rows.withColumns(
        {"_last_id": F.lag("event_id").over(order), "_prev_kind": F.last(F.when(valid, F.col("kind")), ignorenulls=True).over(before)}
    ).filter(~F.col("event_id").eqNullSafe(F.col("_last_id")))
    # An exit that closes no stay open at the start ends the run of entries before it, and so the stay of the first of them.
    begins = valid & enters & (F.coalesce("_prev_kind", F.lit(EXIT)) != F.lit(ENTRY))
    rows = rows.withColumns(
        {
            "_exits": F.count(F.when(valid & leaves, F.lit(1))).over(before).cast("int"),
            "_entered": F.last(F.when(begins, F.col("ts")), ignorenulls=True).over(before),
        }
    )
    rows = rows.withColumn("_draining", F.col("_exits") < F.coalesce(F.size("_open"), F.lit(0)))
    rows = rows.withColumn("outcome", F.coalesce("_reject", _outcome(F.col("_draining"))))
    accepted = F.col("outcome") == F.lit("accepted")
    since = F.when(F.col("_draining"), F.get("_open", F.col("_exits"))["entry_ts"]).otherwise(F.col("_entered"))
    rows = rows.withColumn("entry_ts", F.when(accepted & leaves, since))
    rate = F.coalesce(parse_rate(F.col("hourly_rate")), F.lit(default_rate))
    fee = F.when(F.col("entry_ts").isNotNull(), price(F.col("entry_ts"), F.col("ts"), rate))
    return rows.select("event_id", "ts", "plate", "kind", "hourly_rate", "vehicle_id", "outcome", "entry_ts", fee.alias("fee"))


def with_fees(classified: DataFrame, open_stays: DataFrame, default_rate: float = DEFAULT_HOURLY_RATE) -> DataFrame:
    """Adds to accepted exits the ``entry_ts`` and ``fee`` of the stay that each closed; NULL for other rows.

    ``classified`` is as in :func:`paired_stays`. It is read twice, so it should be stored.
    """
    accepted = F.col("outcome") == F.lit("accepted")
    moves = accepted & F.col("kind").isin(ENTRY, EXIT)
    # A segment has one accepted entry and one accepted exit at most, so no group is large.
    entered = F.max(F.when(F.col("kind") == F.lit(ENTRY), F.col("ts"))).over(Window.partitionBy("vehicle_id", "segment"))
    rank = F.row_number().over(Window.partitionBy("vehicle_id").orderBy("stay_id"))
    waiting = open_stays.select("vehicle_id", (rank - F.lit(1)).cast("long").alias("segment"), F.col("entry_ts").alias("_since"))
    moved = classified.filter(moves).withColumn("segment", F.col("segment").cast("long")).join(waiting, ["vehicle_id", "segment"], "left")
    leaves = F.col("kind") == F.lit(EXIT)
    moved = moved.withColumn("entry_ts", F.when(F.col("_draining"), F.col("_since")).otherwise(entered))
    rate = F.coalesce(parse_rate(F.col("hourly_rate")), F.lit(default_rate))
    moved = moved.withColumns(
        {"fee": F.when(leaves, price(F.col("entry_ts"), F.col("ts"), rate)), "entry_ts": F.when(leaves, F.col("entry_ts"))}
    )
    return moved.drop("_since").unionByName(classified.filter(~moves), allowMissingColumns=True)


def _resolved(feed: DataFrame, vehicles: DataFrame, slice_rows: int, distinct: bool = False) -> DataFrame:
    """Distinct events with their vehicle, their slice, and why they are refused whatever came before (``_reject``).

    ``distinct`` tells that the feed has no copies.
    """
    events = (feed if distinct else distinct_events(feed)).select(
        "event_id", "ts", upper_text(F.col("plate")).alias("plate"), "kind", "hourly_rate", F.col("plate").alias("_typed")
    )
    # Heavy plates, measured on a narrow scan of the feed, get time slices.
    bounds = scan.slice_bounds(
        feed.select(upper_text(F.col("plate")).alias("plate"), epoch_micros(F.col("ts")).alias("_pos")),
        ["plate"],
        "_pos",
        slice_rows,
    )
    lookup = vehicles.select("plate", "vehicle_id").join(bounds, "plate", "left")
    resolved = events.join(lookup, "plate", "left")
    reject = F.when(is_empty(F.col("_typed")), F.lit("missing_plate")).when(
        (F.col("kind") == F.lit(EXIT)) & is_bad_rate(F.col("hourly_rate")), F.lit("invalid_rate")
    ).when(F.col("vehicle_id").isNull(), F.lit("unknown_plate"))
    # Stored once: the rejected events, the running values and their slice summaries all read it.
    return materialized(
        resolved.select(
            "event_id",
            "ts",
            "plate",
            "kind",
            "hourly_rate",
            "vehicle_id",
            reject.alias("_reject"),
            scan.slice_of(epoch_micros(F.col("ts")), F.col(scan.BOUNDS)).alias(scan.SLICE),
        ),
        "resolved_events",
    )


def _priors() -> list[scan.Prior]:
    """What the rules need of a vehicle's earlier valid events: the number of exits and the last kind."""
    is_exit = F.when(F.col("kind") == F.lit(EXIT), F.lit(1)).otherwise(F.lit(0))
    return [scan.Prior("segment", "sum", is_exit), scan.Prior("_prev_kind", "last", F.col("kind"))]


#: Columns of :func:`day_turns` beside the day.
TURNS = "vehicle_id long, segment long, stay_id long, entry_ts timestamp_ntz, exit_ts timestamp_ntz, rate double"


def day_turns(
    feed: DataFrame, vehicles: DataFrame, default_rate: float = DEFAULT_HOURLY_RATE, slice_rows: int = scan.DEFAULT_SLICE_ROWS
) -> DataFrame:
    """What each calendar day's events can do to the stays, whatever is open when the day begins.

    A vehicle's valid events of a day fall into segments, each ended by an exit. One
    row per ``day``, vehicle and segment has its first entry (``stay_id, entry_ts``)
    and its exit (``exit_ts, rate``), NULL if there is none. All days are worked out
    at once; :func:`apply_turns` then takes them one by one.
    """
    valid = _resolved(feed, vehicles, slice_rows).filter(F.col("_reject").isNull()).withColumn("day", F.to_date("ts"))
    followed = scan.running(valid.drop("_reject"), ["vehicle_id", "day"], EVENT_ORDER, _priors())
    enters, leaves = F.col("kind") == F.lit(ENTRY), F.col("kind") == F.lit(EXIT)
    first = followed.filter(leaves | (enters & (F.coalesce("_prev_kind", F.lit(EXIT)) != F.lit(ENTRY))))
    rate = F.coalesce(parse_rate(F.col("hourly_rate")), F.lit(default_rate))
    # At most one entry and one exit are left of each segment, so any of them is the one.
    return first.groupBy("day", "vehicle_id", F.col("segment").cast("long").alias("segment")).agg(
        F.max(F.when(enters, F.col("event_id"))).alias("stay_id"),
        F.max(F.when(enters, F.col("ts"))).alias("entry_ts"),
        F.max(F.when(leaves, F.col("ts"))).alias("exit_ts"),
        F.max(F.when(leaves, rate)).alias("rate"),
    )


def apply_turns(turns: DataFrame, open_stays: DataFrame) -> DataFrame:
    """Applies one day of :func:`day_turns` to the open stays: these and the day's new stays, as they stand after the day.

    A vehicle's n-th exit closes its n-th lowest open stay, and entries before it are
    refused. A segment past the last open stay is a stay of its own if it has an
    entry. ``new`` marks stays of the day; ``fee_before`` is what an open stay had as fee.
    """
    rank = F.row_number().over(Window.partitionBy("vehicle_id").orderBy("stay_id"))
    waiting = open_stays.select(
        "vehicle_id",
        (rank - F.lit(1)).cast("long").alias("segment"),
        F.col("stay_id").alias("_open"),
        F.col("entry_ts").alias("_since"),
        F.col("fee").alias("fee_before"),
    )
    both = waiting.join(turns, ["vehicle_id", "segment"], "full").withColumns(
        {"new": F.col("_open").isNull(), "stay_id": F.coalesce("_open", "stay_id"), "entry_ts": F.coalesce("_since", "entry_ts")}
    )
    fee = F.when(F.col("exit_ts").isNotNull(), price(F.col("entry_ts"), F.col("exit_ts"), F.col("rate"))).otherwise(F.col("fee_before"))
    return both.filter(F.col("stay_id").isNotNull()).select("stay_id", "vehicle_id", "entry_ts", "exit_ts", fee.alias("fee"), "new", "fee_before")


def paired_stays(classified: DataFrame, open_stays: DataFrame | None, default_rate: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stays that classified events open and close: ``(new stays, closed open stays, exit links)``, as in :class:`GateRun`.

    ``classified`` has ``event_id, ts, kind, hourly_rate, vehicle_id, outcome``, the
    ``segment`` of each event, and whether the vehicle was still ``_draining`` stays
    open at the start.
    """
    acc = classified.filter(F.col("outcome") == F.lit("accepted"))
    rate = F.coalesce(parse_rate(F.col("hourly_rate")), F.lit(default_rate))
    entries = acc.filter(F.col("kind") == F.lit(ENTRY)).select(
        "vehicle_id", "segment", F.col("event_id").alias("stay_id"), F.col("ts").alias("entry_ts")
    )
    exits = acc.filter((F.col("kind") == F.lit(EXIT)) & ~F.col("_draining")).select(
        "vehicle_id", "segment", F.col("event_id").alias("_exit_event"), F.col("ts").alias("exit_ts"), rate.alias("_rate")
    )
    pairs = entries.join(exits, ["vehicle_id", "segment"], "left").select(
        "stay_id",
        "vehicle_id",
        "entry_ts",
        "exit_ts",
        F.when(F.col("exit_ts").isNotNull(), price(F.col("entry_ts"), F.col("exit_ts"), F.col("_rate"))).alias("fee"),
        "_exit_event",
    )
    new_stays = pairs.drop("_exit_event")
    links = pairs.filter(F.col("_exit_event").isNotNull()).select(
        F.col("_exit_event").alias("event_id"), "stay_id", "entry_ts", "fee"
    )

    if open_stays is not None:
        # A vehicle's n-th exit while draining closes its n-th lowest open stay id.
        rank = F.row_number().over(Window.partitionBy("vehicle_id").orderBy("stay_id"))
        ranked = open_stays.select("stay_id", "vehicle_id", "entry_ts", rank.alias("_rank"))
        drains = acc.filter((F.col("kind") == F.lit(EXIT)) & F.col("_draining")).select(
            "vehicle_id",
            (F.col("segment") + F.lit(1)).alias("_rank"),
            F.col("event_id").alias("_exit_event"),
            F.col("ts").alias("exit_ts"),
            rate.alias("_rate"),
        )
        closed = ranked.join(drains, ["vehicle_id", "_rank"], "inner").select(
            "stay_id",
            "vehicle_id",
            "entry_ts",
            "exit_ts",
            price(F.col("entry_ts"), F.col("exit_ts"), F.col("_rate")).alias("fee"),
            "_exit_event",
        )
        closed_open = closed.drop("_exit_event")
        links = links.unionByName(
            closed.select(F.col("_exit_event").alias("event_id"), "stay_id", "entry_ts", "fee")
        )
    else:
        closed_open = new_stays.limit(0)
    return new_stays, closed_open, links


def classify_gate_events(
    feed: DataFrame, vehicles: DataFrame, open_stays: DataFrame | None = None, slice_rows: int = scan.DEFAULT_SLICE_ROWS
) -> DataFrame:
    """Every event's outcome: ``event_id, plate, kind, vehicle_id, outcome``."""
    run = apply_gate_log(feed, vehicles, open_stays, slice_rows=slice_rows)
    return run.events.select("event_id", "plate", "kind", "vehicle_id", "outcome")


def build_stays(
    feed: DataFrame, vehicles: DataFrame, default_rate: float = DEFAULT_HOURLY_RATE, slice_rows: int = scan.DEFAULT_SLICE_ROWS
) -> DataFrame:
    """Priced stays from the gate log alone: every vehicle starts outside.

    One row per accepted entry: ``stay_id`` (the entry's ``event_id``),
    ``vehicle_id``, ``entry_ts``, and the paired exit's ``exit_ts`` and ``fee``
    (NULL while open).
    """
    return apply_gate_log(feed, vehicles, None, default_rate, slice_rows).new_stays


def open_part(stays: DataFrame) -> DataFrame:
    """The open stays of a stays table, as the gate needs them."""
    return stays.filter(F.col("exit_ts").isNull()).select("stay_id", "vehicle_id", "entry_ts")


def merge_gate_run(stays: DataFrame, run: GateRun) -> DataFrame:
    """The stays table after a gate run."""
    return merged_stays(stays, run.new_stays, run.closed_open_stays)


def merged_stays(stays: DataFrame, new_stays: DataFrame, closed_open_stays: DataFrame) -> DataFrame:
    """A stays table with stays closed and added: closed rows untouched, open rows updated, new rows added.

    Only the open part of the table meets the closures in a join; closed
    history passes through unchanged.
    """
    closed = stays.filter(F.col("exit_ts").isNotNull())
    closures = closed_open_stays.select(
        "stay_id", F.col("exit_ts").alias("_new_exit"), F.col("fee").alias("_new_fee")
    )
    still = stays.filter(F.col("exit_ts").isNull()).join(closures, "stay_id", "left")
    still = still.select(
        "stay_id",
        "vehicle_id",
        "entry_ts",
        F.col("_new_exit").alias("exit_ts"),
        F.when(F.col("_new_exit").isNotNull(), F.col("_new_fee")).otherwise(F.col("fee")).alias("fee"),
    )
    cols = ["stay_id", "vehicle_id", "entry_ts", "exit_ts", "fee"]
    return closed.select(*cols).unionByName(still).unionByName(new_stays.select(*cols))


def process_gate_log(
    feed: DataFrame,
    vehicles: DataFrame,
    stays: DataFrame,
    default_rate: float = DEFAULT_HOURLY_RATE,
    slice_rows: int = scan.DEFAULT_SLICE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Applies a gate log to a stays table; returns ``(new stays table, event outcomes)``.

    Events start from the stays left open in ``stays``. The returned table
    holds every input stay (orphans included) and one row per new stay.
    """
    run = apply_gate_log(feed, vehicles, open_part(stays), default_rate, slice_rows)
    outcomes = run.events.select("event_id", "plate", "kind", "vehicle_id", "outcome")
    return merge_gate_run(stays, run), outcomes


def _day_events(feed: DataFrame, day: _dt.date, kind: str) -> DataFrame:
    return feed.filter(within_days(F.col("ts"), day, day) & (F.col("kind") == F.lit(kind)))


@dataclass
class DayBatch:
    """One day's requests applied to the open stays: an outcome for each, and the stays that they opened or closed."""

    outcomes: DataFrame
    new_stays: DataFrame
    closed: DataFrame


def check_in(feed: DataFrame, vehicles: DataFrame, open_stays: DataFrame, day: _dt.date, slice_rows: int = scan.DEFAULT_SLICE_ROWS) -> DayBatch:
    """Applies one day's entry requests as a batch.

    A request is accepted when its vehicle is registered, has no open stay, and no
    earlier request of the batch was accepted for it; ``stay_id`` is then its ``event_id``.
    """
    run = apply_gate_log(_day_events(feed, day, ENTRY), vehicles, open_stays, slice_rows=slice_rows)
    accepted = F.col("outcome") == F.lit("accepted")
    outcomes = run.events.select(
        "event_id", "vehicle_id", "outcome", F.when(accepted, F.col("event_id")).alias("stay_id")
    )
    return DayBatch(outcomes, run.new_stays, run.closed_open_stays)


def check_out(
    feed: DataFrame,
    vehicles: DataFrame,
    open_stays: DataFrame,
    day: _dt.date,
    default_rate: float = DEFAULT_HOURLY_RATE,
    slice_rows: int = scan.DEFAULT_SLICE_ROWS,
) -> DayBatch:
    """Applies one day's exit requests as a batch.

    A vehicle's valid requests, in ``(ts, event_id)`` order, close its open stays in
    ascending ``stay_id``, one each; the rest are ``not_parked``. Outcomes carry the
    stay that was closed and its fee.
    """
    run = apply_gate_log(_day_events(feed, day, EXIT), vehicles, open_stays, default_rate, slice_rows)
    links = run.exit_links.select("event_id", "stay_id", "fee")
    outcomes = run.events.select("event_id", "vehicle_id", "outcome").join(links, "event_id", "left")
    return DayBatch(outcomes.select("event_id", "vehicle_id", "outcome", "stay_id", "fee"), run.new_stays, run.closed_open_stays)


def gate_outcome_counts(events: DataFrame) -> DataFrame:
    """Daily number of distinct events per kind and outcome, from classified events."""
    return events.groupBy(F.to_date("ts").alias("day"), "kind", "outcome").agg(F.count(F.lit(1)).alias("events"))


def unknown_plate_report(feed: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Plates seen at the gate that match no vehicle: events, first and last time.

    Events are counted once per ``event_id``; plates are upper-cased, not
    trimmed. Events are aggregated per plate before the registry is consulted.
    """
    events = distinct_events(feed).filter(~is_empty(F.col("plate")))
    per_plate = events.groupBy(upper_text(F.col("plate")).alias("plate")).agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_plate.join(vehicles.select("plate"), "plate", "left_anti")


def gate_traffic_by_hour(run: GateRun, readings: DataFrame) -> DataFrame:
    """Accepted entries and exits, refused events and vehicles inside, per gate and clock hour with an event.

    ``readings`` (``event_id, gate``) names each event's gate; events without one
    form a group with gate NULL. A vehicle is inside by the gate it came in by,
    whichever gate it leaves by.
    """
    accepted = F.col("outcome") == F.lit("accepted")
    entry, exit_ = accepted & (F.col("kind") == F.lit(ENTRY)), accepted & (F.col("kind") == F.lit(EXIT))
    events = run.events.select(
        "event_id", "ts", entry.cast("int").alias("entries"), exit_.cast("int").alias("exits"), (~accepted).cast("int").alias("refused"),
        F.lit(1).alias("events"), entry.cast("int").alias("inside"),
    )
    # A stay carries the id of its entry event, and so that event's gate.
    left = run.new_stays.filter(F.col("exit_ts").isNotNull()).select(
        F.col("stay_id").alias("event_id"), F.col("exit_ts").alias("ts"), *[F.lit(0).alias(c) for c in ["entries", "exits", "refused", "events"]],
        F.lit(-1).alias("inside"),
    )
    moves = events.unionByName(left).join(readings.select("event_id", "gate"), "event_id", "left")
    counts = ["entries", "exits", "refused", "events", "inside"]
    hourly = moves.groupBy("gate", hour_start(F.col("ts")).alias("hour")).agg(*[F.sum(c).alias(c) for c in counts])
    upto = Window.partitionBy("gate").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hourly.withColumn("inside", F.sum("inside").over(upto)).filter(F.col("events") > F.lit(0)).select("gate", "hour", "entries", "exits", "refused", "inside")


def _core_variants(plate: F.Column) -> F.Column:
    """A plate's core and the core without each one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(plate)), lambda i: F.concat(F.substring(plate, F.lit(1), i - 1), F.substring(plate, i + 1, F.length(plate))))
    return F.array_distinct(F.concat(F.array(plate), shorter))


def match_misread_plates(feed: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Unknown gate plates with the registered vehicles they may be misreadings of.

    A plate's core is its upper-cased letters A-Z and digits. Cores match when they
    are equal or one replaced, added or removed character apart. Such cores share
    themselves or a form with one character removed, so an equi-join on those
    forms finds every match, and the edit distance confirms it.
    """
    core = F.regexp_replace(upper_text(F.col("plate")), "[^A-Z0-9]", "")
    unknown = unknown_plate_report(feed, vehicles).select("plate", "events", core.alias("_seen")).filter(F.col("_seen") != F.lit(""))
    known = vehicles.select("vehicle_id", F.col("plate").alias("registered_plate"), core.alias("_core")).filter(F.col("_core") != F.lit(""))
    pairs = unknown.withColumn("_form", F.explode(_core_variants(F.col("_seen")))).join(
        known.withColumn("_form", F.explode(_core_variants(F.col("_core")))), "_form"
    )
    distance = F.levenshtein(F.col("_seen"), F.col("_core"))
    near = pairs.select("plate", "vehicle_id", "registered_plate", distance.cast("int").alias("distance"), "events")
    return near.filter(F.col("distance") <= F.lit(1)).dropDuplicates(["plate", "vehicle_id"])
