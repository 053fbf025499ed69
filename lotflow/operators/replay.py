"""The lot's whole log: registry requests and gate events in one time order.

Each row meets the registry and the stays as they stand at its time. A plate is
unknown at the gate before its registration and after its deletion, and a vehicle
that ever had a stay can't be deleted. So the two depend on each other, but only
in one way, which gives a closed form:

* Until a plate's vehicle has a stay, only requests matter: the plate is
  registered when its last valid registration or deletion was a registration.
* The first entry that finds it registered opens a stay, and from then on the
  vehicle stays for good: every deletion and registration is refused, and the gate
  follows the rules of :mod:`lotflow.operators.gate`.

A vehicle with stays in the history is in the second state from the start. Three
running values settle everything: the last request, whether an entry has found the
plate registered, and the last change of the vehicle's attributes. They come from
:mod:`lotflow.operators.scan`, which spreads a plate with very many rows; plates
without any request need only the first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotflow.functions.money import DEFAULT_HOURLY_RATE
from lotflow.functions.text import is_bad_rate, is_empty, upper_text
from lotflow.functions.times import epoch_micros
from lotflow.operators import gate, registry, scan
from lotflow.operators.reports import numbered
from lotflow.session import materialized
from lotflow.sources.dumps import DEFAULT_VEHICLE_TYPE

#: Requests (step 0) come before gate events (step 1) of the same time.
LOG_ORDER = ["ts", "step", "ref_id"]


@dataclass
class LotReplay:
    """What the log leaves behind.

    ``rows``: one per request or event with ``action, ref_id, outcome,
    vehicle_type, fee``. ``vehicles`` and ``stays`` are the final tables, ``mark``
    the largest vehicle id ever used.
    """

    rows: DataFrame
    vehicles: DataFrame
    stays: DataFrame
    mark: int


def lot_log(registrations: DataFrame, edits: DataFrame, deletions: DataFrame, request_times: DataFrame, feed: DataFrame) -> DataFrame:
    """Requests and distinct gate events as one log, with the outcome of those that are refused whatever the state."""
    none = F.lit(None).cast("string")
    regs = registrations.select(
        "seq", F.lit("register").alias("action"), upper_text(F.col("plate")).alias("plate"), F.coalesce("vehicle_type", F.lit(DEFAULT_VEHICLE_TYPE)).alias("vehicle_type"),
        F.when(registry.missing_field(registrations), F.lit("missing_field")).alias("reject"),
    )
    no_plate = F.when(is_empty(F.col("plate")), F.lit("unknown_plate")).alias("reject")
    eds = edits.select("seq", F.lit("edit").alias("action"), "plate", "vehicle_type", no_plate)
    dels = deletions.select("seq", F.lit("delete").alias("action"), "plate", none.alias("vehicle_type"), no_plate)
    requests = regs.unionByName(eds).unionByName(dels).join(request_times.select("seq", "ts"), "seq")
    events = gate.distinct_events(feed).select(
        F.col("event_id").alias("ref_id"), F.lit(1).alias("step"), F.col("kind").alias("action"), "ts", upper_text(F.col("plate")).alias("plate"),
        none.alias("vehicle_type"), "hourly_rate",
        F.when(is_empty(F.col("plate")), F.lit("missing_plate"))
        .when((F.col("kind") == F.lit(gate.EXIT)) & is_bad_rate(F.col("hourly_rate")), F.lit("invalid_rate"))
        .alias("reject"),
    )
    requests = requests.withColumnRenamed("seq", "ref_id").withColumns({"step": F.lit(0), "hourly_rate": none})
    return events.unionByName(requests.select(events.columns))


def _plates_at_start(vehicles: DataFrame, stay_dump: DataFrame, open_stays: DataFrame, log: DataFrame) -> DataFrame:
    """Each plate's vehicle with its type, whether it has stays, how many are open, and whether requests name the plate."""
    stays = stay_dump.groupBy(F.col("veiculo_id").alias("_v0")).agg(F.lit(True).alias("_stays"))
    parked = open_stays.groupBy(F.col("vehicle_id").alias("_v0")).agg(F.count(F.lit(1)).alias("_k"))
    known = vehicles.select("plate", F.col("vehicle_id").alias("_v0"), F.col("vehicle_type").alias("_type0"))
    known = known.join(stays, "_v0", "left").join(parked, "_v0", "left")
    asked = log.filter((F.col("step") == 0) & F.col("reject").isNull()).select("plate", F.lit(True).alias("_asked")).distinct()
    return known.join(asked, "plate", "full")


def replay_lot_log(
    vehicles: DataFrame,
    stay_dump: DataFrame,
    stays: DataFrame,
    registrations: DataFrame,
    edits: DataFrame,
    deletions: DataFrame,
    request_times: DataFrame,
    feed: DataFrame,
    stored_mark: int | None = None,
    default_rate: float = DEFAULT_HOURLY_RATE,
    slice_rows: int = scan.DEFAULT_SLICE_ROWS,
) -> LotReplay:
    """Applies every request that has a time and every gate event, one after another in time order.

    ``stays`` are the readable stays of ``stay_dump``; any row of the dump keeps its
    vehicle from being deleted. New vehicles are numbered above every id ever used,
    in the order of their registration.
    """
    log = materialized(lot_log(registrations, edits, deletions, request_times, feed), "lot_log")
    opened = gate.open_part(stays)
    action, step = F.col("action"), F.col("step")
    active = log.filter(F.col("reject").isNull()).drop("reject").withColumn("_pos", epoch_micros(F.col("ts")))
    priors = [
        scan.Prior("_listed", "last", F.when(action == F.lit("register"), F.lit(True)).when(action == F.lit("delete"), F.lit(False))),
        scan.Prior("segment", "sum", F.when(action == F.lit(gate.EXIT), F.lit(1)).otherwise(F.lit(0))),
        scan.Prior("_prev_kind", "last", F.when(step == F.lit(1), action)),
    ]
    sliced = scan.add_slices(active, ["plate"], "_pos", slice_rows).drop("_pos")
    followed = scan.running(sliced, ["plate"], LOG_ORDER, priors, key_table=_plates_at_start(vehicles, stay_dump, opened, log))
    listed = F.coalesce("_listed", F.col("_v0").isNotNull())
    followed = materialized(followed.withColumn("_listed", listed), "followed_log")

    # Plates that no request names keep the vehicle they have, or none.
    asked = F.coalesce("_asked", F.lit(False))
    entered = scan.Prior("_entered", "max", F.when((action == F.lit(gate.ENTRY)) & F.col("_listed"), F.lit(1)))
    contested = scan.running(followed.filter(asked), ["plate"], LOG_ORDER, [entered])
    for_good = F.coalesce("_stays", F.lit(False)) | F.col("_entered").isNotNull()
    decided = _decided(contested, for_good)
    decided = materialized(decided, "contested_log")
    made = decided.filter((action == F.lit("register")) & (F.col("outcome") == F.lit("accepted"))).select("ts", "ref_id")
    mark = registry.high_water_mark(vehicles, stay_dump, stored_mark).first()["mark"]
    new_ids = numbered(made, [F.col("ts"), F.col("ref_id")]).select(F.lit("register").alias("action"), "ref_id", (F.col("position") + F.lit(mark)).cast("long").alias("_new"))
    new_ids = materialized(new_ids, "new_vehicle_ids")
    sets = (F.col("outcome") == F.lit("accepted")) & action.isin("register", "edit")
    changes = [scan.Prior("_made", "last", F.col("_new")), scan.Prior("_set", "last", F.when(sets, F.struct("vehicle_type")))]
    contested = scan.running(decided.join(new_ids, ["action", "ref_id"], "left"), ["plate"], LOG_ORDER, changes)

    quiet = _decided(followed.filter(~asked), F.col("_listed"))
    rows = contested.unionByName(quiet, allowMissingColumns=True)
    accepted = F.col("outcome") == F.lit("accepted")
    stored_type = F.when(action.isin("register", "edit"), F.col("vehicle_type")).when(F.col("_set").isNotNull(), F.col("_set.vehicle_type")).otherwise(F.col("_type0"))
    rows = materialized(
        rows.select(
            *LOG_ORDER, "action", "hourly_rate", "outcome", "segment", "_draining", F.coalesce("_new", "_made", "_v0").alias("vehicle_id"),
            F.when(accepted & (action != F.lit("delete")), stored_type).alias("vehicle_type"),
        ),
        "replayed_log",
    )

    gate_rows = rows.filter(step == F.lit(1)).withColumnsRenamed({"ref_id": "event_id", "action": "kind"})
    new_stays, closed, _ = gate.paired_stays(gate_rows, opened, default_rate)
    priced = gate.with_fees(rows.withColumnRenamed("action", "kind"), opened, default_rate).withColumnRenamed("kind", "action")
    refused = log.filter(F.col("reject").isNotNull()).select("action", "ref_id", F.col("reject").alias("outcome"))
    outcomes = priced.select("action", "ref_id", "outcome", "vehicle_type", "fee").unionByName(refused, allowMissingColumns=True)
    top = new_ids.agg(F.max("_new")).first()[0]
    return LotReplay(outcomes, _registry_after(vehicles, rows.filter(accepted), registrations, edits), gate.merged_stays(stays, new_stays, closed), mark if top is None else top)


def _registry_after(vehicles: DataFrame, accepted: DataFrame, registrations: DataFrame, edits: DataFrame) -> DataFrame:
    typed = ["plate", "model", "color", "owner"]
    given = registry.normalize_records(registrations).select(F.lit("register").alias("action"), F.col("seq").alias("ref_id"), *typed)
    given = given.unionByName(edits.select(F.lit("edit").alias("action"), F.col("seq").alias("ref_id"), *typed))
    requests = accepted.filter(F.col("step") == F.lit(0)).join(given, ["action", "ref_id"], "left")
    return registry.registry_after(vehicles, requests, F.struct("ts", "ref_id"))


def _decided(rows: DataFrame, for_good: Column) -> DataFrame:
    """Adds ``outcome`` and ``_draining``; ``for_good`` marks rows that meet a vehicle which no request can take away."""
    action = F.col("action")
    present = F.col("_listed") | for_good
    draining = F.col("segment") < F.coalesce("_k", F.lit(0))
    turns = action != F.coalesce("_prev_kind", F.lit(gate.EXIT))
    fits = F.when(draining, action == F.lit(gate.EXIT)).when(for_good, turns).otherwise(action == F.lit(gate.ENTRY))
    outcome = (
        F.when(action == F.lit("register"), F.when(present, F.lit("duplicate_plate")).otherwise(F.lit("accepted")))
        .when(~present, F.lit("unknown_plate"))
        .when(action == F.lit("edit"), F.lit("accepted"))
        .when(action == F.lit("delete"), F.when(for_good, F.lit("has_stays")).otherwise(F.lit("accepted")))
        .when(fits, F.lit("accepted"))
        .when(action == F.lit(gate.ENTRY), F.lit("already_parked"))
        .otherwise(F.lit("not_parked"))
    )
    return rows.withColumns({"outcome": outcome, "_draining": draining})
