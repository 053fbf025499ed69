"""The vehicle registry: listing, form validation, and registration, edit and delete requests.

Requests carry one shared ``seq`` order. Registration upper-cases the typed
text (not the type) and refuses an empty plate, model, colour or owner; an
edit or a delete names a plate exactly as typed.

Applying requests one by one is a per-plate state machine (registered or
not), and it has a closed form. Number each request of a plate by the
deletions before it (its *segment*). A deletion always leaves the plate
unregistered, and a registration always leaves it registered, so within a
segment the plate is registered from the segment's first valid registration
on (or from the start, in segment 0, when the registry has it). That first
registration creates the vehicle; later ones are duplicates; edits and the
closing deletion act on that vehicle. A vehicle with stays can never be
deleted, so its plate never changes state. The deletion counts come from the
sliced scan, and segments are matched by an equi-join on (plate, segment).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotflow.functions.text import is_empty, upper_text
from lotflow.operators import scan
from lotflow.operators.reports import numbered
from lotflow.session import materialized
from lotflow.sources.dumps import DEFAULT_VEHICLE_TYPE

TEXT_FIELDS = ["plate", "model", "color", "owner"]
VEHICLE_COLUMNS = ["vehicle_id", "plate", "model", "color", "owner", "vehicle_type"]


def list_vehicles(vehicles: DataFrame) -> DataFrame:
    """Plate, model, colour, type and owner of every vehicle, as stored."""
    return vehicles.select("vehicle_id", "plate", "model", "color", "vehicle_type", "owner")


def normalize_records(requests: DataFrame, columns: list[str] = TEXT_FIELDS) -> DataFrame:
    """Upper-cases the typed text fields with full Unicode rules; no trimming; type untouched."""
    return requests.withColumns({c: upper_text(F.col(c)) for c in columns})


def missing_field(requests: DataFrame) -> Column:
    """A plate, model, colour or owner is NULL or empty (spaces count as filled)."""
    cond = F.lit(False)
    for c in TEXT_FIELDS:
        cond = cond | is_empty(F.col(c))
    return cond


def validate_registrations(requests: DataFrame) -> DataFrame:
    """``missing_field`` or ``valid`` per request; no plate format check."""
    return requests.select("seq", F.when(missing_field(requests), F.lit("missing_field")).otherwise(F.lit("valid")).alias("outcome"))


def high_water_mark(vehicles: DataFrame, stay_dump: DataFrame | None = None, stored: int | None = None) -> DataFrame:
    """One-row frame ``mark``: the largest vehicle id ever used.

    Takes the registry's ids, the vehicle ids in the stay history (stays of
    deleted vehicles keep theirs) and a stored mark from an earlier run, so a
    new vehicle never takes a deleted vehicle's id or inherits its stays.
    """
    ids = vehicles.select(F.col("vehicle_id").alias("_id"))
    if stay_dump is not None:
        ids = ids.unionByName(stay_dump.select(F.col("veiculo_id").alias("_id")))
    mark = F.coalesce(F.max("_id"), F.lit(0))
    if stored is not None:
        mark = F.greatest(mark, F.lit(stored))
    return ids.agg(mark.cast("long").alias("mark"))


def assign_vehicle_ids(accepted: DataFrame, mark: int) -> DataFrame:
    """New vehicle ids ``mark + 1, mark + 2, ...`` in ``seq`` order.

    Ids increase with ``seq`` and do not depend on partitioning; counting the
    earlier requests is spread over ``seq`` ranges instead of one task.
    """
    ranked = numbered(accepted.select("seq"), [F.col("seq")])
    return ranked.select("seq", (F.col("position") + F.lit(mark)).cast("long").alias("vehicle_id"))


#: Reserves ids for new vehicles: takes their number and the largest id known to be used, returns the id before the first.
Reserve = Callable[[int, int], int]


def _mark_value(mark: DataFrame | int) -> int:
    return mark if isinstance(mark, int) else int(mark.first()["mark"])


def register_vehicles(vehicles: DataFrame, requests: DataFrame, mark: DataFrame | int, reserve: Reserve | None = None) -> tuple[DataFrame, DataFrame]:
    """Inserts requested vehicles whose plates are new; returns ``(outcomes, registry)``.

    In ``seq`` order: ``missing_field``; ``duplicate_plate`` when the
    upper-cased plate is registered or an earlier request took it; else
    ``accepted`` with a new id above ``mark`` and type 'Carro' when none was chosen.
    Runs that share a registry pass ``reserve``, so that none takes another's ids.
    """
    reqs = normalize_records(requests).withColumn("_missing", missing_field(requests))
    valid = reqs.filter(~F.col("_missing"))
    firsts = valid.groupBy("plate").agg(F.min("seq").alias("_first"))
    known = vehicles.select("plate", F.lit(True).alias("_known"))
    winners = firsts.join(known, "plate", "left_anti").select(F.col("_first").alias("seq"))
    mark = _mark_value(mark)
    ids = assign_vehicle_ids(winners, reserve(winners.count(), mark) if reserve else mark)
    vtype = F.coalesce(F.col("vehicle_type"), F.lit(DEFAULT_VEHICLE_TYPE))
    out = reqs.join(ids, "seq", "left").select(
        "seq",
        "plate",
        F.when(F.col("_missing"), F.lit("missing_field"))
        .when(F.col("vehicle_id").isNotNull(), F.lit("accepted"))
        .otherwise(F.lit("duplicate_plate"))
        .alias("outcome"),
        "vehicle_id",
        F.when(F.col("vehicle_id").isNotNull(), vtype).alias("vehicle_type"),
        "model",
        "color",
        "owner",
    )
    added = out.filter(F.col("outcome") == F.lit("accepted")).select(*VEHICLE_COLUMNS)
    return out.select("seq", "plate", "outcome", "vehicle_id", "vehicle_type"), vehicles.select(*VEHICLE_COLUMNS).unionByName(added)


def update_vehicles(vehicles: DataFrame, edits: DataFrame) -> DataFrame:
    """Applies edits by exact plate: the last edit of a plate wins; unknown plates change nothing.

    Edits overwrite model, colour, owner and type with the values as given,
    NULL and empty included; id and plate never change.
    """
    fields = F.struct("model", "color", "owner", "vehicle_type")
    last = edits.filter(F.col("plate").isNotNull()).groupBy("plate").agg(F.max_by(fields, F.col("seq")).alias("_e"))
    joined = vehicles.join(last, "plate", "left")
    edited = F.col("_e").isNotNull()
    return joined.select(
        "vehicle_id",
        "plate",
        *[F.when(edited, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c) for c in ["model", "color", "owner", "vehicle_type"]],
    )


def _stay_counts(stay_dump: DataFrame) -> DataFrame:
    return stay_dump.groupBy(F.col("veiculo_id").alias("vehicle_id")).agg(F.lit(True).alias("_has_stays"))


def delete_vehicles(vehicles: DataFrame, deletions: DataFrame, stay_dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deletes requested vehicles that have no stay at all; returns ``(outcomes, registry)``.

    ``unknown_plate`` when no vehicle has the exact plate or an earlier request
    deleted it; ``has_stays`` when any stay row, readable or not, has its id;
    else ``accepted``.
    """
    reg = vehicles.select("plate", "vehicle_id").join(_stay_counts(stay_dump), "vehicle_id", "left")
    reqs = deletions.join(reg, "plate", "left")
    firsts = reqs.filter(F.col("vehicle_id").isNotNull()).groupBy("plate").agg(F.min("seq").alias("_first"))
    out = reqs.join(firsts, "plate", "left").select(
        "seq",
        "plate",
        "vehicle_id",
        F.when(F.col("vehicle_id").isNull(), F.lit("unknown_plate"))
        .when(F.col("_has_stays"), F.lit("has_stays"))
        .when(F.col("seq") == F.col("_first"), F.lit("accepted"))
        .otherwise(F.lit("unknown_plate"))
        .alias("outcome"),
    )
    gone = out.filter(F.col("outcome") == F.lit("accepted")).select("vehicle_id")
    return out, vehicles.join(gone, "vehicle_id", "left_anti").select(*VEHICLE_COLUMNS)


def force_delete_vehicles(vehicles: DataFrame, deletions: DataFrame) -> DataFrame:
    """The registry without every requested plate, stays or not; their stays become orphans."""
    plates = deletions.filter(F.col("plate").isNotNull()).select("plate")
    return vehicles.join(plates, "plate", "left_anti").select(*VEHICLE_COLUMNS)


@dataclass
class RegistryRun:
    """Outcome per request (``seq, action, outcome, vehicle_id``), the final registry and the new mark.

    ``accepted`` holds the accepted requests with the attributes they set.
    """

    outcomes: DataFrame
    vehicles: DataFrame
    mark: int
    accepted: DataFrame


def registry_after(vehicles: DataFrame, accepted: DataFrame, order: Column) -> DataFrame:
    """The registry after accepted requests: new vehicles, no deleted ones, and the last edit of each in ``order``.

    ``accepted`` has ``action``, the registry's columns, and whatever ``order`` reads.
    """
    action = F.col("action")
    created = accepted.filter(action == F.lit("register")).withColumn("vehicle_type", F.coalesce("vehicle_type", F.lit(DEFAULT_VEHICLE_TYPE)))
    deleted = accepted.filter(action == F.lit("delete")).select("vehicle_id")
    attributes = ["model", "color", "owner", "vehicle_type"]
    last_edit = accepted.filter(action == F.lit("edit")).groupBy("vehicle_id").agg(F.max_by(F.struct(*attributes), order).alias("_e"))
    reg = vehicles.select(*VEHICLE_COLUMNS).unionByName(created.select(*VEHICLE_COLUMNS)).join(deleted, "vehicle_id", "left_anti")
    edited = F.col("_e").isNotNull()
    return reg.join(last_edit, "vehicle_id", "left").select(
        "vehicle_id", "plate", *[F.when(edited, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c) for c in attributes]
    )


def apply_registry_requests(
    vehicles: DataFrame,
    registrations: DataFrame,
    edits: DataFrame,
    deletions: DataFrame,
    stay_dump: DataFrame,
    stored_mark: int | None = None,
    slice_rows: int = scan.DEFAULT_SLICE_ROWS,
    reserve: Reserve | None = None,
) -> RegistryRun:
    """Applies registrations, edits and deletions in one ``seq`` order from the current registry.

    Runs that share a registry pass ``reserve``, so that none takes another's ids.
    """
    mark = _mark_value(high_water_mark(vehicles, stay_dump, stored_mark))
    regs = normalize_records(registrations).select(
        "seq", F.lit("register").alias("action"), "plate", "model", "color", "owner", "vehicle_type",
        missing_field(registrations).alias("_missing"),
    )
    eds = edits.select("seq", F.lit("edit").alias("action"), "plate", "model", "color", "owner", "vehicle_type", F.lit(False).alias("_missing"))
    dels = deletions.select(
        "seq", F.lit("delete").alias("action"), "plate",
        *[F.lit(None).cast("string").alias(c) for c in ["model", "color", "owner", "vehicle_type"]],
        F.lit(False).alias("_missing"),
    )
    reqs = regs.unionByName(eds).unionByName(dels)

    start = vehicles.select("plate", F.col("vehicle_id").alias("_v0")).join(
        _stay_counts(stay_dump).withColumnRenamed("vehicle_id", "_v0"), "_v0", "left"
    )
    # Requests that take part in the plate's state: valid registrations and every edit or delete.
    active = reqs.filter(~F.col("_missing") & ~is_empty(F.col("plate")))
    sliced = scan.add_slices(active, ["plate"], "seq", slice_rows)
    is_delete = F.when(F.col("action") == F.lit("delete"), F.lit(1)).otherwise(F.lit(0))
    scanned = scan.running(sliced, ["plate"], ["seq"], [scan.Prior("segment", "sum", is_delete)], key_table=start)

    first_reg = scanned.filter(F.col("action") == F.lit("register")).groupBy("plate", "segment").agg(F.min("seq").alias("_first_reg"))
    fixed = F.col("_v0").isNotNull() & F.coalesce(F.col("_has_stays"), F.lit(False))
    initial = F.col("_v0").isNotNull() & (F.col("segment") == F.lit(0))
    by_reg = F.col("_first_reg").isNotNull() & (F.col("_first_reg") < F.col("seq"))
    joined = scanned.join(first_reg, ["plate", "segment"], "left")
    # The accepted registrations create the vehicles, numbered in seq order.
    creates = (F.col("action") == F.lit("register")) & ~fixed & ~initial & (F.col("seq") == F.col("_first_reg"))
    # Several outputs and the id numbering read this frame.
    joined = materialized(joined.withColumn("_creates", creates), "registry_requests")
    made = joined.filter(F.col("_creates")).select("seq")
    mark = reserve(made.count(), mark) if reserve else mark
    ids = assign_vehicle_ids(made, mark)
    seg_ids = (
        joined.filter(F.col("_creates"))
        .select("plate", "segment", "seq")
        .join(ids, "seq")
        .select("plate", "segment", F.col("vehicle_id").alias("_new_id"))
    )
    joined = joined.join(seg_ids, ["plate", "segment"], "left")

    registered = fixed | initial | by_reg
    current = F.when(fixed | initial, F.col("_v0")).otherwise(F.col("_new_id"))
    action = F.col("action")
    outcome = (
        F.when(action == F.lit("register"), F.when(F.col("_creates"), F.lit("accepted")).otherwise(F.lit("duplicate_plate")))
        .when(~registered, F.lit("unknown_plate"))
        .when(action == F.lit("edit"), F.lit("accepted"))
        .when(fixed, F.lit("has_stays"))
        .otherwise(F.lit("accepted"))
    )
    vid = F.when(action == F.lit("register"), F.when(F.col("_creates"), F.col("_new_id"))).when(registered, current)
    decided = joined.select("seq", "action", "plate", "model", "color", "owner", "vehicle_type", outcome.alias("outcome"), vid.alias("vehicle_id"))

    missing = reqs.filter(F.col("_missing") | is_empty(F.col("plate"))).select(
        "seq",
        "action",
        F.when(F.col("action") == F.lit("register"), F.lit("missing_field")).otherwise(F.lit("unknown_plate")).alias("outcome"),
        F.lit(None).cast("long").alias("vehicle_id"),
    )
    outcomes = decided.select("seq", "action", "outcome", "vehicle_id").unionByName(missing)

    acc = decided.filter(F.col("outcome") == F.lit("accepted"))
    reg = registry_after(vehicles, acc, F.col("seq"))
    top = ids.agg(F.max("vehicle_id").alias("m")).first()["m"]
    return RegistryRun(outcomes, reg, mark if top is None else int(top), acc)


def registry_history(
    vehicles: DataFrame, run: RegistryRun, request_times: DataFrame, slice_rows: int = scan.DEFAULT_SLICE_ROWS
) -> DataFrame:
    """Every version of each plate's attributes, with the requests that set and ended it and their times.

    The stored vehicles are first versions, and every accepted registration or
    edit sets another. The plate's next accepted request ends it. Versions are
    counted per exact plate, on through a deletion and a new registration.
    """
    made = F.when(F.col("action") == F.lit("register"), F.coalesce("vehicle_type", F.lit(DEFAULT_VEHICLE_TYPE))).otherwise(F.col("vehicle_type"))
    stored = vehicles.select(*VEHICLE_COLUMNS, F.lit(None).cast("long").alias("set_seq"), F.lit("stored").alias("action"))
    steps = stored.unionByName(run.accepted.withColumn("vehicle_type", made).select(*VEHICLE_COLUMNS, F.col("seq").alias("set_seq"), "action"))
    # Stored vehicles come before every request.
    steps = steps.withColumn("_first", F.col("set_seq").isNotNull()).withColumn("_pos", F.coalesce("set_seq", F.lit(0)))
    sets = F.when(F.col("action") != F.lit("delete"), F.lit(1)).otherwise(F.lit(0))
    counted = scan.running(
        materialized(scan.add_slices(steps, ["plate"], "_pos", slice_rows), "registry_steps"),
        ["plate"],
        ["_first", "_pos"],
        [scan.Prior("_step", "sum", F.lit(1)), scan.Prior("_versions", "sum", sets)],
    )
    ends = counted.select("plate", (F.col("_step") - F.lit(1)).alias("_step"), F.col("set_seq").alias("end_seq"))
    times = request_times.select("seq", "ts")
    versions = counted.filter(F.col("action") != F.lit("delete")).join(ends, ["plate", "_step"], "left")
    versions = versions.join(times.toDF("set_seq", "set_ts"), "set_seq", "left").join(times.toDF("end_seq", "end_ts"), "end_seq", "left")
    return versions.select(
        "plate", (F.col("_versions") + F.lit(1)).cast("long").alias("version"), *[c for c in VEHICLE_COLUMNS if c != "plate"],
        "set_seq", "set_ts", "end_seq", "end_ts",
    )
