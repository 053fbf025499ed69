"""The lot's jobs, end to end: read the dumps in a folder, run an operator, return its result.

Each job takes ``(spark, root)`` plus its parameters, where ``root`` holds the
registry dump ``veiculos``, the stay dump ``movimentacoes``, the gate feed
``gate_events`` and the request forms ``registrations``, ``edits`` and
``deletions`` as Parquet. Jobs that keep state or export files write below a
fresh folder of :func:`lotflow.session.work_folder` unless given a path.
"""

from __future__ import annotations

import datetime as _dt
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.functions.money import DEFAULT_HOURLY_RATE, price
from lotflow.functions.times import as_date, billed_hours, month_bounds, report_hours
from lotflow.operators import gate, metrics, quality, registry, replay, reports, tickets
from lotflow.plans import exports
from lotflow.plans.incremental import run_gate_batches
from lotflow.schemas import GATE_READINGS, REQUEST_TIMES
from lotflow.session import fresh_folder
from lotflow.sources import dumps, tables, text_dumps
from lotflow.sources.releases import last_release, new_folder, publish, reserve_ids
from lotflow.sources.stay_table import StayTable, apply_changes, store_stays

DEFAULT_DAY = _dt.date(2025, 1, 15)
DEFAULT_MONTH = "2024-12"
DEFAULT_RANGE = (_dt.date(2025, 1, 23), _dt.date(2025, 1, 30))
DEFAULT_GATE_DAY = _dt.date(2025, 3, 1)
DEFAULT_GATE_DASHBOARD_DAY = _dt.date(2025, 4, 15)


class Lot:
    """The dumps and feeds of one lot, read with explicit schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def vehicle_dump(self) -> DataFrame:
        return dumps.read_vehicle_dump(self.spark, self.path("veiculos"))

    def vehicles(self) -> DataFrame:
        return dumps.load_vehicle_registry(self.vehicle_dump())

    def stay_dump(self) -> DataFrame:
        return dumps.read_stay_dump(self.spark, self.path("movimentacoes"))

    def stays(self, entered: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
        """Readable stays; ``entered`` limits them to an entry-date range at the scan."""
        dump = self.stay_dump()
        if entered is not None:
            dump = dumps.stay_dump_entering(dump, *entered)
        return dumps.load_stay_history(dump)

    def feed(self) -> DataFrame:
        return dumps.read_gate_feed(self.spark, self.path("gate_events"))

    def registrations(self) -> DataFrame:
        return dumps.read_vehicle_requests(self.spark, self.path("registrations"))

    def edits(self) -> DataFrame:
        return dumps.read_vehicle_requests(self.spark, self.path("edits"))

    def deletions(self) -> DataFrame:
        return dumps.read_plate_requests(self.spark, self.path("deletions"))

    def request_times(self) -> DataFrame:
        return self.spark.read.schema(REQUEST_TIMES).parquet(self.path("request_times"))

    def gate_readings(self) -> DataFrame:
        return self.spark.read.schema(GATE_READINGS).parquet(self.path("gate_readings"))


def _range(start, end) -> tuple[_dt.date, _dt.date]:
    return as_date(start), as_date(end)


def _report_period(end, start) -> tuple[_dt.date, _dt.date]:
    last = as_date(end)
    return (as_date(start) if start is not None else last - _dt.timedelta(days=7)), last


# ---------------------------------------------------------------- loading


def load_vehicle_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads the registry dump into the vehicles table (type added when missing) and writes it.

    Loading again into the same ``out`` publishes a new copy of the table.
    """
    out = out or fresh_folder(spark, "vehicles")
    folder = new_folder(out)
    tables.write_table(Lot(spark, root).vehicles(), folder)
    publish(spark, out, {"vehicles": folder})
    return spark.read.parquet(folder)


def load_stay_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads the stay dump: readable stays partitioned by entry date, the rest to a quarantine.

    Both are published together, so a load can be stopped or run again.
    """
    lot = Lot(spark, root)
    out = out or fresh_folder(spark, "stays")
    folder = new_folder(out)
    table = store_stays(spark, lot.stays(), folder)
    tables.write_table(dumps.quarantine_stay_dump(lot.stay_dump()), f"{folder}/quarantine")
    publish(spark, out, {"stays": table.content(), "quarantine": f"{folder}/quarantine"})
    return table.read(spark)


def import_text_dumps(spark: SparkSession, vehicles: str, stays: str, out: str | None = None) -> DataFrame:
    """Loads text exports of the registry and the stay history; returns the records set aside.

    Both tables and the quarantine are published together. A record set aside keeps
    its exact text, so it can be mended and loaded again.
    """
    out = out or fresh_folder(spark, "import")
    folder = new_folder(out)
    vehicle_records = text_dumps.read_vehicle_export(spark, vehicles)
    stay_records = text_dumps.read_stay_export(spark, stays)
    tables.write_table(dumps.load_vehicle_registry(text_dumps.whole_rows(vehicle_records)), f"{folder}/vehicles")
    table = store_stays(spark, dumps.load_stay_history(text_dumps.whole_rows(stay_records)), folder)
    tables.write_table(text_dumps.set_aside(vehicle_records, stay_records), f"{folder}/quarantine")
    publish(spark, out, {"stays": table.content(), "vehicles": f"{folder}/vehicles", "quarantine": f"{folder}/quarantine"})
    return spark.read.parquet(f"{folder}/quarantine")


def quarantine_stay_dump(spark: SparkSession, root: str) -> DataFrame:
    """Stay dump rows whose times cannot be read, with the reason."""
    return dumps.quarantine_stay_dump(Lot(spark, root).stay_dump())


def startup_dashboard(
    spark: SparkSession, root: str, day=DEFAULT_DAY, location: str | None = None, names: tuple[str, str] | None = None
) -> DataFrame:
    """Start-up: ensure both tables exist, migrate the registry, then the day's dashboard.

    Tables are created in the original layout when absent and the registry gets
    its type column when missing. Vehicles and stays of the dumps that the tables
    lack are added, so a newer dump is taken up and a second run changes nothing.
    """
    location = location or fresh_folder(spark, "tables")
    mark = zlib.crc32(location.encode())
    vehicles_table, stays_table = names or (f"lot_vehicles_{mark:08x}", f"lot_stays_{mark:08x}")
    tables.create_tables(spark, location, vehicles_table, stays_table)
    tables.add_vehicle_type_column(spark, vehicles_table)
    lot = Lot(spark, root)
    stored = spark.table(vehicles_table)
    vehicles = lot.vehicles().join(stored.select("vehicle_id"), "vehicle_id", "left_anti").select(*stored.columns)
    stays = lot.stays().join(spark.table(stays_table).select("stay_id"), "stay_id", "left_anti")
    if not vehicles.isEmpty():
        vehicles.write.insertInto(vehicles_table)
    if not stays.isEmpty():
        tables.insert_stays(stays, stays_table)
    stays = spark.table(stays_table).select("stay_id", "vehicle_id", "entry_ts", "exit_ts", "fee")
    return metrics.dashboard(stays, day)


# ---------------------------------------------------------------- gate


def validate_gate_events(spark: SparkSession, root: str) -> DataFrame:
    return gate.validate_gate_events(Lot(spark, root).feed())


def resolve_plates(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return gate.resolve_plates(lot.feed(), lot.vehicles())


def dedupe_gate_events(spark: SparkSession, root: str) -> DataFrame:
    return gate.dedupe_gate_events(Lot(spark, root).feed())


def classify_gate_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event's outcome, continuing from the stays open in the history."""
    lot = Lot(spark, root)
    return gate.classify_gate_events(lot.feed(), lot.vehicles(), gate.open_part(lot.stays()))


def build_stays(spark: SparkSession, root: str) -> DataFrame:
    """Priced stays from the gate log alone."""
    lot = Lot(spark, root)
    return gate.build_stays(lot.feed(), lot.vehicles())


def gate_run(lot: Lot) -> tuple[gate.GateRun, DataFrame]:
    """The gate log applied to the history: the run and the merged stays table."""
    history = lot.stays()
    run = gate.apply_gate_log(lot.feed(), lot.vehicles(), gate.open_part(history))
    return run, gate.merge_gate_run(history, run)


def process_gate_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole gate job: writes every event's outcome, the merged stays table and the unreadable history rows.

    The stays lie in folders by entry date and are read back from where they were
    written; the input is never overwritten. The three tables go to a new
    folder below ``out`` and are published when all are complete. A rerun, also
    after a stop, gives the same table again, since every stay id comes from its
    own input row.
    """
    out = out or fresh_folder(spark, "gate")
    folder, lot = new_folder(out), Lot(spark, root)
    run, merged = gate_run(lot)
    run.persist()
    tables.write_table(run.events.select("event_id", "plate", "kind", "vehicle_id", "outcome"), f"{folder}/outcomes")
    table = store_stays(spark, merged, folder)
    run.unpersist()
    tables.write_table(dumps.quarantine_stay_dump(lot.stay_dump()), f"{folder}/quarantine")
    publish(spark, out, {"stays": table.content(), "outcomes": f"{folder}/outcomes", "quarantine": f"{folder}/quarantine"})
    return table.read(spark)


def replay_lot_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Registry requests and gate events in one time order: what became of each, with the final registry and stays stored.

    A rerun gives the same tables. The largest vehicle id ever used is published with
    them for later runs.
    """
    out = out or fresh_folder(spark, "lot_log")
    folder, lot = new_folder(out), Lot(spark, root)
    run = replay.replay_lot_log(
        lot.vehicles(), lot.stay_dump(), lot.stays(), lot.registrations(), lot.edits(), lot.deletions(), lot.request_times(), lot.feed()
    )
    tables.write_table(run.rows, f"{folder}/outcomes")
    tables.write_table(run.vehicles, f"{folder}/vehicles")
    table = store_stays(spark, run.stays, folder)
    tables.write_table(dumps.quarantine_stay_dump(lot.stay_dump()), f"{folder}/quarantine")
    names = {name: f"{folder}/{name}" for name in ("outcomes", "vehicles", "quarantine")}
    publish(spark, out, {"stays": table.content(), "mark": run.mark, **names})
    return spark.read.parquet(f"{folder}/outcomes")


def gate_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    run = gate.apply_gate_log(lot.feed(), lot.vehicles(), gate.open_part(lot.stays()))
    return gate.gate_outcome_counts(run.events)


def gate_tickets(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    run, _ = gate_run(lot)
    return tickets.gate_tickets(run.events, run.exit_links, lot.vehicles())


def gate_log_dashboard(spark: SparkSession, root: str, day=DEFAULT_GATE_DASHBOARD_DAY) -> DataFrame:
    _, merged = gate_run(Lot(spark, root))
    return metrics.dashboard(merged, day)


def parked_after_gate_log(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    _, merged = gate_run(lot)
    return reports.parked_vehicles(merged, lot.vehicles())


def _day_batch(spark: SparkSession, root: str, out: str, name: str, apply: Callable[[DataFrame, DataFrame, DataFrame], gate.DayBatch]) -> DataFrame:
    """Applies a batch to the stays table below ``out``, which starts as the stay history, and returns the batch's outcomes.

    A batch that the table already has is not applied again: its outcomes are read back.
    """
    lot = Lot(spark, root)
    number, release = last_release(spark, out)
    if not number:
        load_stay_history(spark, root, out)
        number, release = last_release(spark, out)
    batches, table = release.get("batches", {}), StayTable(**release["stays"])
    if name not in batches:
        folder = new_folder(out)
        batch = apply(lot.feed(), lot.vehicles(), table.read_open(spark))
        tables.write_table(batch.outcomes, f"{folder}/outcomes")
        if table.totals:
            table = apply_changes(spark, table, batch.new_stays, batch.closed, folder, lot.vehicles())
        else:
            table = apply_changes(spark, table, batch.new_stays, batch.closed, folder)
        batches = batches | {name: f"{folder}/outcomes"}
        publish(spark, out, release | {"stays": table.content(), "batches": batches}, after=number)
    return spark.read.parquet(batches[name])


def check_in(spark: SparkSession, root: str, day=DEFAULT_GATE_DAY, out: str | None = None) -> DataFrame:
    """One day's entries as a batch: only the new open stays are written, beside the stays table that ``out`` holds."""
    day = as_date(day)
    return _day_batch(spark, root, out or fresh_folder(spark, "check_in"), f"entries {day}", lambda *tables: gate.check_in(*tables, day))


def check_out(spark: SparkSession, root: str, day=DEFAULT_GATE_DAY, out: str | None = None) -> DataFrame:
    """One day's exits as a batch: only the entry dates of closed stays are written anew in the stays table that ``out`` holds."""
    day = as_date(day)
    return _day_batch(spark, root, out or fresh_folder(spark, "check_out"), f"exits {day}", lambda *tables: gate.check_out(*tables, day))


def gate_traffic_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Throughput and vehicles inside per gate and hour of the gate log, continuing from the history."""
    lot = Lot(spark, root)
    run, _ = gate_run(lot)
    return gate.gate_traffic_by_hour(run, lot.gate_readings())


def match_misread_plates(spark: SparkSession, root: str) -> DataFrame:
    """Registered vehicles that the unknown plates of the gate log may be misreadings of."""
    lot = Lot(spark, root)
    return gate.match_misread_plates(lot.feed(), lot.vehicles())


def unknown_plate_report(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return gate.unknown_plate_report(lot.feed(), lot.vehicles())


# ---------------------------------------------------------------- stays and reports


def stay_details(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return reports.stay_details(lot.stays(), lot.vehicles())


def stay_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours of every readable stay, NULL while open; no vehicle join."""
    s = Lot(spark, root).stays()
    return s.select("stay_id", "entry_ts", "exit_ts", report_hours(F.col("entry_ts"), F.col("exit_ts")).alias("hours"))


def price_stays(spark: SparkSession, root: str, rate: float = DEFAULT_HOURLY_RATE) -> DataFrame:
    """Every closed stay repriced at ``rate``, strictly pro rata."""
    s = Lot(spark, root).stays().filter(F.col("exit_ts").isNotNull())
    return s.select(
        "stay_id",
        billed_hours(F.col("entry_ts"), F.col("exit_ts")).alias("hours"),
        price(F.col("entry_ts"), F.col("exit_ts"), F.lit(float(rate))).alias("fee"),
    )


def format_report(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return reports.format_report(reports.stay_details(lot.stays(), lot.vehicles()))


def daily_report(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    d = as_date(day)
    lot = Lot(spark, root)
    return reports.daily_report(lot.stays((d, d)), lot.vehicles(), d)


def monthly_report(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    lot = Lot(spark, root)
    return reports.monthly_report(lot.stays(month_bounds(month)), lot.vehicles(), month)


def range_report(spark: SparkSession, root: str, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    first, last = _range(start, end)
    lot = Lot(spark, root)
    return reports.range_report(lot.stays((first, last)), lot.vehicles(), first, last)


def range_report_compact(spark: SparkSession, root: str, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    first, last = _range(start, end)
    lot = Lot(spark, root)
    return reports.range_report(lot.stays((first, last)), lot.vehicles(), first, last, layout="compact")


def stay_history(spark: SparkSession, root: str, day=None) -> DataFrame:
    lot = Lot(spark, root)
    stays = lot.stays((as_date(day), as_date(day))) if day is not None else lot.stays()
    return reports.stay_history(stays, lot.vehicles(), day)


def filtered_report(
    spark: SparkSession, root: str, end=DEFAULT_RANGE[1], start=None, vehicle_type: str = reports.ALL_TYPES
) -> DataFrame:
    first, last = _report_period(end, start)
    lot = Lot(spark, root)
    return reports.filtered_report(lot.stays((first, last)), lot.vehicles(), last, first, vehicle_type)


def open_stays(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_stays(Lot(spark, root).stays())


def parked_vehicles(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return reports.parked_vehicles(lot.stays(), lot.vehicles())


def orphan_stays(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return quality.orphan_stays(lot.stay_dump(), lot.vehicles())


def stay_invariant_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.stay_invariant_check(Lot(spark, root).stays())


# ---------------------------------------------------------------- dashboard and series


def entries_on_day(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return metrics.entries_on_day(Lot(spark, root).stays(), day)


def exits_on_day(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return metrics.exits_on_day(Lot(spark, root).stays(), day)


def revenue_on_day(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return metrics.revenue_on_day(Lot(spark, root).stays(), day)


def occupancy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.occupancy(Lot(spark, root).stays())


def dashboard(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return metrics.dashboard(Lot(spark, root).stays(), day)


def day_movement(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return metrics.day_movement(Lot(spark, root).stays(), day)


def revenue_goal(spark: SparkSession, root: str, day=DEFAULT_DAY, goal: float = 100.0) -> DataFrame:
    return metrics.revenue_goal(Lot(spark, root).stays(), day, goal)


def _default_report(spark: SparkSession, root: str) -> DataFrame:
    first, last = DEFAULT_RANGE
    lot = Lot(spark, root)
    return reports.range_report(lot.stays((first, last)), lot.vehicles(), first, last)


def revenue_by_entry_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_by_entry_day(_default_report(spark, root))


def type_distribution(spark: SparkSession, root: str) -> DataFrame:
    return metrics.type_distribution(_default_report(spark, root))


def avg_hours_by_entry_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.avg_hours_by_entry_day(_default_report(spark, root))


def report_totals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.report_totals(_default_report(spark, root))


def dashboard_by_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.dashboard_by_day(Lot(spark, root).stays())


def revenue_by_exit_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_by_exit_day(Lot(spark, root).stays())


def peak_occupancy_by_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.peak_occupancy_by_day(Lot(spark, root).stays())


def occupancy_at_day_end(spark: SparkSession, root: str) -> DataFrame:
    return metrics.occupancy_at_day_end(Lot(spark, root).stays())


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return metrics.monthly_summary(reports.stay_details(lot.stays(), lot.vehicles()))


def revenue_by_entry_day_and_type(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return metrics.revenue_by_entry_day_and_type(reports.stay_details(lot.stays(), lot.vehicles()))


def vehicle_stay_summary(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return metrics.vehicle_stay_summary(lot.stays(), lot.vehicles())


def approx_distinct_vehicles_by_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_distinct_vehicles_by_day(Lot(spark, root).stays())


def stay_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return metrics.stay_hours_quantiles(Lot(spark, root).stays())


def stay_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stays per plate requested for deletion."""
    lot = Lot(spark, root)
    return metrics.stay_counts(lot.deletions(), lot.vehicles(), lot.stay_dump())


# ---------------------------------------------------------------- registry


def list_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return registry.list_vehicles(Lot(spark, root).vehicles())


def normalize_records(spark: SparkSession, root: str) -> DataFrame:
    return registry.normalize_records(Lot(spark, root).registrations())


def validate_registrations(spark: SparkSession, root: str) -> DataFrame:
    return registry.validate_registrations(Lot(spark, root).registrations())


def _reserving(spark: SparkSession, ids: str | None) -> registry.Reserve | None:
    return (lambda count, above: reserve_ids(spark, ids, count, above)) if ids else None


def register_vehicles(spark: SparkSession, root: str, out: str | None = None, ids: str | None = None) -> DataFrame:
    """Registers new plates; writes the registry with the new vehicles appended.

    ``ids`` names the folder where runs that share a registry reserve vehicle ids.
    """
    lot = Lot(spark, root)
    vehicles = lot.vehicles()
    mark = registry.high_water_mark(vehicles, lot.stay_dump())
    outcomes, reg = registry.register_vehicles(vehicles, lot.registrations(), mark, _reserving(spark, ids))
    out = out or fresh_folder(spark, "register")
    folder = new_folder(out)
    tables.write_table(outcomes, f"{folder}/outcomes")
    tables.write_table(reg, f"{folder}/vehicles")
    publish(spark, out, {"outcomes": f"{folder}/outcomes", "vehicles": f"{folder}/vehicles"})
    return spark.read.parquet(f"{folder}/outcomes")


def assign_vehicle_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for the accepted registrations, above the registry's largest id."""
    lot = Lot(spark, root)
    vehicles = lot.vehicles()
    mark = registry.high_water_mark(vehicles)
    outcomes, _ = registry.register_vehicles(vehicles, lot.registrations(), mark)
    return outcomes.filter(F.col("outcome") == F.lit("accepted")).select("seq", "vehicle_id")


def update_vehicles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    lot = Lot(spark, root)
    out = out or fresh_folder(spark, "update")
    tables.write_table(registry.update_vehicles(lot.vehicles(), lot.edits()), out)
    return spark.read.parquet(out)


def delete_vehicles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    lot = Lot(spark, root)
    outcomes, reg = registry.delete_vehicles(lot.vehicles(), lot.deletions(), lot.stay_dump())
    out = out or fresh_folder(spark, "delete")
    tables.write_table(outcomes, f"{out}/outcomes")
    tables.write_table(reg, f"{out}/vehicles")
    return spark.read.parquet(f"{out}/outcomes")


def force_delete_vehicles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    lot = Lot(spark, root)
    out = out or fresh_folder(spark, "force_delete")
    tables.write_table(registry.force_delete_vehicles(lot.vehicles(), lot.deletions()), out)
    return spark.read.parquet(out)


def plate_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.plate_case_conflicts(Lot(spark, root).vehicles())


def apply_registry_requests(
    spark: SparkSession, root: str, out: str | None = None, stored_mark: int | None = None, ids: str | None = None
) -> DataFrame:
    """The whole registry job; publishes the final registry and the largest vehicle id ever used.

    A later run into the same ``out`` numbers its vehicles above that id. ``ids``
    names the folder where runs that share a registry reserve vehicle ids.
    """
    lot = Lot(spark, root)
    out = out or fresh_folder(spark, "registry")
    if stored_mark is None:
        stored_mark = last_release(spark, out)[1].get("mark")
    run = registry.apply_registry_requests(
        lot.vehicles(), lot.registrations(), lot.edits(), lot.deletions(), lot.stay_dump(), stored_mark, reserve=_reserving(spark, ids)
    )
    folder = new_folder(out)
    tables.write_table(run.outcomes, f"{folder}/outcomes")
    tables.write_table(run.vehicles, f"{folder}/vehicles")
    publish(spark, out, {"outcomes": f"{folder}/outcomes", "vehicles": f"{folder}/vehicles", "mark": run.mark})
    return spark.read.parquet(f"{folder}/outcomes")


def registry_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of each vehicle's attributes over the registry requests, written as a table."""
    lot = Lot(spark, root)
    run = registry.apply_registry_requests(lot.vehicles(), lot.registrations(), lot.edits(), lot.deletions(), lot.stay_dump())
    out = out or fresh_folder(spark, "registry_history")
    tables.write_table(registry.registry_history(lot.vehicles(), run, lot.request_times()), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- tickets and exports


def entry_tickets(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return tickets.entry_tickets(lot.stays(), lot.vehicles())


def exit_tickets(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return tickets.exit_tickets(lot.stays(), lot.vehicles())


def framed_entry_tickets(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return tickets.entry_tickets(lot.stays(), lot.vehicles(), framed=True)


def framed_exit_tickets(spark: SparkSession, root: str) -> DataFrame:
    lot = Lot(spark, root)
    return tickets.exit_tickets(lot.stays(), lot.vehicles(), framed=True)


def _filtered(spark: SparkSession, root: str, end, start, vehicle_type: str) -> tuple[DataFrame, _dt.date, _dt.date]:
    first, last = _report_period(end, start)
    lot = Lot(spark, root)
    rep = reports.filtered_report(lot.stays((first, last)), lot.vehicles(), last, first, vehicle_type)
    return rep, first, last


def export_summary(
    spark: SparkSession, root: str, end=DEFAULT_RANGE[1], start=None, vehicle_type: str = reports.ALL_TYPES, out: str | None = None
) -> DataFrame:
    """The filtered report's summary sheet, written beside its detail export."""
    rep, first, last = _filtered(spark, root, end, start, vehicle_type)
    out = out or fresh_folder(spark, "export")
    name = exports.export_name(first, last, vehicle_type)
    exports.export_detail(rep, f"{out}/{name}/detail")
    return exports.export_summary(rep, f"{out}/{name}/summary", exports.period_label(first, last), vehicle_type)


# Opening words of the printed filtered report's title.
LISTING_OPENING = "Relatório de Estacionamento - "


def export_listing(
    spark: SparkSession,
    root: str,
    end=DEFAULT_RANGE[1],
    start=None,
    vehicle_type: str = reports.ALL_TYPES,
    opening: str = LISTING_OPENING,
    out: str | None = None,
) -> DataFrame:
    """The printable filtered report, written as one text file; returns its lines.

    The file's title begins with ``opening``; the returned one is the part that depends on the report.
    """
    rep, first, last = _filtered(spark, root, end, start, vehicle_type)
    title = exports.period_label(first, last)
    if vehicle_type != reports.ALL_TYPES:
        title += f" - Tipo: {vehicle_type}"
    out = out or fresh_folder(spark, "listing")
    return exports.export_listing(rep, f"{out}/{exports.export_name(first, last, vehicle_type)}", title, opening)


def export_reports_by_type(spark: SparkSession, root: str, end=DEFAULT_RANGE[1], start=None, out: str | None = None) -> DataFrame:
    """The period's report exported for every vehicle type at once, and for all types together."""
    rep, first, last = _filtered(spark, root, end, start, reports.ALL_TYPES)
    out = out or fresh_folder(spark, "exports_by_type")
    return exports.export_reports_by_type(rep, first, last, LISTING_OPENING, out)


def period_report_export(
    spark: SparkSession, root: str, end=DEFAULT_RANGE[1], start=None, vehicle_type: str = reports.ALL_TYPES, out: str | None = None
) -> DataFrame:
    """The report screen end to end: the report in display form, its chart series and exports.

    The report is computed once and kept for the charts and the three exports.
    An empty report writes nothing.
    """
    rep, first, last = _filtered(spark, root, end, start, vehicle_type)
    rep = rep.persist()
    out = out or fresh_folder(spark, "period_export")
    if rep.limit(1).count() > 0:
        folder = f"{out}/{exports.export_name(first, last, vehicle_type)}"
        metrics.revenue_by_entry_day(rep).write.parquet(f"{folder}/chart_revenue_by_day")
        metrics.type_distribution(rep).write.parquet(f"{folder}/chart_types")
        metrics.avg_hours_by_entry_day(rep).write.parquet(f"{folder}/chart_mean_hours")
        exports.export_detail(rep, f"{folder}/detail")
        exports.export_summary(rep, f"{folder}/summary", exports.period_label(first, last), vehicle_type)
        title = exports.period_label(first, last)
        if vehicle_type != reports.ALL_TYPES:
            title += f" - Tipo: {vehicle_type}"
        exports.export_listing(rep, f"{folder}/listing", title, LISTING_OPENING)
    return rep.select("position", "stay_id", *reports.display_columns())


def stored_stays_report(
    spark: SparkSession, root: str, end=_dt.date(2025, 3, 4), start=None, vehicle_type: str = reports.ALL_TYPES, out: str | None = None
) -> DataFrame:
    """The report screen over the stored stays table, so gate movements stand beside the older history.

    ``out`` names where any gate or load job keeps a stays table; without it
    the gate log is processed first. Only the period's entry dates are read. The
    three chart series and the end date's dashboard are written beside the report.
    """
    if out is None:
        out = fresh_folder(spark, "gate")
        process_gate_log(spark, root, out)
    stored = StayTable(**last_release(spark, out)[1]["stays"])
    first, last = _report_period(end, start)
    rep = reports.filtered_report(stored.read(spark, (first, last)), Lot(spark, root).vehicles(), last, first, vehicle_type)
    folder = fresh_folder(spark, "stored_report")
    tables.write_table(rep, f"{folder}/report")
    rep = spark.read.parquet(f"{folder}/report")
    tables.write_table(metrics.revenue_by_entry_day(rep), f"{folder}/chart_revenue_by_day")
    tables.write_table(metrics.type_distribution(rep), f"{folder}/chart_types")
    tables.write_table(metrics.avg_hours_by_entry_day(rep), f"{folder}/chart_mean_hours")
    tables.write_table(metrics.dashboard(stored.read(spark), last), f"{folder}/dashboard")
    return rep.select("position", "stay_id", "plate", "vehicle_type", "entry_ts", "exit_ts", "hours", "fee").orderBy("position")


def menu_report_export(spark: SparkSession, root: str, month: str = DEFAULT_MONTH, out: str | None = None) -> DataFrame:
    """A monthly menu report: titled rows, detail export, three-line summary and text listing.

    Exports are named from the full month, and an empty month is still
    exported with zero totals.
    """
    first, last = month_bounds(month)
    lot = Lot(spark, root)
    rep = reports.monthly_report(lot.stays((first, last)), lot.vehicles(), month)
    label = f"{first.month:02d}/{first.year}"
    title = f"Relatório Mensal - {label}"
    out = out or fresh_folder(spark, "menu_export")
    folder = f"{out}/relatorio_mensal_{first.strftime('%Y%m')}"
    exports.export_detail(rep, f"{folder}/detail")
    exports.export_summary(rep, f"{folder}/summary", label)
    numbered = reports.numbered(rep, [F.col("stay_id")])
    exports.export_listing(numbered, f"{folder}/listing", title)
    return rep.select(F.lit(title).alias("title"), *reports.FULL)


def _gate_batches(spark: SparkSession, root: str, run_dir: str) -> StayTable:
    lot = Lot(spark, root)
    return run_gate_batches(spark, lot.feed(), lot.vehicles(), lot.stays(), run_dir)


def incremental_gate_batches(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """The gate log applied one day at a time; rerunning with the same ``run_dir`` resumes."""
    return _gate_batches(spark, root, run_dir or fresh_folder(spark, "gate_batches")).read(spark)


def refresh_day_figures(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Dashboard and chart figures of every day, kept current as the gate log is applied one day at a time.

    Each batch adds its own changes to the stored totals, and the figures are read
    from these alone. ``run_dir`` may be that of :func:`incremental_gate_batches`.
    """
    table = _gate_batches(spark, root, run_dir or fresh_folder(spark, "day_figures"))
    return metrics.day_figures(spark.read.parquet(table.totals))
