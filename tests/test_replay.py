"""The whole lot log against a model that applies it row by row."""

import datetime as dt
import random

import pytest
from sequential_model import lot_log

from lotflow.operators import gate
from lotflow.operators.replay import replay_lot_log
from lotflow.plans import jobs
from lotflow.schemas import GATE_FEED, PLATE_REQUESTS, REQUEST_TIMES, STAY_DUMP, VEHICLE_REQUESTS, VEHICLES
from lotflow.sources import dumps


def compare(vehicles, stay_dump, registrations, edits, deletions, times, feed, slice_rows):
    stays = dumps.load_stay_history(stay_dump)
    run = replay_lot_log(vehicles, stay_dump, stays, registrations, edits, deletions, times, feed, slice_rows=slice_rows)
    at = {r["seq"]: r["ts"] for r in times.collect()}
    requests = [
        (at[r["seq"]], r["seq"], action, r.asDict())
        for action, table in (("register", registrations), ("edit", edits), ("delete", deletions)) for r in table.collect() if r["seq"] in at
    ]
    registry = vehicles.collect()
    used = {r["veiculo_id"] for r in stay_dump.collect()}
    opened = {r["stay_id"]: (r["vehicle_id"], r["entry_ts"]) for r in gate.open_part(stays).collect()}
    mark = max([r["vehicle_id"] for r in registry] + list(used), default=0)
    plates = {r["plate"]: (r["vehicle_id"], r["vehicle_type"]) for r in registry}
    rows, plates, changed = lot_log([r.asDict() for r in feed.collect()], requests, plates, used, opened, mark)
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, run.rows.collect()), key=key) == sorted(rows, key=key)
    assert {r["plate"]: [r["vehicle_id"], r["vehicle_type"]] for r in run.vehicles.collect()} == plates
    assert run.mark == mark + sum(r[0] == "register" and r[2] == "accepted" for r in rows)
    final = {r["stay_id"]: tuple(r)[1:] for r in stays.collect()} | changed
    assert {r["stay_id"]: tuple(r)[1:] for r in run.stays.collect()} == final
    return rows


@pytest.mark.parametrize("slice_rows", [1_000_000, 7])
def test_random_log_of_few_plates(spark, slice_rows):
    # A made-up log in which few plates are registered, edited, deleted and driven in and out again and again.
    pick, start = random.Random(11), dt.datetime(2025, 3, 1)
    plates = [f"AAA1A0{k}" for k in range(9)]
    text = lambda: pick.choice([*plates, *plates, "aaa1a01", "", None])
    when = lambda: start + dt.timedelta(minutes=pick.randint(0, 400))
    vehicles = spark.createDataFrame([(k + 1, p, "M", "C", "O", "Moto") for k, p in enumerate([*plates[:5], "aaa1a01"])], VEHICLES)
    dump = spark.createDataFrame(
        [(1000, 1, "2025-02-01 08:00:00", None, None), (1001, 1, "2025-02-02 08:00:00", None, None), (1002, 2, "None", None, None), (1003, 90, "2025-02-02 08:00:00", None, None)], STAY_DUMP
    )
    form = lambda seq: (seq, text(), "m", "c", pick.choice(["o", "o", "o", None]), pick.choice(["Carro", "Van", "", None]))
    registrations = spark.createDataFrame([form(k) for k in range(0, 240, 3)], VEHICLE_REQUESTS)
    edits = spark.createDataFrame([form(k) for k in range(1, 240, 3)], VEHICLE_REQUESTS)
    deletions = spark.createDataFrame([(k, text()) for k in range(2, 240, 3)], PLATE_REQUESTS)
    times = spark.createDataFrame([(k, when()) for k in range(240) if k % 17], REQUEST_TIMES)
    events = [(k, when(), text(), pick.choice(["ENTRY", "EXIT"]), pick.choice([None, None, "3", "x"])) for k in range(160)]
    rows = compare(vehicles, dump, registrations, edits, deletions, times, spark.createDataFrame(events + events[:9], GATE_FEED), slice_rows)
    assert {r[2] for r in rows} == {"accepted", "missing_field", "duplicate_plate", "unknown_plate", "has_stays", "missing_plate", "invalid_rate", "already_parked", "not_parked"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_log(spark, data_dir, folder):
    lot = jobs.Lot(spark, f"{data_dir}/{folder}")
    compare(lot.vehicles(), lot.stay_dump(), lot.registrations(), lot.edits(), lot.deletions(), lot.request_times(), lot.feed(), 1_000_000)


def test_fees_are_found_without_joining_the_whole_log(spark, data_dir, capsys):
    lot = jobs.Lot(spark, f"{data_dir}/sf0.001")
    run = replay_lot_log(
        lot.vehicles(), lot.stay_dump(), lot.stays(), lot.registrations(), lot.edits(), lot.deletions(), lot.request_times(), lot.feed()
    )
    capsys.readouterr()
    run.rows.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("ref_id" in line for line in joins)
