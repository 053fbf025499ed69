import datetime as dt
import random
from decimal import Decimal

import pytest

from lotflow.operators import gate, metrics
from lotflow.plans import jobs
from lotflow.plans.incremental import run_gate_batches
from lotflow.schemas import GATE_FEED, STAYS, VEHICLES
from lotflow.session import fresh_folder
from lotflow.sources.releases import last_release, read_release
from lotflow.sources.stay_table import StayTable


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_day_batches_equal_whole_log_and_resume(spark):
    # Made-up registry, history and three days of gate events.
    vehicles = spark.createDataFrame(
        [(1, "AAA1A11", "HATCH", "PRETO", "ANA", "Carro"), (2, "BBB2B22", "SCOOTER", "AZUL", "BRUNO", "Moto")], VEHICLES
    )
    history = spark.createDataFrame(
        [
            (500, 1, ts("2024-01-30 08:00:00"), None, None),
            (501, 2, ts("2024-01-29 08:00:00"), ts("2024-01-29 09:00:00"), Decimal("5.00")),
        ],
        STAYS,
    )
    feed = spark.createDataFrame(
        [
            (1, ts("2024-02-01 08:00:00"), "AAA1A11", "EXIT", None),
            (2, ts("2024-02-01 23:00:00"), "BBB2B22", "ENTRY", None),
            (3, ts("2024-02-02 01:00:00"), "BBB2B22", "EXIT", "3"),
            (4, ts("2024-02-02 09:00:00"), "AAA1A11", "ENTRY", None),
            (5, ts("2024-02-03 09:30:00"), "AAA1A11", "EXIT", None),
            (6, ts("2024-02-03 10:00:00"), "BBB2B22", "ENTRY", None),
        ],
        GATE_FEED,
    )
    whole, _ = gate.process_gate_log(feed, vehicles, history)
    expected = sorted(tuple(r) for r in whole.collect())
    run_dir = fresh_folder(spark, "batches-test")
    first = sorted(tuple(r) for r in run_gate_batches(spark, feed, vehicles, history, run_dir).read(spark).collect())
    done = last_release(spark, run_dir)
    again = sorted(tuple(r) for r in run_gate_batches(spark, feed, vehicles, history, run_dir).read(spark).collect())
    assert first == expected == again and last_release(spark, run_dir) == done
    assert {r[0] for r in expected} == {500, 501, 2, 4, 6}

    # Two events that arrive after their day was done: the run goes back to that day.
    late = feed.union(
        spark.createDataFrame(
            [(7, ts("2024-02-01 23:30:00"), "BBB2B22", "EXIT", None), (8, ts("2024-02-01 07:00:00"), "AAA1A11", "EXIT", "2")], GATE_FEED
        )
    )
    expected = sorted(tuple(r) for r in gate.process_gate_log(late, vehicles, history)[0].collect())
    resumed = run_gate_batches(spark, late, vehicles, history, run_dir)
    assert sorted(tuple(r) for r in resumed.read(spark).collect()) == expected != first
    # The first day's exits changed, so its batch and the two after it were applied again.
    assert last_release(spark, run_dir)[0] == done[0] + 3
    figures = {r["day"]: tuple(r)[1:] for r in metrics.day_figures(spark.read.parquet(resumed.totals)).collect()}
    assert figures == plain_figures(resumed.read(spark), vehicles)


def test_day_batches_rewrite_no_stored_date(spark):
    # A made-up history with several stays open per vehicle, and four days of random gate events.
    pick, day = random.Random(3), dt.datetime(2024, 2, 1)
    vehicles = spark.createDataFrame([(1, "AAA1A11", "HATCH", "PRETO", "ANA", "Carro"), (2, "BBB2B22", "SCOOTER", "AZUL", "BRUNO", "Moto")], VEHICLES)
    history = spark.createDataFrame([(900 + k, 1 + k % 3, day - dt.timedelta(days=9 - k), None, None) for k in range(9)], STAYS)
    feed = spark.createDataFrame(
        [(k, day + dt.timedelta(hours=k), pick.choice(["aaa1a11", "BBB2B22", "X"]), pick.choice(["ENTRY", "EXIT"]), pick.choice([None, "7", "x"])) for k in range(96)],
        GATE_FEED,
    )
    run_dir = fresh_folder(spark, "kept-dates")
    after = run_gate_batches(spark, feed, vehicles, history, run_dir)
    whole = gate.process_gate_log(feed, vehicles, history)[0]
    assert sorted(map(tuple, after.read(spark).collect())) == sorted(map(tuple, whole.collect()))
    # Stays of these dates were closed, and lie beside what was stored.
    first = StayTable(**read_release(spark, run_dir, 1)["stays"])
    assert all(after.days[date][: len(folders)] == folders for date, folders in first.days.items())
    assert sum(after.days[date] != folders for date, folders in first.days.items()) == 6
    # Events of a vehicle that are cut into slices say the same of each day.
    turns = [sorted(map(str, gate.day_turns(feed, vehicles, slice_rows=n).collect())) for n in (5, 1000)]
    assert turns[0] == turns[1]


def plain_figures(stays, vehicles):
    """Every calendar day's figures worked out from all stays."""
    rows, known = stays.collect(), {r["vehicle_id"] for r in vehicles.collect()}
    days = [t.date() for r in rows for t in (r["entry_ts"], r["exit_ts"]) if t]
    found, parked = {}, 0
    for day in (min(days) + dt.timedelta(n) for n in range((max(days) - min(days)).days + 1)):
        entries = [r for r in rows if r["entry_ts"].date() == day]
        exits = [r for r in rows if r["exit_ts"] and r["exit_ts"].date() == day]
        own = [r for r in entries if r["vehicle_id"] in known]
        hours = [(r["exit_ts"] - r["entry_ts"]) / dt.timedelta(hours=1) for r in own if r["exit_ts"]]
        parked += len(entries) - len(exits)
        found[day] = (
            len(entries), len(exits), sum((r["fee"] or 0 for r in exits), Decimal("0.00")), parked,
            sum((r["fee"] or 0 for r in own), Decimal("0.00")), pytest.approx(sum(hours) / len(hours)) if hours else None,
        )
    return found


def test_writing_jobs_can_run_again(spark, data_dir):
    out = fresh_folder(spark, "again")
    first = jobs.process_gate_log(spark, f"{data_dir}/sf0.001", out)
    again = jobs.process_gate_log(spark, f"{data_dir}/sf0.001", out)
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    quarantine = spark.read.parquet(last_release(spark, out)[1]["quarantine"]).count()
    dump = spark.read.parquet(f"{data_dir}/sf0.001/movimentacoes.parquet").count()
    assert quarantine == dump - jobs.Lot(spark, f"{data_dir}/sf0.001").stays().count()
    report = jobs.stored_stays_report(spark, f"{data_dir}/sf0.001", out=out)
    period = again.where("entry_ts >= '2025-02-25' and entry_ts < '2025-03-05'").join(
        jobs.Lot(spark, f"{data_dir}/sf0.001").vehicles(), "vehicle_id"
    )
    assert report.count() == period.count() > 0
    for load in (jobs.load_vehicle_registry, jobs.load_stay_history):
        assert load(spark, f"{data_dir}/sf0.001", f"{out}/load").count() == load(spark, f"{data_dir}/sf0.001", f"{out}/load").count() > 0
    rows = [jobs.startup_dashboard(spark, f"{data_dir}/sf0.001", location=f"{out}/start up/tables").first() for _ in range(2)]
    assert rows[0] == rows[1]
