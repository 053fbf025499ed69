"""The stored stays table: what batches write, what stays readable, and writers at the same time."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from sequential_model import gate as gate_model

from lotflow.operators import gate, metrics
from lotflow.plans import jobs
from lotflow.session import fresh_folder
from lotflow.sources.releases import OutdatedRelease, last_release, publish, read_release, reserve_ids
from lotflow.sources.stay_table import StayTable


def test_day_batches_write_only_what_they_touch(spark, data_dir):
    root, out = f"{data_dir}/sf0.001", fresh_folder(spark, "batches")
    lot, day = jobs.Lot(spark, root), "2025-03-01"
    entries = {tuple(r) for r in jobs.check_in(spark, root, day, out).collect()}
    loaded, entered = (StayTable(**read_release(spark, out, n)["stays"]) for n in (1, 2))
    # The day's new stays lie in a folder of their own, and every other date kept its folders.
    assert {d for d in entered.days if entered.days[d] != loaded.days.get(d)} == {day} and entered.days[day][:-1] == loaded.days.get(day, [])
    exits = {tuple(r) for r in jobs.check_out(spark, root, day, out).collect()}
    left = StayTable(**last_release(spark, out)[1]["stays"])
    closed = left.read(spark).join(entered.read_open(spark).select("stay_id"), "stay_id").where("exit_ts is not null")
    dates = {str(r["d"]) for r in closed.selectExpr("date(entry_ts) d").distinct().collect()}
    assert {d for d in left.days if left.days[d] != entered.days[d]} == dates != set(left.days)

    history = {r["stay_id"]: (r["vehicle_id"], r["entry_ts"]) for r in gate.open_part(lot.stays()).collect()}
    feed = [r.asDict() for r in lot.feed().where(f"date(ts) = '{day}'").collect()]
    plates = {r["plate"]: r["vehicle_id"] for r in lot.vehicles().collect()}
    wanted, opened, _ = gate_model([e for e in feed if e["kind"] == "ENTRY"], plates, history)
    assert entries == {(e, v, o, e if o == "accepted" else None) for e, (o, v) in wanted.items()}
    parked = {s: (v, entry) for s, (v, entry, *_) in opened.items()}
    wanted, after, links = gate_model([e for e in feed if e["kind"] == "EXIT"], plates, parked)
    assert exits == {(e, v, o, *links.get(e, (None, None))) for e, (o, v) in wanted.items()}
    expected = {r["stay_id"]: tuple(r)[1:] for r in lot.stays().collect()} | {s: tuple(v) for s, v in after.items()}
    assert {r["stay_id"]: tuple(r)[1:] for r in left.read(spark).collect()} == expected
    # Earlier versions are still there, and a batch that was applied changes nothing more.
    assert loaded.read(spark).count() == lot.stays().count()
    number = last_release(spark, out)[0]
    assert {tuple(r) for r in jobs.check_in(spark, root, day, out).collect()} == entries and last_release(spark, out)[0] == number
    report = jobs.stored_stays_report(spark, root, end=day, out=out).collect()
    assert [r["position"] for r in report] == list(range(1, len(report) + 1))
    known = {r["vehicle_id"] for r in lot.vehicles().collect()}
    assert {r["stay_id"] for r in report} == {s for s, r in expected.items() if r[0] in known and "2025-02-22" <= str(r[1].date()) <= day}


def test_dashboard_from_totals(spark, data_dir):
    lot = jobs.Lot(spark, f"{data_dir}/odd")
    totals = metrics.day_totals(lot.stays().selectExpr("*", "1 as sign"), lot.vehicles())
    for day in ("2025-01-15", "2030-01-01"):
        assert metrics.stored_dashboard(totals, day).collect() == metrics.dashboard(lot.stays(), day).collect()


def test_two_runs_never_share_ids_or_releases(spark):
    out = fresh_folder(spark, "ids")
    with ThreadPoolExecutor(8) as runs:
        starts = sorted(runs.map(lambda k: reserve_ids(spark, out, 10, 500), range(24)))
    assert starts == list(range(500, 740, 10))
    number, _ = last_release(spark, out)
    publish(spark, out, {"upto": 0}, after=number)
    with pytest.raises(OutdatedRelease):
        publish(spark, out, {"upto": 0}, after=number)


def test_runs_of_one_registry_take_different_ids(spark, data_dir):
    ids = fresh_folder(spark, "shared-ids")
    taken = []
    for job in (jobs.register_vehicles, jobs.apply_registry_requests, jobs.apply_registry_requests):
        rows = job(spark, f"{data_dir}/sf0.001", ids=ids).where("outcome = 'accepted'")
        known = jobs.Lot(spark, f"{data_dir}/sf0.001").vehicles()
        taken.append({r["vehicle_id"] for r in rows.join(known, "vehicle_id", "left_anti").collect()})
    assert all(taken) and len(set.union(*taken)) == sum(map(len, taken))
