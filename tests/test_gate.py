import datetime as dt
import random
from decimal import Decimal

import pytest

import sequential_model as model
from lotflow.operators import gate
from lotflow.plans.jobs import Lot
from lotflow.schemas import GATE_FEED, STAYS, VEHICLES


def ts(s):
    return dt.datetime.fromisoformat(s)


# Hand-made registry and gate log; all plates and names are made up for the test.
VEHICLE_ROWS = [
    (1, "AAA1A11", "HATCH", "PRETO", "ANA", "Carro"),
    (2, "BBB2B22", "SCOOTER", "AZUL", "BRUNO", "Moto"),
    (3, "CCC3C33", "BAÚ", "BRANCO", "CÉLIA", "Caminhão"),
    (4, "DDD4D44", "SEDAN", "PRATA", "DAVI", "Carro"),
    (5, "EEE5E55", "TRATOR", "VERDE", "EVA", "Outro"),
]
EVENT_ROWS = [
    (1, "2024-01-31 08:00:00", "AAA1A11", "ENTRY", None, "accepted"),
    (2, "2024-01-31 08:30:00", "AAA1A11", "ENTRY", None, "already_parked"),
    (3, "2024-01-31 09:00:00", "BBB2B22", "EXIT", None, "not_parked"),
    (4, "2024-01-31 09:10:00", "AAA1A11", "EXIT", "NaN", "invalid_rate"),
    (5, "2024-01-31 10:30:00", "AAA1A11", "EXIT", None, "accepted"),
    (6, "2024-01-31 23:00:00", "BBB2B22", "ENTRY", None, "accepted"),
    (7, "2024-02-01 01:00:00", "BBB2B22", "EXIT", "3.0", "accepted"),
    (8, "2024-02-01 09:00:00", "aaa1a11", "ENTRY", None, "accepted"),
    (9, "2024-02-01 09:15:00", "AAA1A11", "EXIT", "0.5", "accepted"),
    (10, "2024-02-01 12:00:00", "EEE5E55", "ENTRY", None, "accepted"),
    (11, "2024-02-01 12:00:00", "EEE5E55", "EXIT", None, "accepted"),
    (12, "2024-02-02 00:00:00", "CCC3C33", "ENTRY", None, "accepted"),
    (13, "2024-02-02 08:00:00", "ZZZ9Z99", "ENTRY", None, "unknown_plate"),
    (14, "2024-02-02 08:05:00", None, "ENTRY", None, "missing_plate"),
    (15, "2024-02-02 08:06:00", "", "EXIT", None, "missing_plate"),
    (5, "2024-01-31 10:30:00", "AAA1A11", "EXIT", None, "accepted"),
]


@pytest.fixture(scope="module")
def small(spark):
    vehicles = spark.createDataFrame(VEHICLE_ROWS, VEHICLES)
    feed = spark.createDataFrame([(e, ts(t), p, k, r) for e, t, p, k, r, _ in EVENT_ROWS], GATE_FEED)
    return vehicles, feed


@pytest.mark.parametrize("slice_rows", [1_000_000, 1])
def test_hand_log_outcomes_and_stays(spark, small, slice_rows):
    vehicles, feed = small
    run = gate.apply_gate_log(feed, vehicles, None, slice_rows=slice_rows)
    outcomes = {r.event_id: r.outcome for r in run.events.collect()}
    assert outcomes == {e: o for e, _, _, _, _, o in EVENT_ROWS}
    stays = {r.stay_id: (r.vehicle_id, r.exit_ts, r.fee) for r in run.new_stays.collect()}
    assert stays == {
        1: (1, ts("2024-01-31 10:30:00"), Decimal("12.50")),
        6: (2, ts("2024-02-01 01:00:00"), Decimal("6.00")),
        8: (1, ts("2024-02-01 09:15:00"), Decimal("0.12")),
        10: (5, ts("2024-02-01 12:00:00"), Decimal("0.00")),
        12: (3, None, None),
    }


def test_open_stays_drain_in_stay_id_order(spark, small):
    vehicles, _ = small
    # Vehicle 1 starts with two open stays (ids 100 and 90); exits close 90 first, then 100.
    open_rows = [(100, 1, ts("2024-01-01 08:00:00")), (90, 1, ts("2024-01-01 09:00:00"))]
    opened = spark.createDataFrame(open_rows, "stay_id long, vehicle_id long, entry_ts timestamp_ntz")
    log = [
        (1, ts("2024-01-02 08:00:00"), "AAA1A11", "ENTRY", None),
        (2, ts("2024-01-02 09:00:00"), "AAA1A11", "EXIT", None),
        (3, ts("2024-01-02 10:00:00"), "AAA1A11", "ENTRY", None),
        (4, ts("2024-01-02 11:00:00"), "AAA1A11", "EXIT", "2"),
        (5, ts("2024-01-02 12:00:00"), "AAA1A11", "EXIT", None),
        (6, ts("2024-01-02 13:00:00"), "AAA1A11", "ENTRY", None),
    ]
    feed = spark.createDataFrame(log, GATE_FEED)
    for slice_rows in (1_000_000, 1):
        run = gate.apply_gate_log(feed, vehicles, opened, slice_rows=slice_rows)
        outcomes = {r.event_id: r.outcome for r in run.events.collect()}
        assert outcomes == {1: "already_parked", 2: "accepted", 3: "already_parked", 4: "accepted", 5: "not_parked", 6: "accepted"}
        closed = {r.stay_id: r.exit_ts for r in run.closed_open_stays.collect()}
        assert closed == {90: ts("2024-01-02 09:00:00"), 100: ts("2024-01-02 11:00:00")}
        assert {r.stay_id for r in run.new_stays.collect()} == {6}


@pytest.mark.parametrize("slice_rows", [1_000_000, 4])
def test_told_exits_name_the_stay_they_close(spark, slice_rows):
    # Made-up events of two vehicles, one of which has three stays open at the start.
    pick, day = random.Random(8), dt.datetime(2024, 2, 1)
    vehicles = spark.createDataFrame([(1, "AAA1A11", "HATCH", "PRETO", "ANA", "Carro"), (2, "BBB2B22", "SCOOTER", "AZUL", "BRUNO", "Moto")], VEHICLES)
    opened = gate.open_part(spark.createDataFrame([(900 - k, 1, day - dt.timedelta(hours=9 * k), None, None) for k in range(3)], STAYS))
    feed = spark.createDataFrame(
        [(k, day + dt.timedelta(hours=k), pick.choice(["AAA1A11", "bbb2b22", "X", None]), pick.choice(["ENTRY", "EXIT"]), pick.choice([None, "7", "x"])) for k in range(90)],
        GATE_FEED,
    )
    run = gate.apply_gate_log(feed, vehicles, opened, slice_rows=slice_rows)
    columns = ["event_id", "ts", "plate", "kind", "vehicle_id", "outcome", "entry_ts", "fee"]
    wanted = run.events.join(run.exit_links, "event_id", "left").select(columns)
    told = gate.told_events(feed, vehicles, opened, slice_rows=slice_rows).select(columns)
    assert sorted(map(tuple, told.collect())) == sorted(map(tuple, wanted.collect()))
    assert told.where("fee is not null").count() == run.exit_links.count() > 3


@pytest.mark.parametrize("slice_rows", [1_000_000, 9])
def test_told_events_count_copies_once(spark, slice_rows):
    # Made-up events, each delivered one to three times; a vehicle's events often share their time.
    pick, day = random.Random(4), dt.datetime(2024, 2, 1)
    vehicles = spark.createDataFrame([(k, f"AAA{k}A11", "HATCH", "PRETO", "ANA", "Carro") for k in range(4)], VEHICLES)
    opened = gate.open_part(spark.createDataFrame([(900 + k, k % 2, day - dt.timedelta(hours=k), None, None) for k in range(4)], STAYS))
    events = [(k, day + dt.timedelta(hours=k // 6), pick.choice(["AAA0A11", "AAA0A11", "aaa1a11", "AAA2A11", "", None]), pick.choice(["ENTRY", "EXIT"]), pick.choice([None, "7"])) for k in range(60)]
    copies = spark.createDataFrame([e for e in events for _ in range(pick.randint(1, 3))], GATE_FEED)
    run = gate.apply_gate_log(spark.createDataFrame(events, GATE_FEED), vehicles, opened)
    columns = ["event_id", "ts", "plate", "kind", "vehicle_id", "outcome", "entry_ts", "fee"]
    wanted = run.events.join(run.exit_links, "event_id", "left").select(columns)
    told = gate.told_events(copies, vehicles, opened, slice_rows=slice_rows).select(columns)
    assert sorted(map(str, told.collect())) == sorted(map(str, wanted.collect()))


def _compare_with_model(spark, root, slice_rows):
    lot = Lot(spark, root)
    vehicles, history, feed = lot.vehicles(), lot.stays(), lot.feed()
    merged, outcomes = gate.process_gate_log(feed, vehicles, history, slice_rows=slice_rows)
    got_stays = {r.stay_id: (r.vehicle_id, r.entry_ts, r.exit_ts, r.fee) for r in merged.collect()}
    got_out = {r.event_id: (r.outcome, r.vehicle_id) for r in outcomes.collect()}

    hist = history.collect()
    open_ = {r.stay_id: (r.vehicle_id, r.entry_ts) for r in hist if r.exit_ts is None}
    plates = {r.plate: r.vehicle_id for r in vehicles.collect()}
    exp_out, stays, _ = model.gate([r.asDict() for r in feed.collect()], plates, open_)
    expected = {r.stay_id: (r.vehicle_id, r.entry_ts, r.exit_ts, r.fee) for r in hist}
    for sid, (vid, entry, exit_, fee) in stays.items():
        expected[sid] = (vid, entry, exit_, fee if exit_ is not None else expected.get(sid, (0, 0, 0, None))[3])
    assert got_out == exp_out
    assert got_stays == expected


@pytest.mark.parametrize("folder,slice_rows", [("sf0.001", 1_000_000), ("sf0.001", 25), ("odd", 40)])
def test_gate_log_matches_sequential_model(spark, data_dir, folder, slice_rows):
    _compare_with_model(spark, f"{data_dir}/{folder}", slice_rows)


def test_dedupe_counts_copies_and_lateness(spark):
    rows = [
        (10, ts("2024-01-01 10:00:00"), "A", "ENTRY", None),
        (11, ts("2024-01-01 09:00:00"), "B", "ENTRY", None),
        (11, ts("2024-01-01 09:00:00"), "B", "ENTRY", None),
        (12, ts("2024-01-01 11:00:00"), "C", "EXIT", "5"),
    ]
    feed = spark.createDataFrame(rows, GATE_FEED)
    got = {r.event_id: (r.copies, r.late_seconds) for r in gate.dedupe_gate_events(feed).collect()}
    assert got == {10: (1, 0.0), 11: (2, 3600.0), 12: (1, 0.0)}


def test_stays_schema(spark, small):
    vehicles, feed = small
    stays = gate.build_stays(feed, vehicles)
    assert [f.name for f in stays.schema.fields] == [f.name for f in STAYS.fields]
    assert [f.dataType for f in stays.schema.fields] == [f.dataType for f in STAYS.fields]
