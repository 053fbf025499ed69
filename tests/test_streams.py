import datetime as dt
import random
from decimal import Decimal

import pytest

from lotflow.operators import gate, metrics, reports
from lotflow.schemas import GATE_FEED, STAYS, VEHICLES
from lotflow.session import fresh_folder
from lotflow.streaming import stay_stream
from lotflow.streaming.gate_stream import REFUSED, append_transitions, start_stays_stream


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_late_exit_is_priced_alike_in_any_session_zone(spark, zone):
    # Made-up events: the exit is delivered before the entry it ends, then an event far ahead moves the stream on.
    day = dt.datetime(2025, 3, 1)
    batches = [
        [(2, day + dt.timedelta(hours=10), "AAA1A11", "EXIT", None), (9, day + dt.timedelta(hours=12), None, "ENTRY", None)],
        [(1, day + dt.timedelta(hours=8), "AAA1A11", "ENTRY", None)],
        [(10, day + dt.timedelta(days=90), None, "ENTRY", None)],
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        work = fresh_folder(spark, "stream-zone")
        vehicles = spark.createDataFrame([(1, "AAA1A11", "HATCH", "PRETO", "ANA", "Carro")], VEHICLES)
        for rows in batches:
            spark.createDataFrame(rows, GATE_FEED).coalesce(1).write.mode("append").parquet(f"{work}/feed")
            # Each call restarts from the checkpoint.
            events = spark.readStream.schema(GATE_FEED).parquet(f"{work}/feed")
            start_stays_stream(events, vehicles, f"{work}/out", f"{work}/state", delay="6 hours").awaitTermination()
        found = {r["event_id"]: (r["outcome"], r["fee"]) for r in spark.read.parquet(f"{work}/out").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[1] == ("accepted", None)
    assert found[2] == ("accepted", Decimal("10.00"))


def test_transitions_equal_the_whole_log(spark):
    # A made-up feed in which one vehicle has most events; they arrive up to 3 hours late, some of them twice.
    pick, day = random.Random(5), dt.datetime(2025, 3, 1)
    vehicles = spark.createDataFrame([(1, "AAA1A11", "HATCH", "PRETO", "ANA", "Carro"), (2, "BBB2B22", "SCOOTER", "AZUL", "BRUNO", "Moto")], VEHICLES)
    events = [
        (k, day + dt.timedelta(minutes=20 * k - pick.randint(0, 180)), pick.choice(["aaa1a11", "AAA1A11", "AAA1A11", "BBB2B22", "X", None]), pick.choice(["ENTRY", "EXIT"]), pick.choice([None, "7", "x"]))
        for k in range(90)
    ]
    run = gate.apply_gate_log(spark.createDataFrame(events, GATE_FEED), vehicles)
    whole = run.events.join(run.exit_links, "event_id", "left").select("event_id", "ts", "plate", "kind", "vehicle_id", "outcome", "entry_ts", "fee")
    whole, work = sorted(map(tuple, whole.collect())), fresh_folder(spark, "transitions")
    pieces = [events[:40] + events[:3], events[38:], [(999, day + dt.timedelta(days=90), None, "ENTRY", None)]]
    for number, rows in enumerate(pieces):
        feed = spark.createDataFrame(rows, GATE_FEED)
        append_transitions(spark, feed, number, vehicles, f"{work}/out", f"{work}/state", "4 hours")
        # The same micro-batch again, as after a stop before its checkpoint.
        append_transitions(spark, feed, number, vehicles, f"{work}/out", f"{work}/state", "4 hours")
        found = sorted(map(tuple, spark.read.parquet(f"{work}/out").where("event_id != 999").collect()))
        assert set(found) <= set(whole) and len(found) == len(set(found))
        # Refused events are told as soon as they arrive.
        assert {r[0] for r in whole if r[5] in REFUSED and r[0] < (40, 90, 90)[number]} <= {r[0] for r in found}
    assert found == whole


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_stays_table_equals_the_whole_log_after_every_batch(spark, zone):
    # A made-up feed of two vehicles whose events arrive up to 3 hours late, some of them twice.
    pick, day = random.Random(len(zone)), dt.datetime(2025, 3, 1)
    vehicles = spark.createDataFrame([(1, "AAA1A11", "HATCH", "PRETO", "ANA", "Carro"), (2, "BBB2B22", "SCOOTER", "AZUL", "BRUNO", "Moto")], VEHICLES)
    history = spark.createDataFrame([(9001, 1, day - dt.timedelta(days=3), None, None), (9002, 1, day - dt.timedelta(days=2), None, None), (9003, 7, day, None, None)], STAYS)
    events = [
        (k, day + dt.timedelta(minutes=20 * k - pick.randint(0, 180)), pick.choice(["AAA1A11", "bbb2b22", "BBB2B22", "X", None]), pick.choice(["ENTRY", "EXIT"]), pick.choice([None, "7"]))
        for k in range(90)
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        work = fresh_folder(spark, "stays-table")
        for low, high in ((0, 25), (25, 60), (55, 90)):
            spark.createDataFrame(events[low:high] + events[low : low + 3], GATE_FEED).write.mode("append").parquet(f"{work}/feed")
            feed = spark.readStream.schema(GATE_FEED).parquet(f"{work}/feed")
            stay_stream.start_stays_table(feed, vehicles, history, f"{work}/table", f"{work}/state", dt.timedelta(hours=4)).awaitTermination()
            whole, _ = gate.process_gate_log(spark.createDataFrame(events[:high], GATE_FEED), vehicles, history)
            found = stay_stream.current_stays(spark, f"{work}/table")
            assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))
        # The same batch again, as after a stop before its checkpoint, changes nothing.
        stay_stream.apply_events(spark, spark.createDataFrame(events[55:], GATE_FEED), vehicles, f"{work}/table", dt.timedelta(hours=4))
        again = stay_stream.current_stays(spark, f"{work}/table")
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, whole.collect()))
        assert stay_stream.current_dashboard(spark, f"{work}/table", "2025-03-01").collect() == metrics.dashboard(whole, "2025-03-01").collect()
        assert sorted(map(tuple, stay_stream.current_parked(spark, f"{work}/table").collect())) == sorted(map(tuple, reports.parked_vehicles(whole, vehicles).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
