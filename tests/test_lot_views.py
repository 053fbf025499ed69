"""Views over gates, hours, plates and vehicle versions, on small hand-made rows."""

import datetime as dt

import duckdb
import pytest

from lotflow.operators import gate, metrics, registry, reports
from lotflow.plans import exports, jobs, oracles
from lotflow.schemas import GATE_FEED, GATE_READINGS, PLATE_REQUESTS, REQUEST_TIMES, STAY_DUMP, STAYS, VEHICLE_REQUESTS, VEHICLES


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def vehicles(spark):
    rows = [(1, "ABC-1D23", "SEDAN", "AZUL", "ANA", "Carro"), (2, "XYZ9999", "MOTO", "PRETO", "RUI", "carro"), (3, "--", "VAN", "CINZA", "EVA", None)]
    return spark.createDataFrame(rows, VEHICLES)


def test_traffic_counts_vehicles_by_the_gate_they_came_in_by(spark, vehicles):
    feed = spark.createDataFrame(
        [
            (1, at("2025-03-09 02:10:00"), "XYZ9999", "ENTRY", None),
            (2, at("2025-03-09 02:20:00"), "XYZ9999", "ENTRY", None),
            (3, at("2025-03-09 04:00:00"), "XYZ9999", "EXIT", None),
            (4, at("2025-03-09 03:30:00"), "NOBODY", "ENTRY", None),
            (5, at("2025-03-09 05:00:00"), "NOBODY", "ENTRY", None),
        ],
        GATE_FEED,
    )
    readings = spark.createDataFrame([(1, "SUL"), (2, "SUL"), (3, "NORTE"), (4, "SUL"), (5, None)], GATE_READINGS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # skips 02:00 to 03:00 on this day
    try:
        got = {tuple(r) for r in gate.gate_traffic_by_hour(gate.apply_gate_log(feed, vehicles), readings).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {
        ("SUL", at("2025-03-09 02:00:00"), 1, 0, 1, 1),
        ("SUL", at("2025-03-09 03:00:00"), 0, 0, 1, 1),
        ("NORTE", at("2025-03-09 04:00:00"), 0, 1, 0, 0),
        (None, at("2025-03-09 05:00:00"), 0, 0, 1, 0),
    }


def test_misread_plates_are_one_character_apart(spark, vehicles):
    plates = ["ABC1D23", "abc1d2", "ABC1D234", "A8C1D23", "BAC1D23", "XYZ9999", "-", None, " xyz9999"]
    feed = spark.createDataFrame([(i, at("2025-03-01 00:00:00"), p, "ENTRY", None) for i, p in enumerate(plates)], GATE_FEED)
    got = {(r.plate, r.vehicle_id, r.distance) for r in gate.match_misread_plates(feed, vehicles).collect()}
    assert got == {("ABC1D23", 1, 0), ("ABC1D2", 1, 1), ("ABC1D234", 1, 1), ("A8C1D23", 1, 1), (" XYZ9999", 2, 0)}


def test_peak_occupancy_equals_its_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW movimentacoes AS SELECT * FROM read_parquet('{root}/movimentacoes.parquet')")
    want = sorted(con.execute(oracles.PEAK_OCCUPANCY_BY_DAY_SQL).fetchall())
    got = sorted(tuple(r) for r in jobs.peak_occupancy_by_day(spark, root).collect())
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want])


def test_peak_occupancy_carries_open_stays_over_quiet_days(spark):
    rows = [(1, 1, at("2025-01-01 12:00:00"), None, None), (2, 2, at("2025-01-03 06:00:00"), at("2025-01-03 12:00:00"), None)]
    got = [tuple(r) for r in metrics.peak_occupancy_by_day(spark.createDataFrame(rows, STAYS)).orderBy("day").collect()]
    assert got == [
        (dt.date(2025, 1, 1), 1, at("2025-01-01 12:00:00"), 0.5),
        (dt.date(2025, 1, 2), 1, at("2025-01-02 00:00:00"), 1.0),
        (dt.date(2025, 1, 3), 2, at("2025-01-03 06:00:00"), 1.25),
    ]
    assert metrics.peak_occupancy_by_day(spark.createDataFrame([], STAYS)).count() == 0


@pytest.mark.parametrize("slice_rows", [1_000_000, 1])
def test_registry_history_follows_a_plate_through_deletion(spark, vehicles, slice_rows):
    edits = spark.createDataFrame([(5, "XYZ9999", "a", "b", "c", None), (9, "XYZ9999", "d", "e", "f", "Moto")], VEHICLE_REQUESTS)
    new = spark.createDataFrame([(8, "xyz9999", "m", "c", "o", None)], VEHICLE_REQUESTS)
    gone = spark.createDataFrame([(7, "XYZ9999")], PLATE_REQUESTS)
    times = spark.createDataFrame([(7, at("2025-03-01 07:00:00")), (8, at("2025-03-01 08:00:00"))], REQUEST_TIMES)
    run = registry.apply_registry_requests(vehicles, new, edits, gone, spark.createDataFrame([], STAY_DUMP))
    rows = registry.registry_history(vehicles, run, times, slice_rows).filter("plate = 'XYZ9999'").orderBy("version").collect()
    assert [(r.version, r.vehicle_id, r.model, r.vehicle_type, r.set_seq, r.end_seq) for r in rows] == [
        (1, 2, "MOTO", "carro", None, 5),
        (2, 2, "a", None, 5, 7),
        (3, 4, "M", "Carro", 8, 9),
        (4, 4, "d", "Moto", 9, None),
    ]
    assert [(r.set_ts, r.end_ts) for r in rows[1:3]] == [(None, at("2025-03-01 07:00:00")), (at("2025-03-01 08:00:00"), None)]


def test_exports_by_type_are_complete_and_apart(spark, vehicles, tmp_path):
    stays = [(i, v, at(f"2025-01-0{i} 10:00:00"), None, None) for i, v in [(1, 1), (2, 2), (3, 3), (4, 1)]]
    report = reports.filtered_report(spark.createDataFrame(stays, STAYS), vehicles, "2025-01-08")
    first, last = dt.date(2025, 1, 1), dt.date(2025, 1, 8)
    rows = {r.vehicle_type: r for r in exports.export_reports_by_type(report, first, last, "Report - ", str(tmp_path / "a")).collect()}
    assert {k: r.stay_count for k, r in rows.items()} == {"Todos": 4, "Carro": 2, "carro": 1}
    assert rows["Carro"].export_name != rows["carro"].export_name
    folder = tmp_path / "a" / "listing" / f"export_name={rows['Carro'].export_name}"
    lines = [line for f in sorted(folder.glob("part-*")) for line in f.read_text().splitlines()]
    assert lines[0] == "Report - 01/01/2025 a 08/01/2025 - Tipo: Carro"
    assert [line[:22] for line in lines[2:4]] == ["ABC-1D23\tCarro\t04/01 1", "ABC-1D23\tCarro\t01/01 1"]
    assert lines[4:] == ["Total de Veículos: 2", "Faturamento Total: R$ 0.00"]
    assert spark.read.option("header", "true").csv(str(tmp_path / "a" / "detail")).count() == 7

    assert exports.export_reports_by_type(report.limit(0), first, last, "", str(tmp_path / "b")).count() == 0
    assert not (tmp_path / "b").exists()
