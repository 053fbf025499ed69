import datetime as dt
from decimal import Decimal

import pytest

from lotflow.operators import metrics, quality, reports, tickets
from lotflow.schemas import STAYS, VEHICLES


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


# Made-up registry and stays for the test.
VEHICLE_ROWS = [
    (1, "AAA1A11", "HATCH", "PRETO", "ANA", "Carro"),
    (2, "BBB2B22", "SCOOTER", "AZUL", "BRUNO", "Moto"),
    (3, "CCC3C33", "BAÚ", "BRANCO", "CÉLIA", "Caminhão"),
    (5, "EEE5E55", "TRATOR", "VERDE", "EVA", "Outro"),
]
STAY_ROWS = [
    (1, 1, "2024-01-31 08:00:00", "2024-01-31 10:30:00", "12.50"),
    (6, 2, "2024-01-31 23:00:00", "2024-02-01 01:00:00", "6.00"),
    (8, 1, "2024-02-01 09:00:00", "2024-02-01 09:15:00", "0.12"),
    (10, 5, "2024-02-01 12:00:00", "2024-02-01 12:00:00", "0.00"),
    (12, 3, "2024-02-02 00:00:00", None, None),
    (20, 99, "2024-02-01 10:00:00", "2024-02-01 11:00:00", "5.00"),
]


@pytest.fixture(scope="module")
def lot(spark):
    vehicles = spark.createDataFrame(VEHICLE_ROWS, VEHICLES)
    stays = spark.createDataFrame(
        [(a, b, ts(c), ts(d), Decimal(e) if e else None) for a, b, c, d, e in STAY_ROWS], STAYS
    )
    return stays, vehicles


def test_reports_by_entry_day(spark, lot):
    stays, vehicles = lot
    assert {r.stay_id for r in reports.daily_report(stays, vehicles, "2024-02-01").collect()} == {8, 10}
    assert {r.stay_id for r in reports.monthly_report(stays, vehicles, "2024-01").collect()} == {1, 6}
    assert reports.range_report(stays, vehicles, "2024-02-02", "2024-02-01").count() == 0


def test_filtered_report_order_and_type(spark, lot):
    stays, vehicles = lot
    rows = reports.filtered_report(stays, vehicles, "2024-02-02", "2024-01-31", "Carro").collect()
    assert [(r.position, r.stay_id) for r in rows] == [(1, 8), (2, 1)]
    rows = reports.filtered_report(stays, vehicles, "2024-02-02").collect()
    assert [r.stay_id for r in rows] == [12, 10, 8, 6, 1]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]


def test_stay_history_oldest_first(spark, lot):
    stays, vehicles = lot
    rows = reports.stay_history(stays, vehicles).collect()
    assert [r.stay_id for r in rows] == [1, 6, 8, 10, 12]


def test_format_report_dashes_and_rounding(spark, lot):
    stays, vehicles = lot
    got = {r.stay_id: (r.entry_text, r.exit_text, r.hours_text, r.fee_text) for r in reports.format_report(reports.stay_details(stays, vehicles)).collect()}
    assert got[1] == ("31/01 08:00", "31/01 10:30", "2.5h", "R$ 12.50")
    assert got[8] == ("01/02 09:00", "01/02 09:15", "0.2h", "R$ 0.12")
    assert got[10][2:] == ("-", "-")
    assert got[12] == ("02/02 00:00", "-", "-", "-")


def test_dashboard_figures(spark, lot):
    stays, _ = lot
    day = metrics.dashboard(stays, "2024-02-01").first()
    assert (day.entries, day.exits, day.revenue, day.occupancy) == (3, 4, Decimal("11.12"), 1)
    empty = metrics.dashboard(stays.limit(0), "2024-02-01").first()
    assert (empty.entries, empty.exits, empty.revenue, empty.occupancy) == (0, 0, Decimal("0.00"), 0)
    by_day = {r.day: (r.entries, r.exits) for r in metrics.dashboard_by_day(stays).collect()}
    assert by_day[dt.date(2024, 2, 2)] == (1, 0)
    parked = {r.day: r.parked for r in metrics.occupancy_at_day_end(stays).collect()}
    assert parked[max(parked)] == 1


def test_series_and_goal(spark, lot):
    stays, vehicles = lot
    rep = reports.range_report(stays, vehicles, "2024-01-31", "2024-02-02")
    rev = [(r.entry_day, r.revenue) for r in metrics.revenue_by_entry_day(rep).collect()]
    assert rev == [(dt.date(2024, 1, 31), Decimal("18.50")), (dt.date(2024, 2, 1), Decimal("0.12")), (dt.date(2024, 2, 2), Decimal("0.00"))]
    types = [(r.vehicle_type, r.stays, r.share) for r in metrics.type_distribution(rep).collect()]
    assert types == [("Carro", 2, 40.0), ("Caminhão", 1, 20.0), ("Moto", 1, 20.0), ("Outro", 1, 20.0)]
    hours = {r.entry_day: r.mean_hours for r in metrics.avg_hours_by_entry_day(rep).collect()}
    assert hours[dt.date(2024, 1, 31)] == 2.25 and hours[dt.date(2024, 2, 2)] is None
    totals = metrics.report_totals(rep).first()
    assert (totals.stay_count, totals.revenue) == (5, Decimal("18.62"))
    goal = [(r.label, r.amount, r.share) for r in metrics.revenue_goal(stays, "2024-01-31").collect()]
    assert goal == [("Faturado", Decimal("12.50"), 12.5), ("Restante", Decimal("87.50"), 87.5)]
    assert metrics.revenue_goal(stays, "2024-02-02").count() == 0


def test_parked_and_tickets(spark, lot):
    stays, vehicles = lot
    parked = reports.parked_vehicles(stays, vehicles).collect()
    assert [(r.plate, r.entry_text) for r in parked] == [("CCC3C33", "02/02 00:00")]
    t = {r.stay_id: r.ticket for r in tickets.exit_tickets(stays, vehicles).collect()}
    assert t[10] == "TICKET DE SAÍDA\nPlaca: EEE5E55\nValor Pago: R$ 0.00\n01/02/2024 12:00:00"
    framed = {r.stay_id: r.ticket for r in tickets.entry_tickets(stays, vehicles, framed=True).collect()}
    assert framed[12].startswith("==== TICKET DE ENTRADA ====\nPlaca: CCC3C33") and framed[12].endswith("=" * 32)


def test_invariant_check(spark, lot):
    stays, _ = lot
    extra = spark.createDataFrame(
        [(30, 1, ts("2024-01-31 09:00:00"), ts("2024-01-31 08:00:00"), None), (31, 3, ts("2024-02-03 00:00:00"), None, Decimal("1.00"))],
        STAYS,
    )
    for slice_rows in (1_000_000, 1):
        got = {(r.stay_id, r.problem) for r in quality.stay_invariant_check(stays.unionByName(extra), slice_rows).collect()}
        assert got == {
            (30, "exit_before_entry"),
            (30, "exit_without_fee"),
            (30, "overlaps_previous"),
            (31, "fee_without_exit"),
            (31, "second_open_stay"),
            (31, "overlaps_previous"),
        }
