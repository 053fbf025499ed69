import pytest
from pyspark.sql import functions as F

import sequential_model as model
from lotflow.operators import registry
from lotflow.plans.jobs import Lot
from lotflow.schemas import PLATE_REQUESTS, VEHICLE_REQUESTS, VEHICLES

# Made-up registry and requests for the test.
VEHICLE_ROWS = [
    (1, "AAA1A11", "HATCH", "PRETO", "ANA", "Carro"),
    (2, "BBB2B22", "SCOOTER", "AZUL", "BRUNO", "Moto"),
    (5, "EEE5E55", "TRATOR", "VERDE", "EVA", "Outro"),
]


def test_register_first_valid_request_wins(spark):
    vehicles = spark.createDataFrame(VEHICLE_ROWS, VEHICLES)
    reqs = spark.createDataFrame(
        [
            (1, "aaa1a11", "x", "y", "z", None),
            (2, "fff6f66", "sedan", "preto", "fábio", None),
            (3, "FFF6F66", "SEDAN", "PRETO", "FÁBIO", "Moto"),
            (4, "GGG7G77", "VAN", "BRANCO", "", None),
            (5, "GGG7G77", "VAN", "BRANCO", " ", "Van"),
        ],
        VEHICLE_REQUESTS,
    )
    out, reg = registry.register_vehicles(vehicles, reqs, 7)
    got = {r.seq: (r.plate, r.outcome, r.vehicle_id, r.vehicle_type) for r in out.collect()}
    assert got == {
        1: ("AAA1A11", "duplicate_plate", None, None),
        2: ("FFF6F66", "accepted", 8, "Carro"),
        3: ("FFF6F66", "duplicate_plate", None, None),
        4: ("GGG7G77", "missing_field", None, None),
        5: ("GGG7G77", "accepted", 9, "Van"),
    }
    assert reg.count() == 5
    owner = reg.filter(F.col("vehicle_id") == 8).first().owner
    assert owner == "FÁBIO"


def test_update_last_edit_wins_exact_plate(spark):
    vehicles = spark.createDataFrame(VEHICLE_ROWS, VEHICLES)
    edits = spark.createDataFrame(
        [(1, "BBB2B22", "A", "B", "C", "Carro"), (3, "BBB2B22", "", None, "D", "carro "), (2, "bbb2b22", "X", "X", "X", "X")],
        VEHICLE_REQUESTS,
    )
    got = {r.vehicle_id: (r.model, r.color, r.owner, r.vehicle_type) for r in registry.update_vehicles(vehicles, edits).collect()}
    assert got[2] == ("", None, "D", "carro ")
    assert got[1] == ("HATCH", "PRETO", "ANA", "Carro")


def test_assign_ids_do_not_depend_on_partitioning(spark):
    seqs = spark.createDataFrame([(s,) for s in [50, 3, 17, 1000, 4]], "seq long")
    a = {r.seq: r.vehicle_id for r in registry.assign_vehicle_ids(seqs, 10).collect()}
    b = {r.seq: r.vehicle_id for r in registry.assign_vehicle_ids(seqs.repartition(3), 10).collect()}
    assert a == b == {3: 11, 4: 12, 17: 13, 50: 14, 1000: 15}


def _run_model(spark, root, slice_rows):
    lot = Lot(spark, root)
    vehicles, dump = lot.vehicles(), lot.stay_dump()
    run = registry.apply_registry_requests(
        vehicles, lot.registrations(), lot.edits(), lot.deletions(), dump, slice_rows=slice_rows
    )
    got = {r.seq: (r.action, r.outcome, r.vehicle_id) for r in run.outcomes.collect()}
    plates = {r.plate: r.vehicle_id for r in vehicles.collect()}
    with_stays = {r.veiculo_id for r in dump.select("veiculo_id").distinct().collect()}
    mark = max([r.vehicle_id for r in vehicles.collect()] + list(with_stays))
    exp, final = model.registry(
        plates,
        [r.asDict() for r in lot.registrations().collect()],
        [r.asDict() for r in lot.edits().collect()],
        [r.asDict() for r in lot.deletions().collect()],
        with_stays,
        mark,
    )
    assert got == exp
    assert {r.plate: r.vehicle_id for r in run.vehicles.collect()} == final


@pytest.mark.parametrize("folder,slice_rows", [("sf0.001", 1_000_000), ("odd", 3), ("sf0.01", 1_000_000)])
def test_registry_requests_match_sequential_model(spark, data_dir, folder, slice_rows):
    _run_model(spark, f"{data_dir}/{folder}", slice_rows)


def test_delete_refuses_vehicles_with_stays(spark):
    vehicles = spark.createDataFrame(VEHICLE_ROWS, VEHICLES)
    dump = spark.createDataFrame([(1, 1, "2024-01-01 08:00:00", None, None)], "id long, veiculo_id long, entrada string, saida string, valor_pago double")
    dels = spark.createDataFrame([(1, "AAA1A11"), (2, "BBB2B22"), (3, "BBB2B22"), (4, "ZZZ9Z99"), (5, None)], PLATE_REQUESTS)
    out, reg = registry.delete_vehicles(vehicles, dels, dump)
    got = {r.seq: r.outcome for r in out.collect()}
    assert got == {1: "has_stays", 2: "accepted", 3: "unknown_plate", 4: "unknown_plate", 5: "unknown_plate"}
    assert sorted(r.vehicle_id for r in reg.collect()) == [1, 5]
