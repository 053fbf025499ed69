import datetime as dt
from decimal import Decimal

from lotflow.plans.jobs import import_text_dumps
from lotflow.sources.releases import last_release
from lotflow.sources.stay_table import StayTable

# Exports made up for the test, some records deliberately cut off.
VEHICLES = '1,"ABC1D23","Gol, 1.0","azul","Ana ""Nina""\nSouza","Carro"\n2,"","  x ",,"","Moto"\n3,"XYZ","Uno"\n4,"A\nB",\n'
STAYS = '1,1,"2025-01-23 10:00:00","2025-01-23 12:00:00",10.00\n2,1,"2025-01-24 10:00:00",,\n3,1,"soon",,\n4,2,"2025-01-24 10:00:00","",1.50\n5,2,"2025-01-24"\nx,2,"2025-01-24 10:00:00",,\n'


def test_text_exports_keep_broken_records(spark, tmp_path):
    for name, text in (("vehicles", VEHICLES), ("stays", STAYS)):
        (tmp_path / name).write_text(text, newline="")
    out = str(tmp_path / "out")
    aside = import_text_dumps(spark, str(tmp_path / "vehicles"), str(tmp_path / "stays"), out)
    assert sorted(map(tuple, aside.collect())) == sorted(
        [
            ("veiculos", '3,"XYZ","Uno"', "broken_record"),
            ("veiculos", '4,"A\nB",', "broken_record"),
            ("movimentacoes", '3,1,"soon",,', "unreadable_time"),
            ("movimentacoes", '4,2,"2025-01-24 10:00:00","",1.50', "unreadable_time"),
            ("movimentacoes", '5,2,"2025-01-24"', "broken_record"),
            ("movimentacoes", 'x,2,"2025-01-24 10:00:00",,', "broken_record"),
        ]
    )
    content = last_release(spark, out)[1]
    vehicles = spark.read.parquet(content["vehicles"]).orderBy("vehicle_id").collect()
    assert [tuple(r) for r in vehicles] == [(1, "ABC1D23", "Gol, 1.0", "azul", 'Ana "Nina"\nSouza', "Carro"), (2, "", "  x ", None, "", "Moto")]
    stays = StayTable(**content["stays"]).read(spark).select("stay_id", "vehicle_id", "entry_ts", "exit_ts", "fee").orderBy("stay_id").collect()
    assert [tuple(r) for r in stays] == [
        (1, 1, dt.datetime(2025, 1, 23, 10), dt.datetime(2025, 1, 23, 12), Decimal("10.00")),
        (2, 1, dt.datetime(2025, 1, 24, 10), None, None),
    ]
