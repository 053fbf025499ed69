"""Files that the report jobs write."""

from lotflow.plans import jobs
from lotflow.session import fresh_folder


def test_listing_file(spark, data_dir):
    out = fresh_folder(spark, "listing-test")
    lines = sorted(jobs.export_listing(spark, f"{data_dir}/sf0.001", out=out).collect())
    report = jobs.filtered_report(spark, f"{data_dir}/sf0.001").orderBy("position").collect()
    assert lines[0]["cells"] == ["23/01/2025 a 30/01/2025"]
    assert lines[1]["cells"] == ["Placa", "Tipo", "Entrada", "Saída", "Horas", "Valor"]
    assert [r["cells"][0] for r in lines[2:-2]] == [r["plate"] for r in report] != []
    fees = sum(r["fee"] or 0 for r in report)
    assert [r["cells"] for r in lines[-2:]] == [[f"Total de Veículos: {len(report)}"], [f"Faturamento Total: R$ {fees:.2f}"]]
    written = spark.read.text(f"{out}/relatorio_20250123_20250130", wholetext=True).collect()
    text = ["\t".join(r["cells"]) for r in lines]
    assert [r["value"].splitlines() for r in written] == [["Relatório de Estacionamento - " + text[0], *text[1:]]]
