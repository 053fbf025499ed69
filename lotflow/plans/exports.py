"""Report exports: the detail sheet, the summary sheet and the printable listing.

Exports write to a path given by the caller. The detail sheet is written by
many tasks; the listing, which must be one text file in printing order, is
sorted across the cluster and only its final write is a single task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.money import MONEY, reais, two_decimals
from lotflow.functions.times import br_date, sheet_text
from lotflow.operators.metrics import report_totals
from lotflow.operators.reports import ALL_TYPES, display_columns
from lotflow.session import materialized

HEADERS = ["Placa", "Tipo", "Entrada", "Saída", "Horas", "Valor"]


def export_name(first: _dt.date, last: _dt.date, vehicle_type: str = ALL_TYPES) -> str:
    """File stem of a report export, named from the full dates (and the type if chosen)."""
    name = f"relatorio_{first.strftime('%Y%m%d')}_{last.strftime('%Y%m%d')}"
    if vehicle_type != ALL_TYPES:
        name += f"_{vehicle_type.lower()}"
    return name


def period_label(first: _dt.date, last: _dt.date) -> str:
    """'dd/MM/yyyy a dd/MM/yyyy'."""
    return f"{br_date(first)} a {br_date(last)}"


def detail_rows(report: DataFrame, *keys: str) -> DataFrame:
    """The six detail columns, after any ``keys``: times as 'dd/MM/yyyy HH:mm', hours and fee numeric."""
    return report.select(
        *keys,
        F.col("plate").alias("Placa"),
        F.col("vehicle_type").alias("Tipo"),
        sheet_text(F.col("entry_ts")).alias("Entrada"),
        sheet_text(F.col("exit_ts")).alias("Saída"),
        F.col("hours").alias("Horas"),
        F.col("fee").cast("double").alias("Valor"),
    )


def export_detail(report: DataFrame, path: str) -> None:
    """Writes the detail sheet as CSV with a header; NULLs stay blank."""
    detail_rows(report).write.mode("overwrite").option("header", "true").csv(path)


def summary_rows(report: DataFrame, period: str, vehicle_type: str | None = None) -> DataFrame:
    """Metric and value rows: 'Período', 'Tipo' (when given), 'Total Veículos', 'Faturamento Total'."""
    totals = report_totals(report)
    items = [F.struct(F.lit("Período").alias("metric"), F.lit(period).alias("value"))]
    if vehicle_type is not None:
        items.append(F.struct(F.lit("Tipo").alias("metric"), F.lit(vehicle_type).alias("value")))
    items.append(F.struct(F.lit("Total Veículos").alias("metric"), F.col("stay_count").cast("string").alias("value")))
    items.append(F.struct(F.lit("Faturamento Total").alias("metric"), reais(F.col("revenue").cast(MONEY)).alias("value")))
    rows = totals.select(F.posexplode(F.array(*items)).alias("_i", "_m"))
    return rows.select((F.col("_i") + F.lit(1)).cast("int").alias("position"), F.col("_m.metric").alias("metric"), F.col("_m.value").alias("value"))


def export_summary(report: DataFrame, path: str, period: str, vehicle_type: str | None = None) -> DataFrame:
    """Writes the summary sheet beside the detail export and returns its rows."""
    rows = summary_rows(report, period, vehicle_type)
    rows.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
    return rows


def listing_rows(numbered_report: DataFrame, title: str) -> DataFrame:
    """Printed lines: title, header, one line per stay in ``position`` order, count and revenue.

    ``numbered_report`` carries ``position`` (1, 2, ...) and the report columns.
    """
    shown = numbered_report.select("position", *display_columns())
    stays = shown.select(
        (F.col("position") + F.lit(2)).cast("long").alias("line_no"),
        F.lit("stay").alias("kind"),
        F.array(
            F.col("plate"),
            F.coalesce(F.col("vehicle_type"), F.lit("")),
            "entry_text",
            "exit_text",
            "hours_text",
            "fee_text",
        ).alias("cells"),
    )
    totals = report_totals(numbered_report)
    tail = totals.select(
        F.inline(
            F.array(
                F.struct(
                    (F.col("stay_count") + F.lit(3)).cast("long").alias("line_no"),
                    F.lit("count").alias("kind"),
                    F.array(F.concat(F.lit("Total de Veículos: "), F.col("stay_count").cast("string"))).alias("cells"),
                ),
                F.struct(
                    (F.col("stay_count") + F.lit(4)).cast("long").alias("line_no"),
                    F.lit("revenue").alias("kind"),
                    F.array(F.concat(F.lit("Faturamento Total: R$ "), two_decimals(F.col("revenue")))).alias("cells"),
                ),
            )
        )
    )
    spark = numbered_report.sparkSession
    head = spark.createDataFrame(
        [(1, "title", [title]), (2, "header", HEADERS)], "line_no long, kind string, cells array<string>"
    )
    return head.unionByName(stays).unionByName(tail)


def export_listing(numbered_report: DataFrame, path: str, title: str, opening: str = "") -> DataFrame:
    """Writes the printable listing as one text file, lines in order, cells tab-separated, and returns its lines.

    ``opening`` holds constant words that stand before the title in the file only.
    """
    lines = listing_rows(numbered_report, title)
    # One text file is one task; sorting inside it is what guarantees the line order.
    value = F.concat(F.when(F.col("kind") == F.lit("title"), F.lit(opening)).otherwise(F.lit("")), F.array_join("cells", "\t"))
    text = lines.repartition(1).sortWithinPartitions("line_no").select(value.alias("value"))
    text.write.mode("overwrite").text(path)
    return lines


def _export_names(base: str) -> Column:
    """A file stem per type: the lower-cased type, told apart by a digest where that is shared, long or unfit for a file name."""
    kind = F.col("vehicle_type")
    shared = F.count(F.lit(1)).over(Window.partitionBy(F.lower(kind))) > F.lit(1)
    unfit = kind.rlike(r'[/\\:*?"<>|\x00-\x1F\x7F]') | (F.length(kind) > F.lit(60))
    plain = F.substring(F.regexp_replace(F.lower(kind), r'[/\\:*?"<>|\x00-\x1F\x7F]', "_"), 1, 60)
    name = F.when(shared | unfit, F.concat(plain, F.lit("-"), F.substring(F.sha2(kind, 256), 1, 16))).otherwise(plain)
    return F.when(kind == F.lit(ALL_TYPES), F.lit(base)).otherwise(F.concat(F.lit(f"{base}_"), name))


def export_reports_by_type(report: DataFrame, first: _dt.date, last: _dt.date, title: str, path: str) -> DataFrame:
    """Writes the detail sheet, summary and listing of every vehicle type and of all types together.

    ``report`` is a stored, numbered report. Each export lies in a folder of its
    own, ``export_name=...``, below ``detail``, ``summary`` and ``listing``; a
    long listing spans several files whose names sort in line order. An empty
    report writes nothing. Returns one row per export with its totals.
    """
    choices = report.withColumn("choice", F.explode(F.array_distinct(F.array(F.lit(ALL_TYPES), F.col("vehicle_type"))))).filter(F.col("choice").isNotNull())
    period = period_label(first, last)
    totals = choices.groupBy(F.col("choice").alias("vehicle_type")).agg(
        F.count(F.lit(1)).alias("stay_count"), F.coalesce(F.sum("fee"), F.lit(0)).cast(MONEY).alias("revenue")
    )
    suffix = F.when(F.col("vehicle_type") == F.lit(ALL_TYPES), F.lit("")).otherwise(F.concat(F.lit(" - Tipo: "), F.col("vehicle_type")))
    exports = materialized(
        totals.select(
            "vehicle_type", F.concat(F.lit(period), suffix).alias("title_end"), _export_names(export_name(first, last)).alias("export_name"), "stay_count", "revenue"
        ),
        "export_totals",
    )
    if exports.isEmpty():
        return exports
    rows = choices.join(exports.select(F.col("vehicle_type").alias("choice"), "export_name"), "choice")
    ranged = rows.repartitionByRange("export_name", "position").sortWithinPartitions("export_name", "position")
    detail_rows(ranged, "export_name").write.partitionBy("export_name").option("header", "true").csv(f"{path}/detail")

    summary = F.array(
        F.struct(F.lit("Período").alias("metric"), F.lit(period).alias("value")),
        F.struct(F.lit("Tipo").alias("metric"), F.col("vehicle_type").alias("value")),
        F.struct(F.lit("Total Veículos").alias("metric"), F.col("stay_count").cast("string").alias("value")),
        F.struct(F.lit("Faturamento Total").alias("metric"), reais(F.col("revenue")).alias("value")),
    )
    exports.select("export_name", F.inline(summary)).write.partitionBy("export_name").option("header", "true").csv(f"{path}/summary")

    lines = rows.select("export_name", F.lit(1).alias("part"), "position", F.array_join(F.array(*display_columns()), "\t", "").alias("value"))
    frame = exports.select(
        "export_name",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("part"), F.lit(1).cast("long").alias("position"), F.concat(F.lit(title), F.col("title_end")).alias("value")),
                F.struct(F.lit(0).alias("part"), F.lit(2).cast("long").alias("position"), F.lit("\t".join(HEADERS)).alias("value")),
                F.struct(F.lit(2).alias("part"), F.lit(1).cast("long").alias("position"), F.concat(F.lit("Total de Veículos: "), F.col("stay_count").cast("string")).alias("value")),
                F.struct(F.lit(2).alias("part"), F.lit(2).cast("long").alias("position"), F.concat(F.lit("Faturamento Total: R$ "), two_decimals(F.col("revenue"))).alias("value")),
            )
        ),
    )
    order = ["export_name", "part", "position"]
    text = lines.unionByName(frame).repartitionByRange(*order).sortWithinPartitions(*order)
    text.select("export_name", "value").write.partitionBy("export_name").text(f"{path}/listing")
    return exports
