"""The stored stays table, changed by writing only what a batch touched.

Stays lie in folders by entry date. A version of the table lists these folders for
every date, and a batch changes only the dates that it touches. No file is ever
replaced, so earlier versions stay readable, and a job can go back to one.

Beside the stays, a version may have the open stays, which are all that the gate
rules need of the past, and totals per day, brought up to date from the changes. The
open stays then count as stored there, and the folders by date only for closed ones.
So a stay that closes is added to its date, and nothing has to be rewritten for it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotflow.operators import gate, metrics
from lotflow.functions.times import within_days
from lotflow.schemas import STAY_COLUMNS, STAYS
from lotflow.sources.releases import folder_names
from lotflow.sources.tables import write_stays, write_table

#: Folders of one date up to which new stays add another; then the date is rewritten as one.
MOST_FOLDERS = 16
#: Spark's name for the folder of rows without a date.
UNDATED = "__HIVE_DEFAULT_PARTITION__"
_CHANGED = T.StructType([*STAYS, T.StructField("new", T.BooleanType()), T.StructField("fee_before", T.DecimalType(18, 2))])


@dataclass(frozen=True)
class StayTable:
    """One version: ``days`` holds each entry date's folders, ``open`` and ``totals`` where those tables lie, if they are kept."""

    days: dict[str, list[str]] = field(default_factory=dict)
    open: str | None = None
    totals: str | None = None

    def content(self) -> dict:
        """What a release file says of this version."""
        return asdict(self)

    def read(self, spark: SparkSession, entered: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
        """The stays; ``entered`` limits the entry dates whose folders are read, both included."""
        first, last = (d.isoformat() for d in entered) if entered else ("", "~")
        stays = _read(spark, [folder for day, folders in self.days.items() if first <= day <= last for folder in folders])
        if not self.open:
            return stays
        opened = self.read_open(spark)
        return stays.where("exit_ts is not null").unionByName(opened.where(within_days(F.col("entry_ts"), *entered)) if entered else opened)

    def read_open(self, spark: SparkSession) -> DataFrame:
        """The stays without an exit."""
        return spark.read.schema(STAYS).parquet(self.open) if self.open else self.read(spark).where("exit_ts is null")


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(STAYS).parquet(*folders) if folders else spark.createDataFrame([], STAYS)


def _written(spark: SparkSession, stays: DataFrame, folder: str) -> dict[str, str]:
    write_stays(stays, folder)
    return _dated(spark, folder)


def _dated(spark: SparkSession, folder: str) -> dict[str, str]:
    mark = "entry_date="
    return {name.removeprefix(mark): f"{folder}/{name}" for name in folder_names(spark, folder) if name.startswith(mark)}


def store_stays(spark: SparkSession, stays: DataFrame, folder: str) -> StayTable:
    """Writes all stays as a new table below ``folder``."""
    return StayTable({day: [path] for day, path in _written(spark, stays, f"{folder}/stays").items()})


def with_totals(spark: SparkSession, table: StayTable, vehicles: DataFrame, folder: str) -> StayTable:
    """The table with its open stays and its totals per day stored, which later changes then keep current."""
    stays = table.read(spark)
    write_table(stays.where("exit_ts is null"), f"{folder}/open")
    write_table(metrics.day_totals(stays.withColumn("sign", F.lit(1)), vehicles), f"{folder}/totals")
    return replace(table, open=f"{folder}/open", totals=f"{folder}/totals")


def apply_changes(spark: SparkSession, table: StayTable, new_stays: DataFrame, closed: DataFrame, folder: str, vehicles: DataFrame | None = None) -> StayTable:
    """The table with stays added and open stays closed; only the entry dates of closed stays are rewritten.

    ``vehicles`` tells which stays are orphans, for the totals of a table that has
    them. At most one row per calendar day reaches the driver.
    """
    changes = new_stays.select(*STAY_COLUMNS, F.lit(True).alias("new")).unionByName(closed.select(*STAY_COLUMNS, F.lit(False).alias("new")))
    write_table(changes, f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    touched = {str(r["day"]): r["only_new"] for r in changes.groupBy(F.to_date("entry_ts").alias("day")).agg(F.min("new").alias("only_new")).collect()}
    if not touched:
        return table
    days = dict(table.days)
    rewritten = {day for day, only_new in touched.items() if not only_new or len(days.get(day, [])) >= MOST_FOLDERS}
    kept = _read(spark, [folder for day in sorted(rewritten) for folder in days.get(day, [])])
    rows = kept.join(changes.select("stay_id"), "stay_id", "left_anti").select(*STAY_COLUMNS).unionByName(changes.drop("new"))
    for day, path in _written(spark, rows if rewritten else changes.drop("new"), f"{folder}/stays").items():
        days[day] = [path] if day in rewritten else [*days.get(day, []), path]

    before = table.read_open(spark)
    gone = changes.where("not new").select("stay_id")
    still = before.join(gone, "stay_id", "left_anti").select(*STAY_COLUMNS)
    write_table(still.unionByName(changes.where("new and exit_ts is null").drop("new")), f"{folder}/open")
    totals = table.totals
    if totals:
        moved = changes.drop("new").withColumn("sign", F.lit(1)).unionByName(before.join(gone, "stay_id", "left_semi").withColumn("sign", F.lit(-1)))
        both = spark.read.parquet(totals).unionByName(metrics.day_totals(moved, vehicles))
        totals = f"{folder}/totals"
        write_table(metrics.added_totals(both), totals)
    return StayTable(days, f"{folder}/open", totals)


def apply_day(spark: SparkSession, table: StayTable, turns: DataFrame, folder: str) -> StayTable:
    """The table after one more day of :func:`lotflow.operators.gate.day_turns`; it must have its open stays and totals stored.

    One write gives the stays that closed, by entry date, and the stays now open.
    """
    after = gate.apply_turns(turns, table.read_open(spark))
    # Open stays have no date here, so they come to lie in one folder.
    dated = after.withColumn("entry_date", F.when(F.col("exit_ts").isNotNull(), F.to_date("entry_ts")))
    dated.hint("rebalance", "entry_date").write.partitionBy("entry_date").parquet(f"{folder}/stays")
    written = _dated(spark, f"{folder}/stays")
    opened = written.pop(UNDATED, None)
    if not opened:
        write_table(spark.createDataFrame([], STAYS), opened := f"{folder}/open")
    days = dict(table.days)
    for day, path in written.items():
        days[day] = [*days.get(day, []), path]
    crowded = [day for day in written if len(days[day]) > MOST_FOLDERS]
    if crowded:
        closed = _read(spark, [path for day in crowded for path in days[day]]).where("exit_ts is not null")
        days |= {day: [path] for day, path in _written(spark, closed, f"{folder}/merged").items()}

    # Only registered vehicles pass the gate, so no orphan changes. A stay that was open before is taken back as it was.
    rows = spark.read.schema(_CHANGED).parquet(f"{folder}/stays").where("new or exit_ts is not null")
    before = rows.where("not new").withColumns({"exit_ts": F.lit(None).cast("timestamp_ntz"), "fee": F.col("fee_before"), "sign": F.lit(-1)})
    parts = metrics.day_parts(rows.withColumn("sign", F.lit(1)).unionByName(before), F.lit(True))
    totals = f"{folder}/totals"
    write_table(metrics.added_totals(spark.read.schema(metrics.DAY_TOTALS).parquet(table.totals).unionByName(parts)), totals)
    return StayTable(days, opened, totals)
