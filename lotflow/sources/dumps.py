"""Readers for the registry dump, the stay dump, the gate feed and the request forms.

Every reader takes a path and an explicit schema, so a scan never infers types
and only the columns a job uses are read. Loading turns the dumps' Portuguese
layout and text times into the ``vehicles`` and ``stays`` tables; rows whose
times cannot be read go to a quarantine rather than into the stays table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotflow import schemas
from lotflow.functions.money import round_cents
from lotflow.functions.times import parse_clock_text

DEFAULT_VEHICLE_TYPE = "Carro"


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)


def dump_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Column names a dump actually has (Parquet footers or a CSV header)."""
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path).columns


def read_vehicle_dump(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The registry dump with its own column names.

    A dump from before the type column existed is read without ``tipo``, so
    :func:`add_vehicle_type` can tell it apart from a dump with NULL types.
    """
    if "tipo" in dump_columns(spark, path, fmt):
        return _read(spark, path, schemas.VEHICLE_DUMP, fmt)
    old = T.StructType([f for f in schemas.VEHICLE_DUMP.fields if f.name != "tipo"])
    return _read(spark, path, old, fmt)


def read_stay_dump(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stay dump with text times, as stored."""
    return _read(spark, path, schemas.STAY_DUMP, fmt)


def read_gate_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw gate feed, redeliveries included."""
    return _read(spark, path, schemas.GATE_FEED, fmt)


def read_vehicle_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Registration or edit requests, fields as typed."""
    return _read(spark, path, schemas.VEHICLE_REQUESTS, fmt)


def read_plate_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Delete requests: a sequence number and a plate as typed."""
    return _read(spark, path, schemas.PLATE_REQUESTS, fmt)


def add_vehicle_type(vehicles: DataFrame, column: str = "vehicle_type") -> DataFrame:
    """Adds the type column with 'Carro' on every row when it is missing.

    A frame that has the column is returned unchanged, NULL and odd types kept,
    so running it twice equals running it once.
    """
    if column in vehicles.columns:
        return vehicles
    return vehicles.withColumn(column, F.lit(DEFAULT_VEHICLE_TYPE))


def load_vehicle_registry(dump: DataFrame) -> DataFrame:
    """The ``vehicles`` table from a registry dump; values kept exactly as stored."""
    dump = add_vehicle_type(dump, "tipo")
    return dump.select(
        F.col("id").alias("vehicle_id"),
        F.col("placa").alias("plate"),
        F.col("modelo").alias("model"),
        F.col("cor").alias("color"),
        F.col("proprietario").alias("owner"),
        F.col("tipo").alias("vehicle_type"),
    )


def _parsed(dump: DataFrame) -> DataFrame:
    return dump.select(
        "*",
        parse_clock_text(F.col("entrada")).alias("_entry_ts"),
        parse_clock_text(F.col("saida")).alias("_exit_ts"),
    )


def has_unreadable_time(entry: Column, exit_: Column) -> Column:
    """Whether a stay's entry text is no readable time, or its exit text is present and is none."""
    return parse_clock_text(entry).isNull() | (exit_.isNotNull() & parse_clock_text(exit_).isNull())


def _readable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("_entry_ts").isNotNull() & (F.col("saida").isNull() | F.col("_exit_ts").isNotNull()))


def load_stay_history(dump: DataFrame) -> DataFrame:
    """The ``stays`` table from a stay dump: readable rows only.

    A row is readable when ``entrada`` is a readable time and ``saida`` is NULL
    or readable. Orphan stays, open stays, exits before entries and negative
    fees are kept as they are; the fee is taken at cents.
    """
    return _readable(_parsed(dump)).select(
        F.col("id").alias("stay_id"),
        F.col("veiculo_id").alias("vehicle_id"),
        F.col("_entry_ts").alias("entry_ts"),
        F.col("_exit_ts").alias("exit_ts"),
        round_cents(F.col("valor_pago")).alias("fee"),
    )


def quarantine_stay_dump(dump: DataFrame) -> DataFrame:
    """Stay dump rows whose times cannot be read, with the reason.

    ``bad_entry`` when ``entrada`` is unreadable, else ``bad_exit`` when a
    present ``saida`` is unreadable. Empty text is unreadable.
    """
    parsed = _parsed(dump)
    bad_entry = F.col("_entry_ts").isNull()
    bad_exit = F.col("saida").isNotNull() & F.col("_exit_ts").isNull()
    return parsed.filter(bad_entry | bad_exit).select(
        F.col("id").alias("stay_id"),
        F.col("veiculo_id").alias("vehicle_id"),
        "entrada",
        "saida",
        F.when(bad_entry, F.lit("bad_entry")).otherwise(F.lit("bad_exit")).alias("reason"),
    )


def stay_dump_entering(dump: DataFrame, first, last) -> DataFrame:
    """Dump rows whose entry text falls in ``[first, last]`` by its date prefix.

    A readable time text starts with its 'yyyy-MM-dd' date, so comparing the
    raw text with the bounds selects the same readable rows as comparing the
    parsed times, and the comparison reaches the Parquet scan as a filter.
    Unreadable rows that pass are removed when the times are parsed.
    """
    import datetime as _dt

    nxt = last + _dt.timedelta(days=1)
    return dump.filter((F.col("entrada") >= F.lit(first.isoformat())) & (F.col("entrada") < F.lit(nxt.isoformat())))
