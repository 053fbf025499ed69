"""Text exports of the registry and the stay history, with broken records kept as they stand.

An export is CSV without header: texts in double quotes with inner quotes
doubled, NULL as nothing at all. Quoted texts may hold commas and line breaks,
so Spark reads each file in one task: export in many files, not in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotflow import schemas
from lotflow.sources import dumps

#: Stands for NULL while a record is read, so that an empty text in quotes stays one.
_NOTHING = "\x00"
_FORMAT = {"multiLine": "true", "escape": '"', "nullValue": _NOTHING, "emptyValue": "", "columnNameOfCorruptRecord": "record"}


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of an export: ``record``, its exact text, ``broken``, and ``row``, its fields.

    A record is broken when it has too few or too many fields, or one that its type can't hold.
    """
    # No record fits a schema without fields of its own, so Spark hands over the text of each.
    whole = spark.read.schema("first string, record string").options(**_FORMAT).csv(path)
    fields = T.StructType([*schema.fields, T.StructField("record", T.StringType())])
    row = F.from_csv("text", fields.simpleString()[len("struct<") : -1].replace(":", " "), _FORMAT)
    found = whole.select(F.coalesce("record", "first").alias("text")).withColumn("row", row)
    return found.select(F.col("text").alias("record"), F.col("row.record").isNotNull().alias("broken"), "row")


def read_vehicle_export(spark: SparkSession, path: str) -> DataFrame:
    """Records of a registry export."""
    return read_records(spark, path, schemas.VEHICLE_DUMP)


def read_stay_export(spark: SparkSession, path: str) -> DataFrame:
    """Records of a stay export."""
    return read_records(spark, path, schemas.STAY_DUMP)


def whole_rows(records: DataFrame) -> DataFrame:
    """The rows of all records that aren't broken, in the layout of the dump."""
    return records.where(~F.col("broken")).select("row.*").drop("record")


def set_aside(vehicles: DataFrame, stays: DataFrame) -> DataFrame:
    """Records that can't be loaded: ``source``, ``record`` and ``reason``.

    ``broken_record`` if the record itself is broken, ``unreadable_time`` for a stay whose times can't be read.
    """
    late = dumps.has_unreadable_time(F.col("row.entrada"), F.col("row.saida"))
    reason = F.when(F.col("broken"), "broken_record")
    found = vehicles.select(F.lit("veiculos").alias("source"), "record", reason.alias("reason")).unionAll(
        stays.select(F.lit("movimentacoes").alias("source"), "record", reason.when(late, "unreadable_time").alias("reason"))
    )
    return found.where("reason is not null")
