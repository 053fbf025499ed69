"""The lot's stored tables: creation, the registry migration and partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.sources.dumps import DEFAULT_VEHICLE_TYPE

# The registry as first created; the type column is added by the migration.
VEHICLES_DDL = "vehicle_id BIGINT, plate STRING, model STRING, color STRING, owner STRING"
STAYS_DDL = "stay_id BIGINT, vehicle_id BIGINT, entry_ts TIMESTAMP_NTZ, exit_ts TIMESTAMP_NTZ, fee DECIMAL(18,2), entry_date DATE"


def create_tables(spark: SparkSession, location: str, vehicles: str = "vehicles", stays: str = "stays") -> None:
    """Creates both tables at ``location`` if absent; existing data is untouched.

    The stays table is partitioned by entry date, so period reports read only
    the days they cover.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {vehicles} ({VEHICLES_DDL}) USING parquet LOCATION '{location}/{vehicles}'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {stays} ({STAYS_DDL}) USING parquet PARTITIONED BY (entry_date) "
        f"LOCATION '{location}/{stays}'"
    )


def add_vehicle_type_column(spark: SparkSession, table: str, column: str = "vehicle_type") -> bool:
    """Adds the type column with default 'Carro' to a stored registry in place, if missing.

    Rows written before the column existed read the default. Returns whether
    the column was added; a second run changes nothing.
    """
    if column in spark.table(table).columns:
        return False
    spark.sql(f"ALTER TABLE {table} ADD COLUMN {column} STRING DEFAULT '{DEFAULT_VEHICLE_TYPE}'")
    return True


def write_stays(stays: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes a stays table partitioned by entry date.

    Each date goes to one task, which has further dates if they are small; Spark
    spreads a busy date over several.
    """
    dated = stays.withColumn("entry_date", F.to_date("entry_ts"))
    dated.hint("rebalance", "entry_date").write.mode(mode).partitionBy("entry_date").parquet(path)


def insert_stays(stays: DataFrame, table: str) -> None:
    """Appends stays to a catalog table created by :func:`create_tables`."""
    dated = stays.select("stay_id", "vehicle_id", "entry_ts", "exit_ts", "fee", F.to_date("entry_ts").alias("entry_date"))
    dated.repartitionByRange("entry_date", "stay_id").write.insertInto(table)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes any result as Parquet."""
    df.write.mode(mode).parquet(path)
