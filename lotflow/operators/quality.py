"""Data checks on the stays table and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.text import upper_text
from lotflow.functions.times import epoch_micros
from lotflow.operators import scan


def orphan_stays(stay_dump: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Dump rows whose vehicle is not in the registry, readable or not, as stored."""
    reg = vehicles.select(F.col("vehicle_id").alias("veiculo_id"))
    return stay_dump.join(reg, "veiculo_id", "left_anti").select(
        F.col("id").alias("stay_id"), F.col("veiculo_id").alias("vehicle_id"), "entrada", "saida", "valor_pago"
    )


def stay_invariant_check(stays: DataFrame, slice_rows: int = scan.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Stays that break the lot's rules, one row per stay and problem.

    ``exit_before_entry``; ``fee_without_exit``; ``exit_without_fee``;
    ``second_open_stay`` (open while the vehicle has an open stay with a lower
    id); ``overlaps_previous`` (the vehicle's previous stay, by entry then id,
    is open or exits after this entry). The previous stay comes from the
    sliced scan, so a busy vehicle is not one task.
    """
    rows = stays.select("stay_id", "vehicle_id", "entry_ts", "exit_ts", "fee")
    simple = rows.select(
        "stay_id",
        "vehicle_id",
        F.array_compact(
            F.array(
                F.when(F.col("exit_ts") < F.col("entry_ts"), F.lit("exit_before_entry")),
                F.when(F.col("exit_ts").isNull() & F.col("fee").isNotNull(), F.lit("fee_without_exit")),
                F.when(F.col("exit_ts").isNotNull() & F.col("fee").isNull(), F.lit("exit_without_fee")),
            )
        ).alias("_p"),
    ).select("stay_id", "vehicle_id", F.explode("_p").alias("problem"))

    open_ = rows.filter(F.col("exit_ts").isNull())
    first_open = open_.groupBy("vehicle_id").agg(F.min("stay_id").alias("_first"))
    second = (
        open_.join(first_open, "vehicle_id")
        .filter(F.col("stay_id") > F.col("_first"))
        .select("stay_id", "vehicle_id", F.lit("second_open_stay").alias("problem"))
    )

    keyed = rows.select("*", epoch_micros(F.col("entry_ts")).alias("_pos"))
    sliced = scan.add_slices(keyed, ["vehicle_id"], "_pos", slice_rows)
    prev = F.struct(F.col("exit_ts").alias("x"), F.col("exit_ts").isNull().alias("open"))
    scanned = scan.running(sliced, ["vehicle_id"], ["entry_ts", "stay_id"], [scan.Prior("_prev", "last", prev)])
    overlap = scanned.filter(
        F.col("_prev").isNotNull() & (F.col("_prev.open") | (F.col("_prev.x") > F.col("entry_ts")))
    ).select("stay_id", "vehicle_id", F.lit("overlaps_previous").alias("problem"))
    return simple.unionByName(second).unionByName(overlap)


def plate_case_conflicts(vehicles: DataFrame) -> DataFrame:
    """Registry plates that differ only in letter case, grouped by the upper-cased plate."""
    grouped = vehicles.groupBy(upper_text(F.col("plate")).alias("upper_plate")).agg(
        F.count(F.lit(1)).alias("vehicles"), F.sort_array(F.collect_list("vehicle_id")).alias("ids")
    )
    return grouped.filter(F.col("vehicles") > F.lit(1))
