"""The gate log applied one calendar day at a time, resumable after a stop.

A vehicle's state at a day boundary is its set of open stays. What depends on a day's
events alone is worked out for all days at once (:func:`lotflow.operators.gate.day_turns`),
so each day's batch only joins that with the stays left open by the batch before. It
writes what it touched of the stays table and publishes the result as a release
(see :mod:`lotflow.sources.stay_table`), which also names every finished day with a
digest of all events up to its end. A rerun goes on from the last day whose digest
still holds. Events that arrive late for a finished day change its digest, so that
day and those after it are applied again, from the release before them. The table
then equals applying the whole log at once.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators import gate
from lotflow.sources.releases import folder_names, last_release, new_folder, publish, read_release
from lotflow.sources.stay_table import StayTable, apply_day, store_stays, with_totals


def feed_digests(feed: DataFrame) -> list[tuple[_dt.date, str]]:
    """The calendar days of the feed in order, each with a digest of its events and all before (one row per day reaches the driver)."""
    days = feed.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*feed.columns).cast("decimal(20,0)")).alias("hashes")
    )
    digest, found = "", []
    for row in sorted(days.collect()):
        digest = hashlib.sha256(f"{digest} {row['day']} {row['n']} {row['hashes']}".encode()).hexdigest()
        found.append((row["day"], digest))
    return found


def run_gate_batches(spark: SparkSession, feed: DataFrame, vehicles: DataFrame, history: DataFrame, run_dir: str) -> StayTable:
    """Applies ``feed`` day by day from ``history``, with open stays and day totals kept current; returns the final stays table."""
    number, release = last_release(spark, run_dir)
    if not number:
        folder = new_folder(run_dir)
        table = with_totals(spark, store_stays(spark, history, folder), vehicles, folder)
        release = {"stays": table.content(), "done": {}, "start": 1}
        number = publish(spark, run_dir, release, after=0)
    digests, done = feed_digests(feed), release["done"]
    base, finished = release["start"], 0
    for day, digest in digests:
        if done.get(day.isoformat(), [None])[0] != digest:
            break
        base, finished = done[day.isoformat()][1], finished + 1
    table = StayTable(**read_release(spark, run_dir, base)["stays"])
    if finished == len(digests):
        return table

    done = {day.isoformat(): done[day.isoformat()] for day, _ in digests[:finished]}
    by_day = f"{new_folder(run_dir)}/turns"
    left = feed.where(F.to_date("ts") >= F.lit(digests[finished][0]))
    gate.day_turns(left, vehicles).hint("rebalance", "day").write.partitionBy("day").parquet(by_day)
    busy = set(folder_names(spark, by_day))
    for day, digest in digests[finished:]:
        if (name := f"day={day.isoformat()}") in busy:
            table = apply_day(spark, table, spark.read.schema(gate.TURNS).parquet(f"{by_day}/{name}"), new_folder(run_dir))
        done = done | {day.isoformat(): [digest, number + 1]}
        number = publish(spark, run_dir, {"stays": table.content(), "done": done, "start": release["start"]}, after=number)
    return table
