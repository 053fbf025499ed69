"""Slices of a heavy key, and running values across them."""

import random
from itertools import accumulate
from operator import xor

from pyspark.sql import functions as F

from lotflow.operators import scan


def test_one_far_off_position_leaves_slices_even(spark):
    # A year of seconds for one key, and one reading far in the future.
    rows = spark.range(10_000).select(F.lit("a").alias("k"), F.when(F.col("id") == 0, F.lit(4_102_444_800)).otherwise(F.col("id")).alias("at"))
    sliced = scan.add_slices(rows.union(spark.sql("select 'b', 5L")), ["k"], "at", slice_rows=1_000)
    sizes = {(r["k"], r[scan.SLICE]): r["count"] for r in sliced.groupBy("k", scan.SLICE).count().collect()}
    assert sizes.pop(("b", 0)) == 1
    assert len(sizes) == 10 and max(sizes.values()) < 1_100


def test_running_values_over_clustered_slices(spark):
    pick = random.Random(3)
    rows = [("a", int(pick.paretovariate(0.3)) % 10**9, n, pick.getrandbits(40)) for n in range(600)]
    frame = spark.createDataFrame(rows, "k string, at long, n long, v long")
    priors = [scan.Prior("total", "sum", F.col("v")), scan.Prior("mixed", "xor", F.col("v")), scan.Prior("top", "max", F.col("v")), scan.Prior("latest", "last", F.col("v"))]
    found = scan.running(scan.add_slices(frame, ["k"], "at", 50), ["k"], ["at", "n"], priors)
    assert found.select(scan.SLICE).distinct().count() > 5
    values = [r[3] for r in sorted(rows, key=lambda r: r[1:3])]
    got = [(r["total"], r["mixed"], r["top"], r["latest"]) for r in sorted(found.collect(), key=lambda r: (r["at"], r["n"]))]
    before = [None, *values[:-1]]
    assert got == list(zip(accumulate([0, *values[:-1]]), accumulate([0, *values[:-1]], xor), [None, *accumulate(values[:-1], max)], before))
