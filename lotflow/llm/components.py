"""Connected components of a link table, the checkpoint that ends a long lineage, and joins of growing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.session import work_folder


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder, where it outlives lost executors."""
    spark = frame.sparkSession
    folder = work_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return frame.checkpoint()


def sorted_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """A join of two tables that both grow with the data, by sorting them.

    Spark knows the size of exploded rows and checkpoints only roughly. Left to
    itself it may take a table of gigabytes for a small one and collect it on
    the driver to broadcast it.
    """
    return left.join(right.hint("merge"), on, how)


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the least node it is connected to.

    Returns ``node`` and ``root``, one row per node that has a link to another;
    unlinked nodes and links from a node to itself give no row. Each round every
    node hands its larger neighbours, then its smaller ones, to the least
    neighbour it knows, so long chains shrink fast and a crowded node costs an
    aggregate and a join, both of which Spark can split.
    """
    links = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u > v").distinct()
    links, seen = settled(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = sorted_join(both.where("v > u"), least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = sorted_join(larger, least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = settled(smaller.union(least).distinct())
