"""Approximate nearest neighbours by p-stable hashing with query-directed probing.

Each table hashes a vector by a few random projections cut into slots of equal
width. A query visits its own bucket and those reached by moving to neighbouring
slots, in order of how likely a near vector lies there. Candidates of all tables
are compared by exact distance and merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.llm.components import settled, sorted_join

#: With these, at least 0.95 of the true ten nearest were found on unit vectors
#: of 64 dimensions with hardly any cluster structure, the hardest case.
TABLES, PROJECTIONS, WIDTH, PROBES = 4, 6, 2.0, 90
#: Vectors or queries of one bucket that are compared as one block.
BLOCK = 2_000
#: Bucketed rows that one task makes; each of them carries its vector.
KEYS_A_TASK = 50_000
#: Vectors that one task compares with queries for which hashing found too few.
COMPARED_AT_ONCE = 20 * BLOCK


class StableHash:
    """Random projections for vectors of ``dimension`` with typical length ``scale``; the same for the same arguments."""

    def __init__(self, dimension: int, scale: float, seed: int = 7):
        random = np.random.default_rng(seed)
        self.directions = random.normal(size=(TABLES, PROJECTIONS, dimension))
        self.width = WIDTH * scale
        self.shifts = random.random((TABLES, PROJECTIONS)) * self.width
        self.mix = random.integers(1, 1 << 62, PROJECTIONS, np.int64) | 1
        # Every way to move at most four projections by one slot, as moves and as costs to add up.
        moves = [()] + [tuple(zip(at, by)) for n in range(1, 5) for at in combinations(range(PROJECTIONS), n) for by in product((0, 1), repeat=n)]
        self.costs = np.zeros((2 * PROJECTIONS, len(moves)))
        self.moves = np.zeros((len(moves), PROJECTIONS), np.int64)
        for k, move in enumerate(moves):
            for at, up in move:
                self.costs[2 * at + up, k], self.moves[k, at] = 1, 2 * up - 1

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Bucket keys, one row per vector with ``probes`` keys of each table, likeliest first."""
        found = []
        for table in range(TABLES):
            place = (vectors @ self.directions[table].T + self.shifts[table]) / self.width
            slot = np.floor(place)
            rest, slot = place - slot, slot.astype(np.int64)
            # A neighbour crosses a slot's edge the less likely, the farther that edge is.
            cost = np.stack([rest**2, (1 - rest) ** 2], axis=2).reshape(len(vectors), -1) @ self.costs
            best = np.argsort(cost, axis=1, kind="stable")[:, :probes]
            with np.errstate(over="ignore"):
                found.append(((slot[:, None, :] + self.moves[best]) * self.mix).sum(axis=2) * TABLES + table)
        return np.concatenate(found, axis=1)


def _hashed(rows: DataFrame, hashing, probes: int) -> DataFrame:
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                part = batch.iloc[k : k + BLOCK]
                keys = hashing.value.buckets(np.stack(part["v"].to_numpy()).astype(np.float64), probes)
                yield part.loc[part.index.repeat(keys.shape[1])].assign(bucket=keys.ravel())[["bucket", "id", "v"]]

    return rows.mapInPandas(keyed, "bucket long, id long, v array<double>")


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Rows of each bucket gathered into blocks of about BLOCK, so a crowded bucket becomes many blocks."""
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = sorted_join(rows, sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    packed = dealt.groupBy("bucket", "part").agg(F.collect_list(F.struct("id", "v")).alias("x"))
    return packed.select("bucket", F.col("x.id").alias(f"{name}_id"), F.flatten("x.v").alias(f"{name}_v"))


def _compared(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each query within every bucket they share."""

    def best(rows: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(rows).drop_duplicates(["query_id", "first"]).sort_values(["query_id", "score", "first"]).groupby("query_id").head(k)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for query_ids, query_data, ids, data in batch[["q_id", "q_v", "v_id", "v_v"]].itertuples(index=False, name=None):
                ids, near = np.asarray(ids), np.asarray(data).reshape(len(ids), -1)
                for query, vector in zip(query_ids, np.asarray(query_data).reshape(len(query_ids), -1)):
                    score = np.sqrt(((near - vector) ** 2).sum(axis=1))
                    order = np.lexsort((ids, score))[:k]
                    made.append((np.full(len(order), query), ids[order], score[order]))
                if len(made) > 50_000:
                    yield best([_frame(made)])
                    made = []
            if made:
                yield best([_frame(made)])

    pairs = sorted_join(_blocks(queries, "q"), _blocks(vectors, "v"), "bucket").drop("bucket")
    return pairs.mapInPandas(compare, "query_id long, first long, score double")


def _frame(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("query_id", "first", "score"), map(np.concatenate, zip(*parts)))))


def _nearest_first(rows: DataFrame, k: int, *order: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every query, by Euclidean distance.

    Both tables have an integer id and a vector. A query's own id is no candidate.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance
    in double precision; equal distances go to the smaller id. Rows take no part
    whose id or vector is null, whose vector is zero or has a null or non-finite
    component, or whose dimension is not the most common one. Ids repeated with
    one vector count once. A query for which hashing finds fewer than ``k``
    candidates is compared with all vectors, so small tables give full results.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        found = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where("id is not null")
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        # Adding zero turns -0.0 into 0.0, so equal vectors are equal rows.
        return found.where(finite & F.exists("v", lambda x: x != 0)).withColumn("v", F.transform("v", lambda x: x + F.lit(0.0)))

    known = usable(vectors)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    shape = known.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n"), F.avg(length).alias("scale")).orderBy(F.desc("n"), "d").first()
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known, asked = known.where(F.size("v") == shape["d"]).distinct(), usable(queries).where(F.size("v") == shape["d"]).distinct()

    # Equal vectors are one candidate. Its k + 1 smallest ids are all that any result can hold.
    ranked = known.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("n") <= k + 1)
    groups = ranked.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    groups = settled(groups.select(F.col("ids")[0].alias("id"), "v", "ids"))
    hashing = spark.sparkContext.broadcast(StableHash(shape["d"], shape["scale"]))
    # A query grows to one row per probe, so few of them go to a task.
    asked = settled(asked)
    asked = asked.repartition(max(1, -(-asked.count() * TABLES * PROBES // KEYS_A_TASK)), "id")
    found = _compared(_hashed(asked, hashing, PROBES), _hashed(groups.select("id", "v"), hashing, 1), k + 1)

    def expanded(rows: DataFrame) -> DataFrame:
        nearest = _nearest_first(rows.dropDuplicates(["query_id", "first"]), k + 1, "score", "first").drop("rank")
        each = sorted_join(nearest, groups.select(F.col("id").alias("first"), "ids"), "first").select("query_id", "score", F.explode("ids").alias("vec_id"))
        return _nearest_first(each.where("vec_id != query_id"), k, "score", "vec_id").select("query_id", "rank", "vec_id", "score")

    result = settled(expanded(found))
    full = result.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = settled(sorted_join(asked, full, "id", "left_anti"))
    if short.isEmpty():
        return result
    # The vectors are dealt into even shares, and such a query visits all of them.
    shares = -(-groups.count() // COMPARED_AT_ONCE)
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("bucket")
    share = F.pmod(F.xxhash64("id"), F.lit(shares)).cast("long").alias("bucket")
    rest = expanded(_compared(short.select(everywhere, "id", "v"), groups.select(share, "id", "v"), k + 1))
    return sorted_join(result, short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(rest)
