"""Running values over ordered rows of a key, without putting a hot key in one task.

Entry and exit rules, registry requests and the feed's lateness all depend on
what came *before* a row in some order: how many exits a vehicle had, the kind
of its previous event, the latest time delivered so far. A plain window
partitioned by the key computes these, but sends every row of a key to one
task, and one service vehicle may carry a third of the feed.

:func:`running` splits each heavy key into slices of consecutive positions,
computes the values inside each (key, slice) with a window, aggregates each
slice into one summary row, scans the few summary rows of a key in order, and
adds each slice's carried-in value back to its rows. Light keys form a single
slice. The result equals the plain window exactly; only the work is spread.

Slices follow the rows: a key with more than ``slice_rows`` rows is cut at the
quantiles of its positions, so clustered times or one event far off leave the
slices even. Without a key, :func:`in_slices` cuts the global order into even
ranges.

The rows are read twice, for the values and for the slice summaries: pass a
stored table when they are costly to compute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotflow.session import materialized

# Rows above which a key is split into slices; also the target slice size.
DEFAULT_SLICE_ROWS = 1_000_000

# Most slices of one key; a key with more rows than these hold gets larger slices.
MAX_SLICES = 256

SLICE = "_slice"
BOUNDS = "_bounds"


@dataclass(frozen=True)
class Prior:
    """A value computed from the rows of the same key that come before a row.

    ``how`` is ``'sum'`` or ``'xor'`` (of ``value`` over earlier rows, 0 if none),
    ``'max'`` (largest earlier ``value``, NULL if none) or ``'last'`` (the
    latest earlier non-NULL ``value``, NULL if none).
    """

    name: str
    how: str
    value: Column


def heavy_keys(df: DataFrame, keys: list[str], slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame | None:
    """Keys with more than ``slice_rows`` rows and their number of rows ``_n``; None if there are no such keys."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if (sizes.agg(F.max("_n")).first()[0] or 0) <= slice_rows:
        return None
    return materialized(sizes.filter(F.col("_n") > F.lit(slice_rows)), "heavy_keys")


def slice_bounds(df: DataFrame, keys: list[str], position: str, slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Keys with more than ``slice_rows`` rows, with the ascending positions at which their slices begin.

    At most ``rows / slice_rows`` keys qualify, so the result stays small. Only
    their rows are sketched for quantiles, and only if there are such keys.
    """
    heavy = heavy_keys(df, keys, slice_rows)
    if heavy is None:
        return df.sparkSession.createDataFrame([], T.StructType([*df.select(*keys).schema, T.StructField(BOUNDS, T.ArrayType(T.LongType()))]))
    steps = [k / MAX_SLICES for k in range(1, MAX_SLICES)]
    cuts = df.join(heavy, keys).groupBy(*keys).agg(
        F.first("_n").alias("_n"), F.percentile_approx(F.col(position).cast("long"), steps, 40 * MAX_SLICES).alias("_cuts")
    )
    slices = F.least(F.ceil(F.col("_n") / F.lit(slice_rows)), F.lit(MAX_SLICES))

    def wanted(_, k):
        return F.floor((k + 1) * slices / MAX_SLICES) > F.floor(k * slices / MAX_SLICES)

    return materialized(cuts.select(*keys, F.array_distinct(F.filter("_cuts", wanted)).alias(BOUNDS)), "slice_bounds")


def slice_of(position: Column, bounds: Column) -> Column:
    """Slice number of a position: 0 for light keys (no bounds)."""
    return F.coalesce(F.size(F.filter(bounds, lambda start: start <= position)), F.lit(0)).cast("long")


def add_slices(df: DataFrame, keys: list[str], position: str, slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Adds the slice column, measuring key sizes on ``df`` itself."""
    bounds = slice_bounds(df, keys, position, slice_rows)
    return df.join(bounds, keys, "left").withColumn(SLICE, slice_of(F.col(position), F.col(BOUNDS))).drop(BOUNDS)


def in_slices(df: DataFrame, order: list[str]) -> DataFrame:
    """The rows of one global order with a slice column: the ranges of about equal size that Spark sorts them into.

    The ranges follow the sampled rows, so clustered or far-off values leave
    them even. They are stored, since a second sort could cut them elsewhere.
    """
    ranged = df.repartitionByRange(*[F.col(c) for c in order])
    return materialized(ranged.withColumn(SLICE, F.spark_partition_id().cast("long")), "slices")


def running(df: DataFrame, keys: list[str], order: list[str], priors: list[Prior], key_table: DataFrame | None = None) -> DataFrame:
    """Adds each :class:`Prior` as a column; ``df`` must carry the slice column.

    Slices must follow the order: a row in a lower slice comes earlier. Columns
    of ``key_table`` (one row per key) are attached to every row of the key on
    the way; they travel with the per-slice summary, so the row-level data is
    never joined on the bare, possibly skewed, key.
    """
    local_keys = [*keys, SLICE]
    before = Window.partitionBy(*local_keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    order_struct = F.struct(*[F.col(c) for c in order])

    local_cols = []
    summary_aggs = []
    for p in priors:
        if p.how == "sum":
            local_cols.append(F.sum(p.value).over(before).alias(f"_l_{p.name}"))
            summary_aggs.append(F.sum(p.value).alias(f"_s_{p.name}"))
        elif p.how == "xor":
            local_cols.append(F.bit_xor(p.value).over(before).alias(f"_l_{p.name}"))
            summary_aggs.append(F.bit_xor(p.value).alias(f"_s_{p.name}"))
        elif p.how == "max":
            local_cols.append(F.max(p.value).over(before).alias(f"_l_{p.name}"))
            summary_aggs.append(F.max(p.value).alias(f"_s_{p.name}"))
        elif p.how == "last":
            local_cols.append(F.last(p.value, ignorenulls=True).over(before).alias(f"_l_{p.name}"))
            summary_aggs.append(F.max_by(p.value, F.when(p.value.isNotNull(), order_struct)).alias(f"_s_{p.name}"))
        else:
            raise ValueError(f"unknown running value {p.how!r}")
    # Hash the rows on (key, slice), even if an earlier join left them hashed on the key.
    rows = df.repartition(*[F.col(k) for k in local_keys]).select("*", *local_cols)

    # Aggregated before it is shuffled, so only the summary rows move here.
    summary = df.groupBy(*local_keys).agg(*summary_aggs)
    # Few rows per key here: one per slice. With no key this is one small partition.
    by_key = Window.partitionBy(*keys) if keys else Window
    earlier_slices = by_key.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for p in priors:
        s = F.col(f"_s_{p.name}")
        if p.how == "sum":
            carried.append(F.sum(s).over(earlier_slices).alias(f"_c_{p.name}"))
        elif p.how == "xor":
            carried.append(F.bit_xor(s).over(earlier_slices).alias(f"_c_{p.name}"))
        elif p.how == "max":
            carried.append(F.max(s).over(earlier_slices).alias(f"_c_{p.name}"))
        else:
            carried.append(F.last(s, ignorenulls=True).over(earlier_slices).alias(f"_c_{p.name}"))
    summary = summary.select(*local_keys, *carried)
    if key_table is not None:
        summary = summary.join(key_table.hint("merge"), keys, "left")

    # Summaries grow with the number of keys: sorted, none is collected on the driver to be broadcast.
    out = rows.join(summary.hint("merge"), local_keys, "left")
    finals = []
    for p in priors:
        lo, ca = F.col(f"_l_{p.name}"), F.col(f"_c_{p.name}")
        if p.how == "sum":
            finals.append((F.coalesce(lo, F.lit(0)) + F.coalesce(ca, F.lit(0))).alias(p.name))
        elif p.how == "xor":
            finals.append(F.coalesce(lo, F.lit(0)).bitwiseXOR(F.coalesce(ca, F.lit(0))).alias(p.name))
        elif p.how == "max":
            finals.append(F.greatest(lo, ca).alias(p.name))
        else:
            finals.append(F.coalesce(lo, ca).alias(p.name))
    drop = [f"_l_{p.name}" for p in priors] + [f"_c_{p.name}" for p in priors]
    return out.select("*", *finals).drop(*drop)
