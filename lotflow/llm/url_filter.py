"""URL allow and block lists, looked up by hashed host-suffix and path-prefix expressions.

Every URL is expanded into the expressions a rule could be written as: each
suffix of its host joined to each prefix of its path. Rules and expressions
meet in an equality join on a short hash prefix; the full digest then confirms
the match, and the longest matching rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hex digits of a digest used as join key. Eight digits keep the key small;
#: a chance collision is discarded by the full digest.
PREFIX_DIGITS = 8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _part(url: Column, group: int) -> Column:
    # Group 1 is the host, after the first "://"; group 2 the path, without query and fragment.
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: Column) -> Column:
    """The host in lower-case ASCII; empty when the URL is null or has no ``://``."""
    return F.translate(_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; empty when the URL is null or has no ``://``."""
    return _part(url, 2)


def url_rules(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules from ``("example.org/es/", "block")`` pairs: the text up to the first slash is the host."""
    rows = [(*text.partition("/")[::2], verdict) for text, verdict in rules]
    return spark.createDataFrame([(h, "/" + p, v) for h, p, v in rows], "host string, path string, verdict string")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has string columns ``host``, ``path`` and ``verdict``. A rule fits
    its host and every subdomain of it when the URL's path starts with the
    rule's path. Longest means most characters of host and path together; among
    equally long rules the longer host wins, then the verdict that sorts last
    (so ``block`` beats ``allow`` for a rule listed twice).

    Returns ``pages`` with ``host``, ``path``, ``rule`` (null when none fits)
    and ``verdict`` (``default`` when none fits); input columns of those names
    are replaced. Null URLs and URLs without ``://`` have an empty host and
    path. Repeated pages are each judged; empty tables give empty results.
    Rules with a null field are ignored.
    """
    rules = rules.select("host", "path", "verdict").where("host is not null and path is not null and verdict is not null")
    keyed = rules.select(
        F.concat("host", "path").alias("_rule"),
        F.col("verdict").alias("_verdict"),
        F.length("host").alias("_host_length"),
        _digest(F.col("host"), F.col("path")).alias("_digest"),
    ).withColumn("_prefix", F.substring("_digest", 1, PREFIX_DIGITS))

    # Only expressions as deep as some rule can match, so the rule list's distinct
    # label counts and path lengths (a few small integers) bound the expansion.
    shapes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()
    labels = F.array(*map(F.lit, sorted(shapes["labels"]))).cast("array<int>")
    lengths = F.array(*map(F.lit, sorted(shapes["lengths"]))).cast("array<int>")

    # The page's own columns stay apart, so no name of theirs can clash with the ones below.
    located = pages.select(F.struct("*").alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    # Popular addresses are expanded once, not once per page.
    addresses = located.select(F.col("host").alias("_host"), F.col("path").alias("_path")).distinct()
    parts = F.split("_host", r"\.")
    suffixes = F.transform(
        F.filter(labels, lambda n: n <= F.size(parts)),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("_path")), lambda n: F.substring(F.col("_path"), F.lit(1), n))
    expressions = (
        addresses.withColumn("_suffix", F.explode(suffixes))
        .withColumn("_start", F.explode(prefixes))
        .select("_host", "_path", _digest(F.col("_suffix"), F.col("_start")).alias("_full"))
    )
    hits = expressions.join(
        keyed, (F.substring("_full", 1, PREFIX_DIGITS) == keyed["_prefix"]) & (F.col("_full") == keyed["_digest"])
    )
    best = hits.groupBy("_host", "_path").agg(
        F.max(F.struct(F.length("_rule"), "_host_length", "_verdict", "_rule")).alias("_best")
    )
    joined = located.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    judged = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("_best._rule"), "verdict": F.coalesce("_best._verdict", F.lit(default))}
    kept = [F.col("page").getField(name).alias(name) for name in pages.columns if name not in judged]
    return joined.select(*kept, *(column.alias(name) for name, column in judged.items()))
