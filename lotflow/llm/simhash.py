"""SimHash near-duplicate groups, found by deletion-variant signatures.

Fingerprints within ``distance`` bits differ by at most one bit in one of a few
segments. Every fingerprint is therefore indexed under each segment as it is and
with each single bit blanked; near ones share such a key, and the whole
fingerprint confirms the link.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotflow.llm.components import components, settled, sorted_join

HASH_SEED = 42
#: Fingerprints under one key up to which all pairs are compared. Beyond it,
#: fingerprints are linked through keys that blank two bits of the whole
#: fingerprint, whose members are all near one another, so one link each will do.
CROWDED = 48
#: Index rows that one task makes.
KEYS_A_TASK = 500_000
_BITS = 64
_CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words, as a signed integer.

    A-Z are lower-cased; words are separated by ASCII white space. A shorter
    text is one shingle; a text without words, or null, has fingerprint 0. A bit
    is set when it is set in over half of the shingle hashes, repeats included.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined, size = b" ".join(found), min(words, len(found))
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    stops = np.cumsum(lengths + 1) - 1
    starts = (stops - lengths)[: len(found) - size + 1].tolist()
    digest, stops, ones = xxhash.xxh64_intdigest, stops[size - 1 :].tolist(), np.zeros(_BITS, np.int64)
    for k in range(0, len(starts), _CHUNK):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[k : k + _CHUNK], stops[k : k + _CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def _mask(low: int, width: int) -> int:
    return ((1 << width) - 1) << low


def _signed(value: int) -> int:
    return value - (1 << _BITS) if value >> (_BITS - 1) else value


def near_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``f`` within ``distance`` bits (at most 2).

    Not every near pair is listed, but any two are connected through the links.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    # Two segments: of at most two differing bits, one segment holds at most one.
    half = _BITS // 2
    keys = []
    for low in (0, half):
        segment, rest = _mask(low, half), _mask(half - low, half)
        for blank in (0, *(1 << (low + k) for k in range(half))):
            keys.append((_signed(segment & ~blank), _signed(blank), _signed(rest)))
    # One row per key kind: bits compared, bit blanked, bits left over.
    kinds = F.array(*(F.struct(F.lit(i).alias("kind"), *(F.lit(v).alias(n) for n, v in zip(("kept", "blank", "rest"), key))) for i, key in enumerate(keys)))
    # Each fingerprint grows to one row per key, so few of them go to a task.
    spread = prints.repartition(max(1, -(-prints.count() * len(keys) // KEYS_A_TASK)), "f")
    keyed = spread.select("f", F.explode(kinds).alias("k")).select(
        "f", F.col("k.kind").alias("kind"), F.col("f").bitwiseAND(F.col("k.kept")).alias("key"), F.col("k.blank").alias("blank"), F.col("k.rest").alias("rest")
    )
    sizes = keyed.groupBy("kind", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = settled(sorted_join(keyed, sizes, ["kind", "key"]))

    # The blanked bit must differ, or the pair is found under the unblanked key.
    few = shared.where(F.col("n") <= CROWDED)
    other = few.select("kind", "key", F.col("f").alias("g"))
    differing = F.col("f").bitwiseXOR(F.col("g"))
    pairs = (
        sorted_join(few, other, ["kind", "key"])
        .where((F.col("f") < F.col("g")) & (F.bit_count(differing) <= distance))
        .where(differing.bitwiseAND(F.col("blank")) == F.col("blank"))
        .select(F.col("f").alias("a"), F.col("g").alias("b"))
    )

    # In a crowded key, blank further bits of the rest until any two that still agree are near.
    bits = [_signed(1 << k) for k in range(_BITS)]
    single = F.array(*map(F.lit, bits))
    double = F.array(*(F.lit(a | b) for i, a in enumerate(bits) for b in bits[i + 1 :] if (i < half) == (bits.index(b) < half)))
    blanks = F.when(F.lit(distance == 0), F.array(F.lit(0))).when(
        (F.col("blank") == 0) & F.lit(distance == 2), double
    ).when((F.col("blank") == 0) | F.lit(distance == 2), single).otherwise(F.array(F.lit(0)))
    cliques = (
        shared.where(F.col("n") > CROWDED)
        .withColumn("more", F.explode(F.filter(blanks, lambda b: b.bitwiseAND(F.col("rest")) == b)))
        .select("f", F.col("blank").bitwiseOR(F.col("more")).alias("blank"))
        .select("f", "blank", F.col("f").bitwiseAND(F.bitwise_not("blank")).alias("key"))
        .distinct()
    )
    least = cliques.groupBy("blank", "key").agg(F.min("f").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = sorted_join(cliques, least, ["blank", "key"]).where("f > b").select(F.col("f").alias("a"), "b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: the id, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest id of its group. Documents without words share
    fingerprint 0 and are linked like any other. Rows with a null id keep their
    fingerprint and join their group, whose smallest id ignores them; a group of
    only such rows has a null ``component_id``. Repeated ids give repeated rows.
    """

    @F.pandas_udf(T.LongType())
    def prints_of(texts):
        return texts.map(lambda x: fingerprint(x, words))

    prints = settled(docs.select(F.col(doc_id).alias("id"), prints_of(F.col(text)).alias("f")))
    # Equal fingerprints are one node, whatever their number.
    distinct = prints.groupBy("f").agg(F.min("id").alias("first"))
    roots = components(near_fingerprints(distinct.select("f"), distance), "a", "b")
    grouped = sorted_join(distinct, roots, distinct["f"] == roots["node"], "left").select("f", "first", F.coalesce("root", "f").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = sorted_join(grouped, smallest, "root").select("f", "component_id")
    return sorted_join(prints, labels, "f").select(F.col("id").alias(doc_id), F.col("f").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, with all its columns.

    Rows with a null id are kept, as nothing tells which of them is first.
    """
    later = near_duplicates(docs, doc_id, text, words, distance)
    later = later.where(F.col(doc_id) != F.col("component_id")).select(F.col(doc_id).alias("_later")).distinct()
    return sorted_join(docs, later, docs[doc_id] == later["_later"], "left_anti")
