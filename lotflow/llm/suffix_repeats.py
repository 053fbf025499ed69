"""Removing long byte strings that a corpus repeats, by suffix order and first and last places.

Suffixes that can match are cut to the string length and sorted together, so
equal strings form a run. A string has an earlier copy if its place is not the
first of its run, and a later copy if it is not the last. How far a match goes
on beyond the string length makes no difference to what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.llm.block_repeats import _with_columns
from lotflow.llm.shared_text import SharedText, anchor_runs, byte_symbols, rolling

#: Places of one anchor whose suffixes one task sorts. Strings at more common
#: anchors are matched by their hash, one row each, which Spark can spread.
CROWDED = 400


def matches(contexts: list[bytes], places: list[tuple], length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each context, which of its ``length``-byte strings occur earlier and which later in another place.

    ``places`` orders the contexts; a string's place is that of its context and
    then its offset. The sorted strings are the suffix array cut to ``length``.
    """
    copies: dict[bytes, list[int]] = {}
    for k, context in enumerate(contexts):
        copies.setdefault(context, []).append(k)
    found = [(np.zeros(len(c) - length + 1, bool), np.zeros(len(c) - length + 1, bool)) for c in contexts]
    first = {context: min(same, key=places.__getitem__) for context, same in copies.items()}
    last = {context: max(same, key=places.__getitem__) for context, same in copies.items()}
    for context, same in copies.items():
        for k in same:
            found[k][0][:] = places[k] > places[first[context]]
            found[k][1][:] = places[k] < places[last[context]]
    own = [(context, at) for context in copies for at in range(len(context) - length + 1)]
    suffixes = [context[at : at + length] for context, at in own]
    if len(set(suffixes)) < len(suffixes):
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        for _, run in groupby(order, key=suffixes.__getitem__):
            run = list(run)
            if len(run) > 1:
                least = min((places[first[own[i][0]]], own[i][1]) for i in run)
                most = max((places[last[own[i][0]]], own[i][1]) for i in run)
                for i in run:
                    context, at = own[i]
                    for k in copies[context]:
                        found[k][0][at] |= (places[k], at) > least
                        found[k][1][at] |= (places[k], at) < most
    return found


def repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400, keep: str = "first") -> DataFrame:
    """Add ``n_bytes``, ``spans`` and ``kept`` to ``docs``, replacing columns of those names.

    Texts are taken as UTF-8 bytes. A byte is removed when it lies in a string of
    ``length`` bytes that also starts elsewhere, in the same text or another: with
    ``keep="first"`` only when it starts earlier (in a document with a smaller id,
    or before in the same text), with ``keep="none"`` wherever it starts. ``spans``
    are the removed runs as half-open byte positions, ``kept`` the bytes that stay.
    Strings are judged on the input. A null text has no bytes. Rows with a null id
    are left whole and no other row is compared with them; of rows that repeat both
    id and text, each counts as a copy, none as earlier.
    """
    if keep not in ("first", "none"):
        raise ValueError("keep must be 'first' or 'none'")
    shared = SharedText(docs, doc_id, text, byte_symbols, length)
    kind = dict(shared.texts.dtypes)["id"]

    def contexts_of(doc, t, value, _, anchors, wanted):
        data, (starts, stops) = value.encode(), anchor_runs(anchors)
        runs = [(a, b) for a, b in zip(starts.tolist(), stops.tolist()) if wanted[a]]
        return pd.DataFrame(
            [(int(anchors[a]), doc, t, a, data[a : b - 1 + length]) for a, b in runs], columns=["a", "id", "t", "start", "context"]
        )

    def sort_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        made = []
        for _, group in groupby(rows, key=lambda row: row[0]):
            group = list(group)
            found = matches([bytes(x[4]) for x in group], [(x[1], x[2], x[3]) for x in group], length)
            for (_, _, t, start, _), (earlier, later) in zip(group, found):
                gone = earlier if keep == "first" else earlier | later
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                made += [(t, start + a, start + b - 1 + length) for a, b in edges.reshape(-1, 2).tolist()]
            if len(made) > 100_000:
                yield pd.DataFrame(made, columns=["t", "start", "stop"])
                made = []
        yield pd.DataFrame(made, columns=["t", "start", "stop"])

    contexts = shared.windows(contexts_of, f"a long, id {kind}, t long, start int, context binary", (0, CROWDED))
    sorted_out = contexts.repartition("a").sortWithinPartitions("a").mapInPandas(sort_suffixes, "t long, start int, stop int")

    def hashes_of(doc, t, _, units, __, wanted):
        starts = np.flatnonzero(wanted)
        return pd.DataFrame({"w": rolling(units, length)[starts].view(np.int64), "id": doc, "t": t, "start": starts.astype(np.int32)})

    common = shared.windows(hashes_of, f"w long, id {kind}, t long, start int", (CROWDED, float("inf")))
    place = F.struct("id", "t", "start")
    known = common.groupBy("w").agg(F.min(place).alias("least"), F.max(place).alias("most"))
    repeated = F.col("least") < place if keep == "first" else F.col("least") < F.col("most")
    matched = common.join(known, "w").where(repeated).select("t", "start", (F.col("start") + length).alias("stop"))

    # Spans that touch or overlap become one; a text's spans are no more than its windows.
    in_text = Window.partitionBy("t").orderBy("start", "stop")
    reach = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = sorted_out.union(matched).withColumn("apart", F.when(reach >= F.col("start"), 0).otherwise(1))
    runs = apart.withColumn("run", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0))).groupBy("t", "run")
    runs = runs.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    known = shared.copies.join(runs.groupBy("t").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("found")), "t", "left")

    keyed = docs.withColumn("_t", F.when(F.col(doc_id).isNotNull(), F.xxhash64(text)))
    joined = keyed.join(known, (keyed["_t"] == known["t"]) & keyed[text].isNotNull(), "left")
    copied = keyed[doc_id] > known["first"] if keep == "first" else known["copies"] > 1
    data = F.coalesce(keyed[text].cast("binary"), F.lit(b""))
    size = F.octet_length(data)
    nothing = F.array().cast("array<struct<start:int,stop:int>>")
    whole = F.array(F.struct(F.lit(0).alias("start"), size.alias("stop")))
    spans = F.when(F.coalesce(copied, F.lit(False)) & (size >= length), whole).otherwise(F.coalesce(known["found"], nothing))
    # What stays lies between the end of one span and the start of the next.
    stays = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.transform(spans, lambda x: x["stop"])).alias("start"),
        F.concat(F.transform(spans, lambda x: x["start"]), F.array(size)).alias("stop"),
    )
    kept = F.aggregate(stays, F.lit(b""), lambda done, x: F.concat(done, F.substring(data, x["start"] + 1, x["stop"] - x["start"])))
    kept = F.when(F.size(spans) == 0, data).otherwise(kept)
    found = joined.withColumn("_cut", F.struct(size.cast("long").alias("n_bytes"), spans.alias("spans"), kept.alias("kept")))
    return _with_columns(docs, found, "_cut", ["n_bytes", "spans", "kept"])
