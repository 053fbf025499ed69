"""Removing passages that an earlier document already holds, word for word.

Blocks of half a passage serve as anchors. Every rolling window of a text is
probed for the block it is indexed under; where an indexed block occurs again,
the hit is extended to all the passage windows around it, and those that an
earlier document holds are joined to maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.llm.shared_text import SharedText, covered, rolling, word_symbols


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 50) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` to ``docs``, replacing columns of those names.

    A word is removed when it lies in a window of ``words`` words that also
    starts in a document with a smaller id. ``kept`` joins the other words by one
    space. Windows are judged on the input, and compared by 64-bit hashes. Words are
    separated by ASCII white space. A null text has no words. Rows with a null id
    are left whole and no other row is compared with them; rows that repeat an id
    do not count as earlier than one another.
    """
    shared = SharedText(docs, doc_id, text, word_symbols, words)
    kind = dict(shared.texts.dtypes)["id"]

    def emit(doc, t, _, units, __, wanted):
        starts = np.flatnonzero(wanted)
        return pd.DataFrame({"w": rolling(units, words)[starts].view(np.int64), "id": doc, "t": t, "start": starts.astype(np.int32)})

    windows = shared.windows(emit, f"w long, id {kind}, t long, start int")
    earliest = windows.groupBy("w").agg(F.min("id").alias("earliest"))
    hits = windows.join(earliest, "w").where("earliest < id").groupBy("t").agg(F.collect_list("start").alias("starts"))
    known = shared.copies.join(hits, "t", "left")

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series, later: pd.Series) -> pd.DataFrame:
        rows = []
        for value, found, whole in zip(texts, starts, later):
            parts = (value or "").encode().split()
            if whole and len(parts) >= words:
                rows.append((len(parts), len(parts), ""))
                continue
            gone = covered(len(parts), found, words) if found is not None and len(found) else np.zeros(len(parts), bool)
            rows.append((len(parts), int(gone.sum()), b" ".join(p for p, x in zip(parts, gone.tolist()) if not x).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    keyed = docs.withColumn("_t", F.when(F.col(doc_id).isNotNull(), F.xxhash64(text)))
    joined = keyed.join(known, (keyed["_t"] == known["t"]) & keyed[text].isNotNull(), "left")
    # A later copy of a whole text repeats every window of it.
    found = joined.withColumn("_cut", cut(keyed[text], known["starts"], F.coalesce(keyed[doc_id] > known["first"], F.lit(False))))
    return _with_columns(docs, found, "_cut", ["n_words", "n_removed", "kept"])


def _with_columns(docs: DataFrame, found: DataFrame, struct: str, names: list[str]) -> DataFrame:
    """The columns of ``docs`` out of a join with helper columns, then the fields of ``struct``."""
    return found.select(*(docs[c] for c in docs.columns if c not in names), *(F.col(f"{struct}.{n}").alias(n) for n in names))
