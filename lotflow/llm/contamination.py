"""Benchmark decontamination: verbatim benchmark passages found in suffix arrays of the corpus.

Every task sorts the word suffixes of its shard of documents. Each benchmark
suffix is looked up in that order by binary search, which gives all places where
it occurs; overlapping places join up to the longest verbatim matches.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of benchmark text that one index holds. A larger benchmark is
#: searched in several blocks, so what a task keeps in memory stays bounded.
BLOCK_CHARACTERS = 32_000_000
#: Words of one suffix array.
SHARD_WORDS = 2_000_000

_WORD_BYTES = bytes.maketrans(bytes(range(128)), bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)))

FOUND = "n_words long, spans array<struct<start:int,stop:int>>, items array<string>"


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters and digits and of any other characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class PassageIndex:
    """The windows of a block of benchmark items, ready to be searched for in any shard."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window, self.ids, owners = window, {}, {}
        for item, text in items:
            words = split_words(text)
            numbers = [self.ids.setdefault(w, len(self.ids) + 1) for w in words]
            size = min(window, len(words))
            for k in range(len(words) - size + 1 if words else 0):
                owners.setdefault(tuple(numbers[k : k + size]), set()).add(item)
        self.owners = [sorted(x for x in found if x is not None) for found in owners.values()]
        self.lengths = np.array([len(x) for x in owners], np.int64)
        width, top = window, np.iinfo(np.uint32).max
        self.low = self._keys(np.array([(*x, *repeat(0, width - len(x))) for x in owners], ">u4").reshape(-1, width))
        self.high = self._keys(np.array([(*x, *repeat(top, width - len(x))) for x in owners], ">u4").reshape(-1, width))

    def _keys(self, words: np.ndarray) -> np.ndarray:
        # Big-endian word numbers compare as bytes in the order of the word sequences.
        return np.ascontiguousarray(words, ">u4").view(f"S{4 * self.window}").ravel()

    def number(self, words: list[bytes]) -> np.ndarray:
        """Word numbers; 0 stands for a word no item has, which ends every match."""
        return np.fromiter(map(self.ids.get, words, repeat(0)), np.uint32, len(words))

    def search(self, texts: list[np.ndarray]) -> list[tuple[list[tuple[int, int]], list[str]]]:
        """For each numbered text its maximal matched word spans, and the items found in it."""
        gap = np.zeros(self.window, np.uint32)
        words = np.concatenate([x for text in texts for x in (text, gap)])
        starts = np.cumsum([0, *(len(text) + self.window for text in texts)])[:-1]
        found: list[tuple[list[tuple[int, int]], list[str]]] = [([], []) for _ in texts]
        if not len(self.lengths):
            return found
        # A suffix can only match while its words are known, so only such suffixes are sorted.
        stops = np.flatnonzero(words == 0)
        at = np.flatnonzero(words)
        at = at[stops[np.searchsorted(stops, at)] - at >= self.lengths.min()]
        if not len(at):
            return found
        keys = self._keys(np.lib.stride_tricks.sliding_window_view(words, self.window)[at])
        order = np.argsort(keys, kind="stable")
        suffixes, keys = at[order], keys[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        counts = np.maximum(last - first, 0)
        which = np.repeat(np.arange(len(counts)), counts)
        places = suffixes[np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + first[which]]

        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + self.lengths[which], -1)
        covered = np.concatenate([[0], (np.cumsum(edges) > 0).astype(np.int8)])
        turns = np.flatnonzero(np.diff(covered))
        for begin, end in turns.reshape(-1, 2).tolist():
            k = int(np.searchsorted(starts, begin, "right")) - 1
            found[k][0].append((begin - int(starts[k]), end - int(starts[k])))
        pairs = np.unique((np.searchsorted(starts, places, "right") - 1) * len(counts) + which)
        items: dict[int, set[str]] = {}
        for k, owner in zip((pairs // len(counts)).tolist(), (pairs % len(counts)).tolist()):
            items.setdefault(k, set()).update(self.owners[owner])
        for k, names in items.items():
            found[k][1].extend(sorted(names))
        return found


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _searcher(index):
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        held, rows, known = [], [], index.value

        def flush():
            for n, (matched, names) in zip(map(len, held), known.search(held) if held else []):
                rows.append((n, matched, names))
            held.clear()

        size = 0
        for text in texts:
            held.append(known.number(split_words(text)))
            size += len(held[-1])
            if size >= SHARD_WORDS:
                flush()
                size = 0
        flush()
        out = []
        for (n, matched, names), before, named in zip(rows, spans, items):
            earlier = [(s["start"], s["stop"]) for s in before]
            merged = _merge(matched + earlier) if earlier else matched
            out.append((n, [{"start": a, "stop": b} for a, b in merged], sorted({*names, *named})))
        return pd.DataFrame(out, columns=["n_words", "spans", "items"])

    return search


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items`` to ``docs``, replacing columns of those names.

    ``spans`` are the longest runs of words covered by occurrences of benchmark
    windows of ``window`` words (a shorter item is one window), as half-open word
    positions. ``items`` lists the ids, as sorted strings, of the items with an
    occurring window. A null or empty text has no words and no match, and an item
    without words matches nothing. Items without id mark words but are not
    listed; repeated items and documents are treated alike each time.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = characters // BLOCK_CHARACTERS + 1
    empty = F.array().cast("array<struct<start:int,stop:int>>"), F.array().cast("array<string>")
    found = docs.withColumn("_found", F.struct(F.lit(0).cast("long").alias("n_words"), empty[0].alias("spans"), empty[1].alias("items")))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        search = _searcher(spark.sparkContext.broadcast(PassageIndex([tuple(r) for r in rows], window)))
        found = found.withColumn("_found", search(F.col(text), F.col("_found.spans"), F.col("_found.items")))
    return found.withColumns({n: F.col(f"_found.{n}") for n in ("n_words", "spans", "items")}).drop("_found")


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, **columns: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage; the others keep all their columns."""
    matched = find_contamination(docs.withColumn("_row", F.struct("*")), benchmark, window, **columns)
    return matched.where(F.size("spans") == 0).select("_row.*")
