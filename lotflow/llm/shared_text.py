"""Finding the stretches of text that a corpus holds more than once.

A stretch of ``length`` symbols (bytes or words) is a window. Its anchor is the
smallest hash among the half-length blocks inside it, so equal windows have equal
anchors wherever they start, and neighbouring windows mostly share one. Windows
can repeat only where their anchor does. That needs a few bytes per half window
to be shuffled, and leaves a small part of the corpus to compare exactly.

Exact copies of a text are one text here; ``t``, a hash of the text, names it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.llm.components import settled

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(count: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < count:
        size = 1 << count.bit_length()
        _powers = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)])) for base in (_BASE, _INVERSE))
    return _powers


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


_BYTE_SYMBOLS = _mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r")).astype(np.int8)


def _hashes(symbols: np.ndarray, starts, stops) -> np.ndarray:
    power, inverse = _powers_to(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * power[: len(symbols)], out=sums[1:])
    return _mixed((sums[stops] - sums[starts]) * inverse[: len(symbols)][starts])


def rolling(symbols: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` symbols."""
    if len(symbols) < size:
        return np.zeros(0, np.uint64)
    return _hashes(symbols, slice(0, len(symbols) - size + 1), slice(size, None))


def byte_symbols(text: str) -> np.ndarray:
    """One 64-bit symbol for each UTF-8 byte."""
    return _BYTE_SYMBOLS[np.frombuffer(text.encode(), np.uint8)]


def word_symbols(text: str) -> np.ndarray:
    """One 64-bit symbol for each word, words being separated by ASCII white space."""
    data = np.frombuffer(text.encode(), np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=1, append=1))
    return _hashes(_BYTE_SYMBOLS[data], edges[::2], edges[1::2])


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest of every ``size`` neighbouring values, by doubling."""
    reach = 1
    while reach * 2 <= size:
        values, reach = best(values[:-reach], values[reach:]), reach * 2
    rest = size - reach
    return best(values[:-rest], values[rest:]) if rest else values


def window_anchors(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the window at every start, and the hash of every block that is an anchor.

    Both are signed integers. A block that occurs at several places counts at each.
    """
    blocks, size = rolling(symbols, length // 2).view(np.int64), length - length // 2 + 1
    if len(blocks) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    anchors = _sliding(np.minimum, blocks, size)
    reached = _sliding(np.maximum, np.pad(anchors, size - 1, constant_values=np.iinfo(np.int64).min), size)
    return anchors, blocks[blocks == reached]


def anchor_runs(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of every run of neighbouring windows with one anchor."""
    turns = np.flatnonzero(np.diff(anchors)) + 1
    return np.concatenate([[0], turns])[: len(anchors)], np.concatenate([turns, [len(anchors)]])[: len(turns) + (len(anchors) > 0)]


class SharedText:
    """The texts of a corpus, and for each the anchors that occur elsewhere too."""

    def __init__(self, docs: DataFrame, doc_id: str, text: str, symbols: Callable[[str], np.ndarray], length: int):
        self.symbols, self.length = symbols, length
        self.texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("t")).where(
            "id is not null and text is not null"
        )

        def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                found = [window_anchors(symbols(x), length)[1] for x in rows["text"]]
                yield pd.DataFrame({"id": rows["id"], "t": rows["t"], "anchors": found})

        kind = dict(self.texts.dtypes)["id"]
        seen = settled(self.texts.mapInPandas(anchored, f"id {kind}, t long, anchors array<long>"))
        #: ``t``, the first id with this text, and the number of its copies.
        self.copies = seen.groupBy("t").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        first = seen.join(self.copies, "t").where("id = first").select("t", "id", F.explode("anchors").alias("a")).alias("x")
        # Rows repeated with their id would count a text twice, which only adds windows to compare.
        often = first.groupBy("a").agg(F.count("*").alias("n")).where("n > 1")
        self.anchors = first.join(often, "a").groupBy("t", "id").agg(F.collect_set(F.struct("a", "n")).alias("shared"))

    def windows(self, emit: Callable[..., Iterator[tuple]], schema: str, crowded: tuple[int, float] = (0, float("inf"))) -> DataFrame:
        """Rows that ``emit(id, t, text, symbols, anchors, wanted)`` yields for the first copy of every text.

        ``wanted`` marks the windows whose anchor occurs more than ``crowded[0]``
        and at most ``crowded[1]`` times in the corpus.
        """
        symbols, length, (above, most) = self.symbols, self.length, crowded

        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names = [x.split()[0] for x in schema.split(", ")]
            for rows in batches:
                made, held = [], 0
                for doc, t, text, shared in zip(rows["id"], rows["t"], rows["text"], rows["shared"]):
                    keys = np.array([x["a"] for x in shared if above < x["n"] <= most], np.int64)
                    if len(keys):
                        units = symbols(text)
                        anchors, _ = window_anchors(units, length)
                        frame = emit(doc, t, text, units, anchors, np.isin(anchors, keys))
                        made.append(frame)
                        held += len(frame)
                    if held > 500_000:
                        yield pd.concat(made)[names]
                        made, held = [], 0
                if made:
                    yield pd.concat(made)[names]

        joined = self.texts.join(self.anchors.withColumnRenamed("id", "own"), "t").where("id = own")
        return joined.select("id", "t", "text", "shared").mapInPandas(found, schema)


def covered(count: int, starts, length: int) -> np.ndarray:
    """Which of ``count`` symbols lie in a window of ``length`` at one of ``starts``."""
    edges = np.zeros(count + length + 1, np.int64)
    starts = np.asarray(starts, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges)[:count] > 0
