"""Language identification of whole and mixed-language texts.

The script of a word narrows the languages it can be in; character trigrams
score it in each of those. A Viterbi pass over the words, with a penalty for
switching, then labels the spans of a text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Training documents per language, about.
MAX_DOCUMENTS = 5_000
MAX_LANGUAGES = 200
#: What a change of language costs, in nats of word score.
SWITCH_PENALTY = 15.0
#: Share of a language's letters from which a script counts as its own.
OWN_SCRIPT = 0.01
UNDETERMINED = "und"

_BUCKETS = 1 << 16
_SLICE = 2_000_000


@cache
def _letters() -> tuple[np.ndarray, np.ndarray, list[str]]:
    """For every code point its script (0 for anything but a letter) and its lower case; the scripts' names."""
    names, script, lower = {"": 0}, np.zeros(0x110000, np.uint8), np.arange(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            # Unicode names begin with the script: LATIN SMALL LETTER A, CYRILLIC CAPITAL LETTER BE.
            name = unicodedata.name(letter, "OTHER").split()[0]
            script[code] = names.setdefault(name if len(names) < 255 else "OTHER", min(len(names), 255))
            if len(letter.lower()) == 1:
                lower[code] = ord(letter.lower())
    return script, lower, list(names)


class _Words:
    """The words (runs of letters) of some texts, with the trigram bucket of every letter."""

    def __init__(self, texts: list[str]):
        script, lower, _ = _letters()
        codes = np.frombuffer("\n".join(texts).encode("utf-32-le"), np.uint32)
        self.scripts = script[codes]
        edges = np.flatnonzero(np.diff(self.scripts > 0, prepend=False, append=False))
        self.starts, self.stops = edges[::2], edges[1::2]
        letters = np.pad(np.where(self.scripts > 0, lower[codes], 0), 1).astype(np.uint64)
        grams = (letters[:-2] * np.uint64(0x1F123BB5) ^ letters[1:-1] * np.uint64(0x9E3779B1) ^ letters[2:] * np.uint64(0x85EBCA77)) * np.uint64(0xD6E8FEB86659FD93)
        self.grams = (grams >> np.uint64(48)).astype(np.int32)
        offsets = np.cumsum([0, *(len(x) + 1 for x in texts)])
        self.offsets = offsets
        self.first = np.searchsorted(self.starts, offsets)


class LanguageModel:
    """Trigram log-probabilities of each language and the scripts it is written in."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        smooth = grams + 0.1
        self.table = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32).copy()
        own = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1) >= OWN_SCRIPT
        # Where no language owns a script, all stay candidates.
        self.barred = np.where(own | ~own.any(axis=0), 0, -1e6).T.astype(np.float32)

    def label(self, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
        """Language, its share of the letters, and labelled spans (character positions) of every text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0, []) for _ in texts]
        words = _Words(texts)
        if not len(words.starts):
            return [(UNDETERMINED, 0.0, []) for _ in texts]
        bounds = np.stack([words.starts, words.stops], axis=1).ravel()
        if bounds[-1] == len(words.grams):
            bounds = bounds[:-1]
        scores = np.stack([np.add.reduceat(self.table[words.grams, k], bounds)[::2] for k in range(len(self.languages))], axis=1)
        path = self._decode(scores + self.barred[words.scripts[words.starts]], words.first)
        sizes, found = words.stops - words.starts, []
        for k, offset in enumerate(words.offsets[:-1].tolist()):
            a, b = int(words.first[k]), int(words.first[k + 1])
            if a == b:
                found.append((UNDETERMINED, 0.0, []))
                continue
            letters = np.bincount(path[a:b], sizes[a:b], len(self.languages))
            turns = np.concatenate([[a], np.flatnonzero(np.diff(path[a:b])) + a + 1, [b]]).tolist()
            spans = [
                {"start": int(words.starts[i]) - offset, "stop": int(words.stops[j - 1]) - offset, "lang": self.languages[path[i]]}
                for i, j in zip(turns, turns[1:])
            ]
            best = int(letters.argmax())
            found.append((self.languages[best], float(letters[best] / letters.sum()), spans))
        return found

    @staticmethod
    def _decode(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best language of every word. All texts take their n-th word in the same step."""
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        starts, active = first[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")
        came = np.zeros(scores.shape, np.uint8)
        own = np.arange(scores.shape[1], dtype=np.uint8)
        state = scores[starts[: active[0]]].astype(np.float64)
        last = np.zeros(len(order), np.int64)
        for step in range(1, len(active)):
            n = active[step]
            if n < len(state):
                last[n : len(state)] = state[n:].argmax(axis=1)
                state = state[:n]
            at, top = starts[:n] + step, state.max(axis=1, keepdims=True) - SWITCH_PENALTY
            came[at] = np.where(state >= top, own, state.argmax(axis=1)[:, None])
            state = np.maximum(state, top) + scores[at]
        last[: len(state)] = state.argmax(axis=1)
        path = np.zeros(len(scores), np.int64)
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            at = starts[:n] + step
            path[at] = last[:n]
            last[:n] = came[at, last[:n]]
        return path


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn every language that ``lang`` names from about MAX_DOCUMENTS of its texts, picked by a hash of the text.

    Rows with a null text or language teach nothing. Of more than MAX_LANGUAGES
    languages the most frequent are learned.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES)
    shares = sizes.select("lang", (F.lit(1_000_000.0) * MAX_DOCUMENTS / F.col("count")).alias("share"))
    sample = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams: dict[str, np.ndarray] = {}
        for rows in batches:
            for name, own in rows.groupby("lang")["text"]:
                total = grams.setdefault(name, np.zeros(_BUCKETS + 256, np.int64))
                for part in _slices(own.tolist()):
                    words = _Words(part)
                    letters = words.scripts > 0
                    total[:_BUCKETS] += np.bincount(words.grams[letters], minlength=_BUCKETS)
                    total[_BUCKETS:] += np.bincount(words.scripts[letters], minlength=256)
        for name, total in grams.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "slot": seen, "n": total[seen]})

    rows = sample.mapInPandas(counted, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.zeros((len(languages), _BUCKETS + 256))
    table[np.searchsorted(languages, rows["lang"]) if languages else [], rows["slot"]] = rows["n"]
    return LanguageModel(languages, table[:, :_BUCKETS], table[:, _BUCKETS:])


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for value in texts:
        part.append(value)
        size += len(value)
        if size >= _SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, replacing columns of those names.

    ``lang_pred`` is the language of most letters and ``score`` its share of them;
    equal shares go to the name that sorts first. ``spans`` are the stretches of
    one language. A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, spans array<struct<start:int,stop:int,lang:string>>")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        rows = [row for part in _slices([x or "" for x in texts]) for row in shared.value.label(part)]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "spans"])

    found = docs.withColumn("_language", labelled(F.col(text)))
    return found.withColumns({n: F.col(f"_language.{n}") for n in ("lang_pred", "score", "spans")}).drop("_language")
