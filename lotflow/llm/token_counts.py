"""Token counts of whole texts without encoding them.

Most pieces that a byte-level BPE vocabulary splits a text into are tokens by
themselves. Which vocabulary strings are is proved once: the merges are run on
each string alone, and those that end as one token need no merging ever again.
A text's count is then one for each of these pieces, and only the other pieces
are merged.
"""

from __future__ import annotations

import heapq
import json
import re
from itertools import pairwise

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotflow.llm.byte_bpe import SPLIT_PATTERN

#: The same pattern for texts of ASCII characters only, which the faster standard module splits.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\r0-9A-Za-z]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"""

#: Sizes of merged pieces that a Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 500_000

#: Bytes up to which scanning a piece for its next merge beats keeping a heap.
SHORT_PIECE = 60


def byte_letters() -> list[str]:
    """The character that stands for each byte in a vocabulary file: its own if printable, else the next from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class _Sizes(dict):
    """Tokens per piece: known ones are looked up, others merged and remembered."""

    def __init__(self, counter: TokenCounter):
        super().__init__(dict.fromkeys(counter.whole, 1))
        self.counter, self.most = counter, len(counter.whole) + REMEMBERED_PIECES

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most:
            self.clear()
            self.update(dict.fromkeys(self.counter.whole, 1))
        self[piece] = size = self.counter.merged_size(piece)
        return size


class TokenCounter:
    """Counts the tokens of texts by the settings of one vocabulary file (JSON, byte-level BPE)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        model, split = found["model"], found["pre_tokenizer"] or {}
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if model["type"] != "BPE" or not plain or found["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in found["added_tokens"]):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        #: Strings that are one token wherever they stand, cut out before the text is split.
        self.added = [t["content"] for t in found["added_tokens"]]
        self.letters = byte_letters()
        self.whole = self._whole_tokens(model["vocab"])
        self._prepare()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._prepare()

    def _prepare(self) -> None:
        self._split, self._split_ascii = regex.compile(SPLIT_PATTERN), re.compile(ASCII_PATTERN)
        self._added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self._sizes = _Sizes(self)

    def _whole_tokens(self, vocabulary) -> set[str]:
        """The vocabulary's strings that merge to one token when they stand alone."""
        bytes_of = {letter: b for b, letter in enumerate(self.letters)}
        found = set()
        for token in vocabulary:
            try:
                text = bytes(map(bytes_of.__getitem__, token)).decode()
            except (KeyError, UnicodeDecodeError):
                continue  # Not text by itself, so no piece of a text equals it.
            if self.merged_size(text) == 1:
                found.add(text)
        return found

    def merged_size(self, piece: str) -> int:
        """Tokens left when the merges have run on a piece: the lowest rank first, from the left among equals."""
        parts = list(map(self.letters.__getitem__, piece.encode()))
        if len(parts) > SHORT_PIECE:
            return self._long_size(parts)
        get, never = self.ranks.get, len(self.ranks)
        ranks = [get(pair, never) for pair in pairwise(parts)]
        while ranks and (least := min(ranks)) < never:
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = get((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = get((parts[at], parts[at + 1]), never)
        return len(parts)

    def _long_size(self, parts: list[str]) -> int:
        """The same merges with a heap, so that time grows little faster than the piece."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank_of, left = self.ranks.get, len(parts)
        waiting = [(rank, at, *pair) for at, pair in enumerate(pairwise(parts)) if (rank := rank_of(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, at, first, second = heapq.heappop(waiting)
            other = after[at]
            # Entries of neighbours that have merged since then are out of date.
            if parts[at] != first or other >= len(parts) or parts[other] != second:
                continue
            parts[at], parts[other], left = first + second, None, left - 1
            after[at] = after[other]
            if after[at] < len(parts):
                before[after[at]] = at
            for start in (before[at], at):
                if start >= 0 and after[start] < len(parts):
                    pair = parts[start], parts[after[start]]
                    if (rank := rank_of(pair)) is not None:
                        heapq.heappush(waiting, (rank, start, *pair))
        return left

    def count(self, text: str) -> int:
        """Tokens of a whole text, added tokens included where their strings occur in it."""
        split = self._split_ascii if text.isascii() else self._split
        spans = self._added.split(text) if self._added else [text]
        return len(spans) - 1 + sum(sum(map(self._sizes.__getitem__, split.findall(span))) for span in spans)


def count_tokens(docs: DataFrame, counter: TokenCounter, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add ``count``, the number of tokens of each whole text, replacing a column of that name.

    A null or empty text has none. Every row is counted by itself, so repeated
    rows, extra columns and empty tables need no special care.
    """
    # A vocabulary is a fixed file of a few megabytes, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    @F.pandas_udf(T.LongType())
    def counted(texts):
        return texts.map(lambda x: shared.value.count(x) if x else 0).astype("int64")

    return docs.withColumn(count, counted(F.col(text)))
