"""Byte-level BPE encoding and decoding by dynamic programming over byte prefixes.

The last token of the encoding of every byte prefix is unique. Storing it per
prefix gives the whole encoding by walking back from the end, makes appending
bytes exact (earlier entries never change), and limits the work after an edit
to the bytes near it.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Callable, Hashable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Splits text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces, and as many pairs of neighbours, that a Python worker remembers since it last let older ones go.
REMEMBERED = 250_000


class Remembered(dict):
    """Results of ``work``, worked out once and kept for as long as they are asked for.

    When ``most`` results are held they become the older ones, and those not
    asked for until the next time this happens are forgotten.
    """

    def __init__(self, work: Callable[[Hashable], object], most: int):
        super().__init__()
        self.work, self.most, self.older = work, most, {}

    def __missing__(self, key):
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        found = self.older.get(key)
        self[key] = found = self.work(key) if found is None else found
        return found


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: base64 bytes and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes and decodes with one vocabulary of byte strings and their merge ranks.

    A smaller number of ``remembered`` results saves memory and costs time.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED):
        self.ranks, self.pattern, self.remembered = ranks, pattern, remembered
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._prepare()

    def __getstate__(self):
        return self.ranks, self.pattern, self.remembered, self._halves

    def __setstate__(self, state):
        self.ranks, self.pattern, self.remembered, self._halves = state
        self._prepare()

    def _prepare(self) -> None:
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._split = regex.compile(self.pattern)
        # Tokens that merges can reach; any other stands only for a piece that equals it.
        self._usable = {token: rank for token, rank in self.ranks.items() if self._reachable(rank)}
        sizes = defaultdict(set)
        for token in self._usable:
            sizes[token[-2:]].add(len(token))
        # Token lengths to try at a prefix, by the prefix's last two bytes.
        self._sizes = {end: sorted(found | {1}) for end, found in sizes.items()}
        self._apart = Remembered(lambda pair: self._seam_merge(*pair) == float("inf"), self.remembered)
        self._pieces = Remembered(lambda piece: array("i", self.encode_piece(piece.encode())).tobytes(), self.remembered)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one edge of ``token`` while it is merged, each with the rank of the merge that ends it."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            halves = self._merged_from(token)
            if not halves:
                return found
            token, until = halves[side], token

    def _seam_merge(self, left: int, right: int) -> float:
        """Rank of the first merge that joins the two neighbours across their seam; infinite if they stay apart."""
        first = float("inf")
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.ranks.get(self.tokens[a] + self.tokens[b], first)
                # Equal merges run from the left, so the seam wins a tie against the right neighbour only.
                if rank < first and rank < a_until and rank <= b_until:
                    first = rank
        return first

    def _merged_from(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for single bytes and tokens no merge reaches."""
        if token not in self._halves:
            text, found = self.tokens[token], None
            for cut in range(1, len(text)):
                left, right = self.ranks.get(text[:cut]), self.ranks.get(text[cut:])
                if left is not None and right is not None and self._reachable(left) and self._reachable(right):
                    if self._seam_merge(left, right) == token:
                        found = left, right
                        break
            self._halves[token] = found
        return self._halves[token]

    def _reachable(self, token: int) -> bool:
        return len(self.tokens[token]) == 1 or self._merged_from(token) is not None

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Fill ``last`` up to the length of ``data``: entry i is the last token of the encoding of ``data[:i + 1]``.

        Entries already there are kept, so appending bytes costs only those bytes.
        """
        token_of, sizes_of, apart = self._usable.get, self._sizes.get, self._apart
        for end in range(len(last) + 1, len(data) + 1):
            token = token_of(data[:end])
            if token is None:
                for size in sizes_of(data[end - 2 : end], (1,)):
                    if size < end:
                        token = token_of(data[end - size : end])
                        if token is not None and apart[last[end - size - 1], token]:
                            break
                else:
                    raise ValueError("no token of the vocabulary can end here")
            last.append(token)
        return last

    def edit(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:stop]`` and bring the stored last tokens up to date.

        Work stops as soon as as many consecutive entries as the longest token
        has bytes agree with the old ones: from there on nothing can differ.
        """
        changed, longest = data[:start] + new + data[stop:], max(map(len, self.ranks))
        fresh, shift, same = last[:start], len(changed) - len(data), 0
        while len(fresh) < len(changed):
            self.extend(changed[: len(fresh) + 1], fresh)
            old = len(fresh) - 1 - shift
            same = same + 1 if old >= stop and last[old] == fresh[-1] else 0
            if same >= longest:
                return changed, fresh + last[old + 1 :]
        return changed, fresh

    def walk(self, data: bytes, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes spell."""
        found, end = [], len(data)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[found[-1]])
        return found[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        """Encode one piece; a piece that is itself a token is that token."""
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.walk(data, self.extend(data, []))

    def encode(self, text: str) -> np.ndarray:
        """Encode a text, every match of the split pattern by itself."""
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self._split.findall(text))), np.int32)

    def decode(self, ids) -> bytes:
        """The bytes of a sequence of token ids."""
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", tokens: str = "tokens", remembered: int = REMEMBERED, decoded: str | None = None
) -> DataFrame:
    """Add ``tokens``, the ids of each whole text, replacing a column of that name.

    A null or empty text has no ids. Rows are independent of one another, so
    repeated rows, extra columns and empty tables need no special care. See :class:`BytePairEncoder` for ``remembered``.
    A column named by ``decoded`` gets the bytes that the ids spell. :func:`decode_tokens` on
    the result gives the same, but Spark then encodes every text once for each of the two columns.
    """
    # A vocabulary is a fixed file of a few megabytes, whatever the corpus.
    encoder = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks, remembered=remembered))
    fields = [T.StructField("tokens", T.ArrayType(T.IntegerType()))] + [T.StructField("decoded", T.BinaryType())] * (decoded is not None)

    @F.arrow_udf(T.StructType(fields))
    def encode(texts):
        # One text at a time is a Python object; the others stay in Arrow's memory.
        found = [encoder.value.encode(x.as_py() or "") for x in texts]
        stops = np.cumsum([0, *map(len, found)], dtype=np.int32)
        columns = [pa.ListArray.from_arrays(stops, np.concatenate([np.zeros(0, np.int32), *found]))]
        if decoded is not None:
            columns.append(pa.array([encoder.value.decode(ids.tolist()) for ids in found], pa.binary()))
        return pa.StructArray.from_arrays(columns, [field.name for field in fields])

    encoded = encode(F.col(text))
    return docs.withColumns({tokens: encoded["tokens"]} | ({decoded: encoded["decoded"]} if decoded is not None else {}))


def decode_tokens(docs: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens", data: str = "decoded") -> DataFrame:
    """Add ``data``, the bytes that ``tokens`` spell (empty for null), replacing a column of that name."""
    # Decoding needs the vocabulary alone, not what an encoder holds beside it.
    bytes_of = docs.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.arrow_udf(T.BinaryType())
    def decode(ids):
        return pa.array([b"".join(map(bytes_of.value.__getitem__, x.as_py() or ())) for x in ids], pa.binary())

    return docs.withColumn(data, decode(F.col(tokens)))


def ids_digest(tokens: Column) -> Column:
    """Hex SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(tokens.cast("array<string>"), ","), 256)
