"""Digests of long ordered lists, such as all lines of a conversation."""

from __future__ import annotations

import hashlib
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.llm.components import settled

#: Characters of a list that are joined before they move on.
CHUNK = 1_000_000


def rows_of(batches):
    """The rows of a task's batches as tuples, one at a time."""
    return chain.from_iterable(zip(*(b[c].tolist() for c in b.columns)) for b in batches)


def frames_of(rows, columns: list[str], size: int = 10_000):
    """Tuples as data frames of at most ``size`` rows and about :data:`CHUNK` characters."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(x) for x in row if isinstance(x, str))
        if len(held) >= size or length >= CHUNK:
            yield pd.DataFrame(held, columns=columns)
            held, length = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def ordered_digests(lists: DataFrame, keys: list[str], order: str, value: str, separator: str) -> DataFrame:
    """Hex SHA-256 of every key's texts in order, joined by ``separator``: ``keys`` and ``sha256``.

    ``keys`` and ``order`` are whole numbers without nulls, and ``lists`` is read
    twice. The rows are sorted into even ranges, where a list that lies within one
    range is hashed at once. Only lists at an edge of a range go on, joined to long
    pieces, so even a list with most of the rows reaches its last task as few rows
    that pass one by one.
    """
    width = len(keys)
    names = [f"k{n}" for n in range(width)]

    def joined(rows):
        held, length, start = [], 0, None
        for row in rows:
            start = start or row[: width + 1]
            held.append(row[-1])
            length += len(row[-1]) + 1
            if length >= CHUNK:
                yield *start, separator.join(held), None
                held, length, start = [], 0, None
        if held:
            yield *start, separator.join(held), None

    def pieces(batches):
        waiting, partial = None, False
        for number, (_, rows) in enumerate(groupby(rows_of(batches), lambda r: r[:width])):
            if waiting:
                yield waiting if partial else (*waiting[:-2], None, hashlib.sha256(waiting[-2].encode()).hexdigest())
            # The first and the last list of a range may go on in the next one.
            waiting, partial = None, number == 0
            for piece in joined(rows):
                if waiting:
                    yield waiting
                    partial = True
                waiting = piece
        if waiting:
            yield waiting

    def rest(batches):
        for key, rows in groupby(rows_of(batches), lambda r: r[:width]):
            digest = hashlib.sha256(next(rows)[-1].encode())
            for row in rows:
                digest.update((separator + row[-1]).encode())
            yield *key, digest.hexdigest()

    typed = ", ".join(f"{n} long" for n in names)
    rows = lists.select(*[F.col(k).cast("long").alias(n) for k, n in zip(keys, names)], F.col(order).cast("long").alias("at"), F.col(value).alias("v"))
    ranges = rows.repartitionByRange(*names, "at").sortWithinPartitions(*names, "at")
    parts = settled(ranges.mapInPandas(lambda b: frames_of(pieces(b), [*names, "at", "piece", "sha256"]), f"{typed}, at long, piece string, sha256 string"))
    left = parts.where("piece is not null").select(*names, "at", "piece").repartition(*names).sortWithinPartitions(*names, "at")
    hashed = left.mapInPandas(lambda b: frames_of(rest(b), [*names, "sha256"]), f"{typed}, sha256 string")
    return parts.where("sha256 is not null").select(*names, "sha256").union(hashed).toDF(*keys, "sha256")
