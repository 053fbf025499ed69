"""Finds damaged turns of conversations and repairs each conversation at the least cost.

A repaired conversation has at most one system turn at its start, then user and
assistant turns in pairs. Each turn is kept, given the other role, or deleted, and
turns with no text may be inserted. The letters of these edits, in order, are the
conversation's audit; of the cheapest audits the one that sorts first counts.

The search goes through the turns once and keeps the best audit for each place in
the pattern. Audits share their beginnings as linked nodes. Two that cost the same
are compared where they part: jumps to earlier nodes and hashes of what they spell
find that place without reading either of them.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotflow.llm.components import settled
from lotflow.llm.digests import frames_of, rows_of
from lotflow.operators import scan

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What keeping a turn that was cut off costs besides.
CUT_OFF = 3

#: Places in the pattern: before any turn, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn leads, by the place before it and its role's first letter.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The role that a new or changed turn takes after each place.
WANTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDS = (START, ASSISTANT)

#: Characters of a text by which turns of one number are ordered.
BEGINNING = 40

_BASE, _PRIME = 1_000_003, 2**61 - 1


class Edit:
    """The last letter of an audit, linked to the audit before it."""

    __slots__ = ("before", "depth", "jump", "letter", "spelled")

    def __init__(self, letter: str = "", before: Edit | None = None):
        self.letter, self.before = letter, before
        if before is None:
            self.depth, self.jump, self.spelled = 0, self, 0
            return
        self.depth = before.depth + 1
        self.spelled = (before.spelled * _BASE + ord(letter)) % _PRIME
        # Jumps double in length where two of equal length meet, so any ancestor is a logarithmic number of steps away.
        near = before.jump
        self.jump = near.jump if before.depth - near.depth == near.depth - near.jump.depth else before

    def at(self, depth: int) -> Edit:
        """The audit's first ``depth`` letters."""
        node = self
        while node.depth > depth:
            node = node.jump if node.jump.depth >= depth else node.before
        return node

    def equals(self, other: Edit) -> bool:
        """Whether two audits of one length are the same; equal hashes are confirmed letter by letter up to a shared node."""
        if self is not other and self.spelled != other.spelled:
            return False
        a, b = self, other
        while a is not b:
            if a.letter != b.letter:
                return False
            a, b = a.before, b.before
        return True

    def sorts_before(self, other: Edit) -> bool:
        """Whether this audit comes first in ASCII order."""
        shorter = min(self.depth, other.depth)
        a, b = self.at(shorter), other.at(shorter)
        if a.equals(b):
            return self.depth < other.depth
        while not a.before.equals(b.before):
            a, b = (a.before, b.before) if a.jump.equals(b.jump) else (a.jump, b.jump)
        return a.letter < b.letter

    def spell(self) -> str:
        letters, node = [], self
        while node.before is not None:
            letters.append(node.letter)
            node = node.before
        return "".join(reversed(letters))


def _offer(best: dict, place: int, cost: int, before: Edit, letter: str) -> bool:
    """Take the audit ``before`` plus ``letter`` as the best for ``place`` if it is."""
    known = best.get(place)
    if known and known[0] < cost:
        return False
    found = Edit(letter, before)
    if known and known[0] == cost and not found.sorts_before(known[1]):
        return False
    best[place] = cost, found
    return True


def _with_inserts(best: dict) -> dict:
    changed = True
    while changed:
        changed = False
        for place, (cost, audit) in list(best.items()):
            changed |= _offer(best, WANTED[place], cost + COSTS[INSERT], audit, INSERT)
    return best


def cheapest_edits(turns, place: int = START, first: bool = True) -> dict[int, tuple[int, str]]:
    """Cost and audit of the cheapest edits that lead from ``place`` to each other place.

    ``turns`` are ``(initial, unusable, cut_off)``: the role's first letter,
    whether the turn must go, and whether its end is missing. Turns may be inserted
    before the first one only if it is the ``first`` of its conversation.
    """
    best = {place: (0, Edit())}
    if first:
        _with_inserts(best)
    for initial, unusable, cut_off in turns:
        then = {}
        for at, (cost, audit) in best.items():
            _offer(then, at, cost + COSTS[DELETE], audit, DELETE)
            if unusable:
                continue
            extra = CUT_OFF if cut_off else 0
            if (at, initial) in FOLLOWS:
                _offer(then, FOLLOWS[at, initial], cost + COSTS[KEEP] + extra, audit, KEEP)
            _offer(then, WANTED[at], cost + COSTS[REROLE] + extra, audit, REROLE)
        best = _with_inserts(then)
    return {at: (cost, audit.spell()) for at, (cost, audit) in best.items()}


def _slice_edits(batches):
    """Every slice's cheapest edits between any two places of the pattern: ``conv_id, slice, begin, finish, cost, audit``."""
    for key, rows in groupby(rows_of(batches), lambda r: r[:2]):
        rows = list(rows)
        first = rows[0][2] == 0
        turns = [r[3:] for r in rows]
        for begin in (START,) if first else range(4):
            for finish, (cost, audit) in cheapest_edits(turns, begin, first).items():
                yield *key, begin, finish, cost, audit


def _joined_edits(batches):
    """The cheapest way through all slices of a conversation: one row a slice, with the total and the whole audit on the first."""
    for (conversation,), rows in groupby(rows_of(batches), lambda r: r[:1]):
        best = {START: (0, "", None)}
        for part, ways in groupby(rows, lambda r: r[1]):
            then = {}
            for _, _, begin, finish, cost, audit in ways:
                if begin in best:
                    so_far, letters, path = best[begin]
                    found = so_far + cost, letters + audit, (path, part, begin, len(letters), letters.count(DELETE), audit)
                    if finish not in then or found[:2] < then[finish][:2]:
                        then[finish] = found
            best = then
        cost, letters, path = min((best[at] for at in ENDS if at in best), key=lambda x: x[:2])
        while path:
            path, part, begin, start, deleted, audit = path
            whole = path is None
            yield conversation, part, begin, start - deleted, audit, cost if whole else 0, letters if whole else None


def _repaired_turns(batches):
    """Turns after their slice's edits; the row with the edits comes before the slice's turns."""
    for (conversation, _), rows in groupby(rows_of(batches), lambda r: r[:2]):
        _, _, audit, begin, place, _, _ = next(rows)
        at = begin
        for letter in audit:
            role, text = ("", "") if letter == INSERT else next(rows)[-2:]
            if letter == DELETE:
                continue
            at = FOLLOWS[at, role[:1]] if letter == KEEP else WANTED[at]
            yield conversation, place, letter, role if letter == KEEP else ROLES[at], text
            place += 1


def _mark(text: Column) -> tuple[Column, Column]:
    """Whether a text has nothing but white space, and whether it stops without a full stop, question or exclamation mark."""
    blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    return blank, ~blank & ~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")


def repair_conversations(turns: DataFrame, slice_rows: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair, and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``, ordered by turn (null first; equal
    numbers by role and the beginning of the text). A null role or text is empty, a null
    ``conv_id`` is left out, further columns are ignored, and an empty table gives
    empty results. A turn without text is blank, one whose role and text occurred
    earlier is a duplicate, one without an end mark is truncated; the first that
    holds counts. The first result has ``conv_id, gaps`` (turn numbers missing
    between the least and the greatest), ``blank, duplicate, truncated, illegal``
    (neighbours whose roles can't follow one another), ``cost`` and ``audit``; the
    second ``conv_id, place, edit, role, text``, without the deleted turns. A
    conversation of more than ``slice_rows`` turns is searched in slices, each for
    every place in the pattern at which it may begin.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    at = F.coalesce(F.col("turn").cast("long"), F.lit(-(2**62)))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", at.alias("_at"), role.alias("role"), text.alias("text"))
    own = {"_begin": F.substring("text", 1, BEGINNING)} | {f"_t{k}": F.xxhash64(F.lit(k), "role", "text") for k in (1, 2)}
    rows = scan.add_slices(rows, ["conv_id"], "_at", slice_rows).withColumns(own)
    order = ["_at", "role", "_begin", "_t1", "_t2"]

    blank, cut_off = _mark(F.col("text"))
    narrow = settled(rows.select("conv_id", scan.SLICE, "turn", *order, F.substring("role", 1, 1).alias("initial"), blank.alias("blank"), cut_off.alias("cut_off")))
    placed = scan.running(narrow, ["conv_id"], order, [scan.Prior("_place", "sum", F.lit(1)), scan.Prior("_prior", "last", F.col("initial"))])
    firsts = placed.groupBy("conv_id", "_t1", "_t2").agg(F.min("_place").alias("_first"))
    judged = placed.join(firsts, ["conv_id", "_t1", "_t2"])
    repeated = ~F.col("blank") & (F.col("_place") > F.col("_first"))
    judged = settled(judged.select("conv_id", scan.SLICE, "_place", "turn", "initial", "_prior", "blank", repeated.alias("duplicate"), (F.col("cut_off") & ~repeated).alias("truncated")))

    flows = F.concat("_prior", "initial").isin("su", "ua", "au")
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = judged.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"), *[F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        F.count_if(F.col("_prior").isNotNull() & ~flows).alias("illegal"),
    )

    facts = judged.select("conv_id", F.col(scan.SLICE).alias("part"), "_place", "initial", (F.col("blank") | F.col("duplicate")).alias("unusable"), "truncated")
    ways = facts.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "_place").mapInPandas(
        lambda b: frames_of(_slice_edits(b), ["conv_id", "part", "begin", "finish", "cost", "audit"]), "conv_id long, part long, begin int, finish int, cost long, audit string"
    )
    # An audit is one value, a letter for each turn, so a conversation's slices meet in one task.
    edits = settled(
        ways.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInPandas(
            lambda b: frames_of(_joined_edits(b), ["conv_id", "part", "begin", "place", "edits", "cost", "audit"]),
            "conv_id long, part long, begin int, place long, edits string, cost long, audit string",
        )
    )
    found = faults.join(edits.where("audit is not null").select("conv_id", "cost", "audit"), "conv_id")

    # Each slice's edits come before its turns, with their first place where a turn has a hash; texts pass one by one.
    texts = rows.select("conv_id", F.col(scan.SLICE).alias("part"), F.lit(None).cast("string").alias("edits"), F.lit(0).alias("begin"), "_at", "_begin", "_t1", "_t2", "role", "text")
    marks = edits.select("conv_id", "part", "edits", "begin", F.lit(-(2**63)).alias("_at"), F.lit("").alias("_begin"), F.col("place").alias("_t1"), F.lit(0).cast("long").alias("_t2"), F.lit("").alias("role"), F.lit("").alias("text"))
    mixed = texts.unionByName(marks).repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", *order)
    mixed = mixed.select("conv_id", "part", "edits", "begin", "_t1", "role", "text")
    repaired = mixed.mapInPandas(lambda b: frames_of(_repaired_turns(b), ["conv_id", "place", "edit", "role", "text"]), "conv_id long, place long, edit string, role string, text string")
    return found, repaired
