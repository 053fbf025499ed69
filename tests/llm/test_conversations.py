"""Token counts, the conversation trie and conversation repair, against plain versions."""

import hashlib
import os
import random
from collections import defaultdict
from itertools import product

import pytest
from tokenizers import Tokenizer

from lotflow.llm import conversation_repair as repair
from lotflow.llm import digests
from lotflow.llm.token_counts import TokenCounter, count_tokens

TURNS = "conv_id long, turn int, role string, text string, depth string"


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter, known, pick = TokenCounter(path), Tokenizer.from_file(path), random.Random(1)
    parts = [*"ab'st  \n\t\x1c\x85é中1²<|", "<|endoftext|>", "the", "ing", "😀", "\x00"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 60))) for _ in range(3000)] + ["x" * 50_000, "the " * 20_000, "é" * 61, "", None]
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, n_tokens string")
    for row in count_tokens(docs, counter).collect():
        assert row["n_tokens"] == len(known.encode(row["text"] or "", add_special_tokens=False).ids)
    assert count_tokens(docs.limit(0), counter).count() == 0
    # A string that merges can't reach is counted by its parts.
    assert all(counter.merged_size(w) == 1 for w in pick.sample(sorted(counter.whole), 200))


def least_audit(turns):
    """The cheapest audit of a few turns, by trying every sequence of edits with at most two inserts between turns."""
    found = []
    inserts = ["", "I", "II"]
    for letters in product("KRD", repeat=len(turns)):
        for gaps in product(inserts, repeat=len(turns) + 1):
            audit = gaps[0] + "".join(a + b for a, b in zip(letters, gaps[1:]))
            left, last, cost = iter(turns), "", 0
            for letter in audit:
                wanted = "a" if last == "u" else "u"
                if letter == "I":
                    last, cost = wanted, cost + 3
                    continue
                role, unusable, cut_off = next(left)
                if letter == "D":
                    cost += 4
                elif unusable or letter == "K" and role not in ({"": "su"}.get(last) or wanted):
                    break
                else:
                    last, cost = (role if letter == "K" else wanted), cost + 3 * (letter == "R") + 3 * cut_off
            else:
                if last in ("", "a"):
                    found.append((cost, audit))
    return min(found)


def test_cheapest_edits_sort_first():
    pick = random.Random(4)
    for _ in range(60):
        turns = [(pick.choice("suat"), pick.random() < 0.2, pick.random() < 0.2) for _ in range(pick.randint(0, 4))]
        best = repair.cheapest_edits(turns)
        assert min(best[at] for at in repair.ENDS if at in best) == least_audit(turns)


def test_equal_hashes_are_confirmed(monkeypatch):
    monkeypatch.setattr(repair, "_PRIME", 2)  # Nearly all audits hash alike.
    pick = random.Random(6)
    for _ in range(300):
        a, b = ("".join(pick.choices("DI", k=pick.randint(0, 12))) for _ in range(2))
        nodes = []
        for word in (a, b):
            node = repair.Edit()
            for letter in word:
                node = repair.Edit(letter, node)
            nodes.append(node)
            assert node.spell() == word and node.at(len(word) // 2).spell() == word[: len(word) // 2]
        assert nodes[0].sorts_before(nodes[1]) == (a < b)


def test_slices_of_a_long_conversation_repair_alike(spark):
    pick = random.Random(8)
    # Made-up damage: blank, repeated, cut-off and wrongly attributed turns.
    rows = [(c, t, pick.choice(["user", "assistant", "system", None]), pick.choice(["Yes.", "No", "", f"t{t}!", " \t"]), "-") for c in range(4) for t in range(70)]
    frame = spark.createDataFrame([*rows, (9, None, "user", None, "-"), (None, 1, "user", "x", "-")], TURNS)
    results = [tuple(sorted(map(tuple, part.collect())) for part in repair.repair_conversations(frame, slice_rows)) for slice_rows in (100_000, 15)]
    assert results[0] == results[1]
    found, turns = results[0]
    assert [r[0] for r in found] == [0, 1, 2, 3, 9] and found[-1][1:] == (0, 1, 0, 0, 0, 4, "D")
    for c in range(4):
        roles = "".join(r[3][0] for r in turns if r[0] == c)
        assert roles.removeprefix("s").replace("ua", "") == ""
        assert [r[1] for r in turns if r[0] == c] == list(range(len(roles)))
    assert all(part.count() == 0 for part in repair.repair_conversations(frame.limit(0)))


def test_digests_of_lists_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(digests, "CHUNK", 50)
    rows = [(k, d, n, f"v{n}" if n % 3 else "") for k, d, size in [(1, 0, 500), (1, 1, 1), (2, 0, 3), (3, 0, 40), (4, 4, 1)] for n in range(size)]
    found = digests.ordered_digests(spark.createDataFrame(rows, "k long, d long, n long, v string").repartition(7), ["k", "d"], "n", "v", ",").collect()
    wanted = defaultdict(list)
    for k, d, _, v in rows:
        wanted[k, d].append(v)
    assert {(r["k"], r["d"]): r["sha256"] for r in found} == {k: hashlib.sha256(",".join(v).encode()).hexdigest() for k, v in wanted.items()}
    assert len(found) == len(wanted)
