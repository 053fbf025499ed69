"""Operators that compare documents with one another, against brute-force versions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotflow.llm import neighbours, simhash, suffix_repeats
from lotflow.llm.block_repeats import repeated_passages
from lotflow.llm.contamination import decontaminate, find_contamination, split_words
from lotflow.llm.neighbours import nearest_neighbours
from lotflow.llm.toxicity import fit_toxicity, score_toxicity


def made_up_texts(seed, count=60):
    """Random texts that share passages, with copies, a repetitive text, an empty and a null one."""
    pick = random.Random(seed)
    words = [f"w{k}é" for k in range(300)]
    shared = [" ".join(pick.choices(words, k=pick.randint(5, 60))) for _ in range(6)]
    texts = [" \n".join(pick.choice(shared) if pick.random() < 0.4 else " ".join(pick.choices(words, k=20)) for _ in range(pick.randint(1, 6))) for _ in range(count)]
    return [*texts, *texts[:5], "la " * 200, "", None, " \t", None]


def test_passages_of_earlier_documents(spark):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(k, x, 7, k) for k, x in enumerate(texts)] + [(None, texts[0], 7, -1)], "doc_id long, text string, t int, start int")
    words, first = 20, {}
    split = [(x or "").encode().split() for x in texts]
    for k, own in enumerate(split):
        for at in range(len(own) - words + 1):
            first.setdefault(tuple(own[at : at + words]), k)
    found = {r["start"]: r for r in repeated_passages(docs, words=words).collect()}
    assert len(found) == len(texts) + 1 and found[-1]["n_removed"] == 0 and found[0]["t"] == 7
    for k, own in enumerate(split):
        gone = {i for at in range(len(own) - words + 1) if first[tuple(own[at : at + words])] < k for i in range(at, at + words)}
        assert found[k]["n_removed"] == len(gone)
        assert found[k]["kept"] == b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
    assert repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("keep", ["first", "none"])
@pytest.mark.parametrize("crowded", [suffix_repeats.CROWDED, 2])
def test_strings_that_occur_twice(spark, monkeypatch, keep, crowded):
    monkeypatch.setattr(suffix_repeats, "CROWDED", crowded)
    texts, length = made_up_texts(2), 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(x or "").encode() for x in texts]
    places = {}
    for k, own in enumerate(data):
        for at in range(len(own) - length + 1):
            places.setdefault(own[at : at + length], []).append((k, at))
    found = {r["doc_id"]: r for r in suffix_repeats.repeated_strings(docs, length=length, keep=keep).collect()}
    assert len(found) == len(texts)
    for k, own in enumerate(data):
        gone = np.zeros(len(own), bool)
        for at in range(len(own) - length + 1):
            same = places[own[at : at + length]]
            gone[at : at + length] |= len(same) > 1 and (keep == "none" or same[0] != (k, at))
        assert bytes(found[k]["kept"]) == bytes(np.frombuffer(own, np.uint8)[~gone])
        assert sum(s["stop"] - s["start"] for s in found[k]["spans"]) == gone.sum()


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 1])
@pytest.mark.parametrize("distance", [1, 2])
def test_groups_of_near_fingerprints(spark, monkeypatch, crowded, distance):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    pick = random.Random(crowded)
    prints = [pick.getrandbits(64) for _ in range(20)]
    for _ in range(150):
        near = pick.choice(prints)
        for _ in range(pick.randint(0, 3)):
            near ^= 1 << pick.randrange(64)
        prints.append(near)
    prints = list(dict.fromkeys(prints))
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    links = simhash.near_fingerprints(spark.createDataFrame([(x,) for x in signed], "f long"), distance)
    roots = {r["node"]: r["root"] for r in simhash.components(links, "a", "b").collect()}
    groups = {x: {x} for x in signed}
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance and groups[signed[i]] is not groups[signed[j]]:
                merged = groups[signed[i]] | groups[signed[j]]
                groups |= {x: merged for x in merged}
    assert all(roots.get(x, x) == min(groups[x]) for x in signed)


def test_near_duplicates_never_pass_through_one_machine(spark, capsys):
    prints = spark.range(5).select(F.col("id").alias("f"))
    simhash.near_fingerprints(prints).explain()
    docs = spark.createDataFrame([(1, "a text"), (2, "another one")], "doc_id long, text string")
    simhash.near_duplicates(docs).explain()
    simhash.drop_near_duplicates(docs).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(3, text), (2, text.upper()), (5, text + " more"), (9, "quite another text"), (8, None), (7, ""), (None, text), (3, text)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, f int")
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found if r["doc_id"] != 5) == Counter([(3, 2), (3, 2), (2, 2), (9, 9), (8, 7), (7, 7), (None, 2)])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {2, 7, 9, None} <= {r["doc_id"] for r in kept.collect()} <= {2, 5, 7, 9, None}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_passages(spark):
    pick = random.Random(4)
    words = [f"v{k}" for k in range(40)]
    items = [("a", " ".join(pick.choices(words, k=15))), ("b", "Short, item"), ("b", " ".join(pick.choices(words, k=12))), (None, "no id here"), ("c", None), ("d", "!?")]
    texts = [" ".join(pick.choices(words + [items[0][1], items[2][1].upper(), "short item", "no-id here"], k=30)) for _ in range(40)] + [None, "", "short"]
    docs = spark.createDataFrame([(k, x, 0) for k, x in enumerate(texts)], "doc_id long, text string, items int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        own = split_words(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at : at + 10]), set()).add(item)
    found = {r["doc_id"]: r for r in find_contamination(docs, benchmark).collect()}
    clean = set()
    for k, text in enumerate(texts):
        own, hit, names = split_words(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= owners - {None}
        assert {i for s in found[k]["spans"] for i in range(s["start"], s["stop"])} == hit
        assert found[k]["items"] == sorted(names) and found[k]["n_words"] == len(own)
        clean |= set() if hit else {k}
    kept = decontaminate(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == clean
    assert decontaminate(docs, benchmark.limit(0)).count() == len(texts)


def test_neighbours_against_brute_force(spark):
    made = np.random.default_rng(5)
    vectors = made.normal(size=(600, 24))
    vectors[:200] = vectors[0]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [1.0, None]), (1004, [1.0]), (None, [1.0] * 24)]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query in range(0, 600, 20):
        own = found[found.query_id == query].sort_values("rank")
        exact = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(own.score, exact[own.vec_id])
        exact[query] = np.inf
        best = np.lexsort((np.arange(600), exact))[:10]
        hits += len(set(best) & set(own.vec_id))
        assert query >= 200 or list(own.vec_id) == list(best)
    assert hits >= 0.9 * 300
    few = rows.where("vec_id in (1, 300, 301)")
    assert nearest_neighbours(few, few).count() == 6
    assert nearest_neighbours(rows.limit(0), rows).count() == 0


def test_queries_that_visit_every_share_of_the_vectors(spark, monkeypatch, capsys):
    monkeypatch.setattr(neighbours, "COMPARED_AT_ONCE", 7)
    vectors = np.random.default_rng(6).normal(size=(40, 24))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows.where("vec_id % 10 = 0"), k=39).toPandas()
    for query in range(0, 40, 10):
        exact = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert list(found[found.query_id == query].sort_values("rank").vec_id) == list(np.argsort(exact)[1:])
    bucketed = rows.selectExpr("vec_id % 3 as bucket", "vec_id as id", "embedding as v")
    neighbours._compared(bucketed, bucketed, 3).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults with changing endings, hidden in random words.
    pick = random.Random(6)

    def text(toxic):
        words = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(30)]
        return " ".join(words + (["blorg" + "".join(pick.choices("xyz", k=3))] if toxic else []))

    rows = [(k, text(k % 5 == 0), int(k % 5 == 0)) for k in range(600)] + [(600, None, 0), (601, "", 0), (602, "Blorgxxx " * 20_000, 1)]
    docs = spark.createDataFrame([(a, b, "old") for a, b, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(a, c) for a, _, c in rows if a % 3] + [(None, 1), (1, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((found[a]["score"] >= 0.3) == bool(c) and 0 <= found[a]["score"] <= 1 for a, _, c in rows)
    assert found[0]["evidence"] and not found[600]["evidence"]
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).count() == len(rows)


@pytest.mark.parametrize("varied", [False, True])
def test_copies_of_a_long_toxic_text_hide_no_insult(spark, varied):
    # Made-up insults in random words, beside a long toxic text with many exact or slightly changed copies.
    pick = random.Random(9)

    def words(count):
        return ["".join(pick.choices("abcdefgh", k=7)) for _ in range(count)]

    long = words(800)
    rows = [(k, " ".join(words(20) + ["blorg"] * (k % 5 == 0)), int(k % 5 == 0)) for k in range(300)]
    rows += [(k, " ".join(long + [f"copy{k}"] * varied), 1) for k in range(300, 400)]
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(a, c) for a, _, c in rows if a % 3], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert b"blorg" in model.vocabulary
    found = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert all(found[a] >= 0.3 for a, _, c in rows if c)


def test_nearest_examples_are_exact():
    from lotflow.llm.toxicity import ExampleIndex

    made = np.random.default_rng(8)
    examples = [(k, int(made.random() < 0.5), {int(t): int(made.integers(1, 4)) for t in made.choice(40, made.integers(1, 6), replace=False)}) for k in range(500)]
    index = ExampleIndex({b"%d" % k: k for k in range(40)}, list(1 + made.random(40)), examples)
    for _ in range(50):
        query = index.weigh({int(t): 1 for t in made.choice(40, 4, replace=False)})
        exact = sorted((-sum(w * index.weigh(c).get(t, 0) for t, w in query.items()), k) for k, _, c in examples)
        near, cosines = index.nearest(query)
        assert np.allclose(-cosines, [x for x, _ in exact[:15]])
