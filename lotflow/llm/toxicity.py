"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are words and their beginnings, so that inflected forms of an insult meet.
Labelled examples choose the terms that mark toxic text; the whole corpus gives
their document frequencies. Neighbours are found exactly through an inverted
index whose blocks know the largest weight of every term: blocks are visited by
their upper bound until no other can hold a nearer example.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.llm.contamination import split_words

#: Labelled documents the classifier is fitted on, at most.
MAX_EXAMPLES = 20_000
#: Beginnings of words that count as terms, in bytes.
STEMS = 4, 5, 6
NEIGHBOURS = 15
_BLOCK = 256


class _TermsOfWord(dict):
    """Numbers of the vocabulary terms in a word, worked out once per word."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.vocabulary = vocabulary
        self.starts = {term.rstrip(b"*")[: STEMS[0]] for term in vocabulary}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) > 500_000:
            self.clear()
        if word[: STEMS[0]] not in self.starts:
            self[word] = ()
            return ()
        self[word] = found = tuple(self.vocabulary[x] for x in _terms(word) if x in self.vocabulary)
        return found


def _terms(word: bytes) -> set[bytes]:
    # A trailing star tells a beginning from a whole word.
    return {word, *(word[:n] + b"*" for n in STEMS if len(word) >= n)}


class ExampleIndex:
    """Labelled examples as TF-IDF vectors in blocks of an inverted index."""

    def __init__(self, vocabulary: dict[bytes, int], idf: list[float], examples: list[tuple[int, int, dict[int, int]]]):
        self.vocabulary, self.idf = vocabulary, idf
        plain = [label for _, label, counts in examples if not counts]
        # What to expect of a text that shares no term with any toxic example.
        self.base = (sum(plain) + 0.5) / (len(plain) + 10)
        vectors = [(doc, label, self.weigh(counts)) for doc, label, counts in examples if counts]
        # Examples with the same strongest term share blocks, which keeps upper bounds tight.
        vectors.sort(key=lambda x: (max(x[2], key=x[2].get), x[0]))
        self.docs = np.array([x[0] for x in vectors], np.int64)
        self.labels = np.array([x[1] for x in vectors], np.float64)
        self.blocks = blocks = -(-len(vectors) // _BLOCK)
        peaks: dict[int, dict[int, float]] = defaultdict(dict)
        postings: list[dict[int, list[tuple[int, float]]]] = [defaultdict(list) for _ in range(blocks)]
        for k, (_, _, weights) in enumerate(vectors):
            for term, weight in weights.items():
                postings[k // _BLOCK][term].append((k % _BLOCK, weight))
                peaks[term][k // _BLOCK] = max(peaks[term].get(k // _BLOCK, 0), weight)
        # Only blocks that hold a term, since most terms are in few of them.
        self.peaks = {term: (np.array(list(tops), np.int64), np.array(list(tops.values()))) for term, tops in peaks.items()}
        self.postings = [{term: tuple(map(np.array, zip(*found))) for term, found in block.items()} for block in postings]
        self._terms = None

    def __getstate__(self):
        return self.__dict__ | {"_terms": None}

    def count(self, text: str | None) -> dict[int, int]:
        """How often each vocabulary term occurs in a whole text."""
        self._terms = self._terms if self._terms is not None else _TermsOfWord(self.vocabulary)
        return Counter(term for found in filter(None, map(self._terms.__getitem__, split_words(text))) for term in found)

    def weigh(self, counts: dict[int, int]) -> dict[int, float]:
        weights = {term: (1 + math.log(n)) * self.idf[term] for term, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {term: w / norm for term, w in weights.items()}

    def nearest(self, weights: dict[int, float], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples that share a term, nearest first."""
        terms = [t for t in weights if t in self.peaks]
        bounds = np.zeros(self.blocks)
        for term in terms:
            held, tops = self.peaks[term]
            bounds[held] += tops * weights[term]
        near, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(near) == k and bounds[block] < cosines[-1] - 1e-12:
                break
            own = self.postings[block]
            places, parts = zip(*((own[t][0], own[t][1] * weights[t]) for t in terms if t in own))
            scores = np.bincount(np.concatenate(places), np.concatenate(parts), _BLOCK)
            held = np.flatnonzero(scores)
            near, cosines = np.concatenate([near, held + block * _BLOCK]), np.concatenate([cosines, scores[held]])
            order = np.lexsort((self.docs[near], -cosines.round(12)))[:k]
            near, cosines = near[order], cosines[order]
        return near, cosines

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Likelihood of the toxic label, and the examples that speak for it."""
        counts = self.count(text)
        if not counts or not len(self.docs):
            return self.base, []
        near, cosines = self.nearest(self.weigh(counts))
        # The base rate has one vote, so a few faint neighbours decide little.
        vote = (float(cosines @ self.labels[near]) + self.base) / (float(cosines.sum()) + 1)
        return vote, self.docs[near].tolist()


def _summed(frame: DataFrame, count, schema: str) -> DataFrame:
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: Counter = Counter()
        toxic: Counter = Counter()
        for rows in batches:
            for text, label in zip(rows["text"], rows["label"]):
                found = count(text)
                totals.update(found)
                if label:
                    toxic.update(found)
        yield pd.DataFrame({"term": list(totals), "n": list(totals.values()), "toxic": [toxic[x] for x in totals]})

    parts = frame.mapInPandas(counted, schema)
    return parts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ExampleIndex:
    """Fit on the documents that ``labels`` covers, at most MAX_EXAMPLES of them, picked by a hash of the id.

    Rows with a null id or label teach nothing; a document labelled twice counts
    as toxic if either label says so. Without toxic examples every text gets the base rate.
    """
    spark = docs.sparkSession
    chosen = labels.groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label")).where("id is not null and label is not null")
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # Bounded by MAX_EXAMPLES rows of two numbers.
    examples = texts.join(F.broadcast(chosen), "id")
    totals = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    rate = min(max(totals["toxic"] / max(totals["n"], 1), 1e-9), 1 - 1e-9)

    terms = _summed(examples, lambda x: {t for w in set(split_words(x)) for t in _terms(w)}, "term binary, n long, toxic long").where("n >= 3")
    # Log-likelihood ratio of a term's toxic share against the overall one; the
    # threshold lets about one chance term through, however many are tried.
    n, toxic = F.col("n"), F.col("toxic")
    clean = n - toxic
    ratio = 2 * (toxic * F.log(toxic / (n * rate)) + F.when(clean > 0, clean * F.log(clean / (n * (1 - rate)))).otherwise(0))
    rated = terms.withColumn("g", F.when(toxic > n * rate, ratio).otherwise(0))
    tried = terms.count()
    best = rated.where(F.col("g") > 2 * math.log(max(tried, 2))).orderBy(F.desc("g"), "term").select("term").collect()
    vocabulary = {bytes(r["term"]): k for k, r in enumerate(best)}

    counter = spark.sparkContext.broadcast(ExampleIndex(vocabulary, [1.0] * len(vocabulary), []))
    everywhere = texts.select("text", F.lit(0).alias("label"))
    frequency = {r["term"]: r["n"] for r in _summed(everywhere, lambda x: set(counter.value.count(x)), "term long, n long, toxic long").collect()}
    size = docs.count()
    idf = [math.log((size + 1) / (frequency.get(k, 0) + 1)) + 1 for k in range(len(vocabulary))]

    @F.pandas_udf("map<int,int>")
    def counts_of(values: pd.Series) -> pd.Series:
        return values.map(lambda x: dict(counter.value.count(x)))

    rows = examples.select("id", "label", counts_of("text").alias("counts")).collect()
    return ExampleIndex(vocabulary, idf, [(r["id"], r["label"], r["counts"] or {}) for r in rows])


def score_toxicity(docs: DataFrame, model: ExampleIndex, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``evidence``, replacing columns of those names.

    ``evidence`` lists the ids of the nearest labelled examples, nearest first.
    Null and empty texts, and texts without any marking term, get the base rate
    and no evidence.
    """
    index = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<long>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.value.score(x) for x in texts], columns=["score", "evidence"])

    found = docs.withColumn("_toxicity", scored(F.col(text)))
    return found.withColumns({"score": F.col("_toxicity.score"), "evidence": F.col("_toxicity.evidence")}).drop("_toxicity")
