"""Ready-made jobs: each runs one operator over a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.block_repeats import repeated_passages
from lotflow.llm.byte_bpe import encode_texts, ids_digest, read_ranks
from lotflow.llm.contamination import find_contamination
from lotflow.llm.html_extract import extract_text, fit_extractor
from lotflow.llm.language_id import fit_languages, label_languages
from lotflow.llm.neighbours import nearest_neighbours
from lotflow.llm.simhash import near_duplicates
from lotflow.llm.suffix_repeats import repeated_strings
from lotflow.llm.token_counts import TokenCounter, count_tokens
from lotflow.llm.toxicity import fit_toxicity, score_toxicity
from lotflow.llm.url_filter import filter_urls, url_rules

#: What the crawl keeps: .org sites but for two sections of one of them, and French but not German .com pages.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out(modulus: int, remainder: int):
    """True for documents set aside for evaluation, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def default_ranks() -> dict[bytes, int]:
    """The multilingual byte-level vocabulary of the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL judged by the crawl's allow and block rules."""
    judged = filter_urls(_table(spark, sf_dir, "pages"), url_rules(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding and of the bytes it decodes to."""
    encoded = encode_texts(_table(spark, sf_dir, "documents").select("doc_id", "text"), default_ranks(), decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        ids_digest(F.col("tokens")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = near_duplicates(_table(spark, sf_dir, "documents"), words=3, distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is verbatim benchmark text, and of which items."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, _table(spark, sf_dir, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def repeated_strings_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without the strings of 400 bytes that occur more than once."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = repeated_strings(docs, length=400, keep="none")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without the passages of 50 words that an earlier document holds."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = repeated_passages(docs, words=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.3


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learned from labelled documents outside the held-out fold."""
    docs, held_out = _table(spark, sf_dir, "documents").select("doc_id", "text"), _held_out(4, 2)
    model = fit_toxicity(docs, _table(spark, sf_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from the texts outside the held-out fold."""
    docs, held_out = _table(spark, sf_dir, "documents"), _held_out(3, 1)
    model = fit_languages(docs.where(~held_out))
    found = label_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, sf_dir, "pages")
    found = extract_text(pages.select("page_id", "url", "html"), fit_extractor(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


#: Tokens above which a document does not fit a training sequence.
SEQUENCE_LIMIT = 512


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The bytes and tokens of every document, and whether it is longer than a training sequence."""
    counter = TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = count_tokens(_table(spark, sf_dir, "documents").select("doc_id", "text"), counter)
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > SEQUENCE_LIMIT).alias("over_limit"))
