"""The corpus pipeline: raw documents in, token ids for training out.

Each stage gets what the stage before it kept, written as a table and read again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.block_repeats import repeated_passages
from lotflow.llm.byte_bpe import encode_texts
from lotflow.llm.contamination import decontaminate
from lotflow.llm.queries import TOXIC_SCORE, default_ranks
from lotflow.llm.simhash import drop_near_duplicates
from lotflow.llm.toxicity import fit_toxicity, score_toxicity
from lotflow.session import fresh_folder


#: Documents that Spark hands to a Python worker at once. Workers outlive a stage and keep much of the memory they once needed.
BATCH_DOCUMENTS = 1_000
#: Encoded pieces that such a worker remembers, on top of what earlier stages left it with.
REMEMBERED_PIECES = 100_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with :data:`BATCH_DOCUMENTS` set in its session."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the rejection score, as learned from the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") < TOXIC_SCORE).select("row.*")


@in_small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return drop_near_duplicates(docs, words=3, distance=2)


@in_small_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds, and drop documents of which nothing stays.

    Untouched documents keep their text as it is, white space included.
    """
    found = repeated_passages(docs.select(F.struct("*").alias("row"), "doc_id", "text"), words=50)
    cut = F.col("n_removed") > 0
    kept = found.where(~cut | (F.col("kept") != "")).select("row.*", F.when(cut, F.col("kept")).alias("kept"))
    text = F.coalesce("kept", "text")
    changes = {"text": text} | ({"n_chars": F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.length("kept"))} if "n_chars" in docs.columns else {})
    return kept.withColumns(changes).select(docs.columns).to(docs.schema)


@in_small_batches
def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    encoded = encode_texts(docs.select("doc_id", "text"), default_ranks(), remembered=REMEMBERED_PIECES)
    return encoded.select("doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage over the documents of a data folder, with the tables between them in the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
