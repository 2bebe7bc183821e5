"""Prepare a corpus of documents for training, stage by stage.

Each stage takes and returns a table with the columns of ``documents``; the
last one returns token ids.  :func:`run` writes every stage's result as
Parquet in the cluster's shared folder and reads it for the next, so a lost
executor repeats part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm import byte_bpe, exact_dedup, mixing, near_dedup, toxicity
from monthcast.llm.common import stored

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(*zip(*toxicity.training_sample(docs, labels)))
    scored = toxicity.score_documents(docs.withColumn("_row", F.struct("*")), model, spans=False)
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select("_row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-identical texts."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned to the target weight of their source."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with whether they decode to its text again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    coded = docs.select("doc_id", "lang", "source", "text", byte_bpe.encode_and_decode(F.col("text"), path).alias("coded"))
    return coded.select("doc_id", "lang", "source", F.size("coded.ids").alias("n_tokens"), "coded.ids",
                        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
