"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm import (byte_bpe, exact_dedup, mixing, near_dedup, personal_data, resharding, secrets, toxicity, training_order,
                           url_rules, vector_codes, vector_graph)

# Rules of the crawl: (verdict, host, path).
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
             ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
OLD_SHARDS, NEW_SHARDS = 16, 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def count(kind):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secret_spans")).alias("spans"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stands for its text."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents moved from 16 shards to 24 of nearly equal bytes."""
    placed = resharding.reshard(_table(spark, folder, "documents"), OLD_SHARDS, NEW_SHARDS)
    return placed.select("doc_id", "size", F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def training_slots(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document's token ids lies in the written training order.

    ``vocabulary`` is a rank file; by default one in ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    written = training_order.write_training_order(training_order.token_ids(_table(spark, folder, "documents"), path))
    return written.select("doc_id", "part", "slot", "shard", "length",
                          F.crc32("record").alias("record_crc32"))


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    ``vocabulary`` is a rank file; by default one in ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    coded = _table(spark, folder, "documents").select("doc_id", byte_bpe.encode_and_decode(F.col("text"), path).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its class of near-identical texts and its number of links."""
    classes = near_dedup.near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.select("doc_id", "class_id", "class_size", "links")


def _held_out():
    """A quarter of all documents, by a hash of their id, from which no label is learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(*zip(*toxicity.training_sample(docs, _table(spark, folder, "labels").where(~_held_out()))))
    scored = toxicity.score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
                         F.size("toxic_spans").alias("n_spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_graph.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    shaped = F.filter("personal_spans", lambda s: ~s["added"])

    def count(kind):
        return F.size(F.filter(shaped, lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
                        F.sha2(personal_data.spans_text(shaped), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("personal_spans")).alias("spans"))


def vector_byte_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in four bytes, with its error and that of its label."""
    coded, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    return vector_codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))
