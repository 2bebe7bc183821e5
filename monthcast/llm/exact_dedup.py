"""Exact deduplication by merging sorted runs of text digests in a tree.

Each input partition makes one run: its distinct digests with the smallest
document id and a count.  In every round, groups of ``fan_in`` neighbouring
runs are exchanged and merged into one, keeping the smallest identifier of
each digest, until one run (spread over the cluster by digest) is left.
A digest enters a round at most ``fan_in`` times, so a text that fills a
third of the corpus never meets in one task.  SHA-256 is checked at every
level against an independent 64-bit hash of the text, kept as part of the
key: a collision of one would show as two keys, not as a lost text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.common import BLANKS, stored, whole_text

FAN_IN = 16


def normalized(text: Column) -> Column:
    """The text with every run of blanks replaced by one space; null is empty."""
    return F.regexp_replace(whole_text(text), BLANKS, " ")


def _digests(docs: DataFrame) -> DataFrame:
    """One narrow row per document: id, digest and check hash of its text, and its run."""
    return (docs.select("doc_id", normalized(F.col("text")).alias("t"))
            .select("doc_id", F.sha2("t", 256).alias("text_sha256"), F.xxhash64("t").alias("check_hash"),
                    F.spark_partition_id().alias("run")))


def merge_runs(runs: DataFrame, count: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge ``count`` runs (``run``, key, ``first``, ``n``) into one, ``fan_in`` at a time.

    ``first`` is a struct, which Spark aggregates by sorting: each round
    merges sorted input.
    """
    while True:
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                .groupBy("run", "text_sha256", "check_hash")
                .agg(F.min("first").alias("first"), F.sum("n").alias("n")))
        count = -(-count // fan_in)
        if count <= 1:
            return runs.drop("run")


def _groups(digests: DataFrame, fan_in: int) -> DataFrame:
    """One row per distinct text: its key, ``keep_id`` and ``group_size``."""
    first = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"))
    runs = (digests.groupBy("run", "text_sha256", "check_hash")
            .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("n")))
    merged = merge_runs(runs, (digests.agg(F.max("run")).first()[0] or 0) + 1, fan_in)
    return merged.select("text_sha256", "check_hash", F.col("first.id").alias("keep_id"),
                         F.col("n").alias("group_size"))


def duplicate_groups(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row per document with the document that stands for its text.

    Columns: doc_id, keep_id (smallest id with the same text), group_size,
    kept, text_sha256.  A null id never stands for a text that also has a
    document with an id.  Rows repeated with the same id are all marked
    kept; :func:`drop_copies` leaves one of them.
    """
    digests = stored(_digests(docs), "text-digests")
    return (digests.join(_groups(digests, fan_in), ["text_sha256", "check_hash"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """The documents without exact copies, in their own columns and with whole texts."""
    from pyspark.sql import Window

    digests = stored(_digests(docs), "text-digests")
    keep = _groups(digests, fan_in).select(
        F.col("text_sha256").alias("_digest"), F.col("keep_id").alias("_keep"))
    keyed = docs.withColumn("_key", F.sha2(normalized(F.col("text")), 256))
    same = (F.col("_key") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_keep"))
    turn = F.row_number().over(Window.partitionBy("_key", "_keep").orderBy("_keep"))
    return keyed.join(keep, same).withColumn("_turn", turn).where("_turn = 1").select(*docs.columns)
