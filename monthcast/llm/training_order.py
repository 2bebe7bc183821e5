"""Write token sequences in their training order, as fixed-stride shards.

Texts become fixed-length records.  A keyed Feistel permutation gives every
record its slot in the shuffled order, computed from its number alone:
values outside the range walk on along their cycle until they fall inside,
so slots are gapless without any sort of random keys.  Each task then
writes one range of slots as an uncompressed file of records side by side.  A
reader that stopped at slot ``s`` goes on in the file of folder
``shard=<s // shard_rows>`` at byte ``s % shard_rows * stride``.  Shards are
written in a few waves, each with a shuffle of its own records only, so the
disk never holds a third copy of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.byte_bpe import TextEncoder, parse_ranks, small_batches
from monthcast.llm.common import kept_in_worker, mix64, stored, whole_text
from monthcast.operators.forecast import ship_package_with_tasks
from monthcast.plans.outputs import shared_scratch

STRIDE = 1024
SHARD_ROWS = 32_768
# UTF-8 never uses these two bytes, so byte ids need no wider type for them.
END, PAD = b"\xff", b"\xfe"
# Spark's text writer closes every record with this; it is part of the stride.
CLOSE = "\n\n"
WAVES = 4
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class FeistelOrder:
    """A keyed permutation of 0 .. n-1 and its inverse."""

    def __init__(self, n: int, key: int, rounds: int = 6):
        self.n = n
        self.half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
        seeds = np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(key % (1 << 32)) * np.uint64(rounds + 1)
        self.keys = mix64(seeds)

    def _pass(self, x: np.ndarray, keys) -> np.ndarray:
        bits, mask = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        left, right = x >> bits, x & mask
        for key in keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (right << bits) | left  # swapped, so that reversed keys undo it

    def _walk(self, x, keys) -> np.ndarray:
        x = self._pass(np.asarray(x, np.uint64), keys)
        while (outside := x >= self.n).any():
            x[outside] = self._pass(x[outside], keys)
        return x.astype(np.int64)

    def slot(self, number) -> np.ndarray:
        return self._walk(number, self.keys)

    def number(self, slot) -> np.ndarray:
        return self._walk(slot, self.keys[::-1])


def byte_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the byte-level token ids of the whole text, closed by an end mark."""
    return docs.select("doc_id", F.concat(F.encode(whole_text(F.col("text")), "UTF-8"), F.lit(END)).alias("ids"))


def token_ids(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and the BPE token ids of the whole text, closed by an end mark.

    Ids are little-endian integers of two bytes, or four if the vocabulary
    needs them; the end mark has all bits set.  They are stored, since
    :func:`write_training_order` reads them more than once.
    """
    ship_package_with_tasks()
    with open(rank_file, "rb") as file:
        lines = file.read()
    width = 2 if max(parse_ranks(lines).values()) < int.from_bytes(PAD * 2, "little") else 4

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = kept_in_worker(("encoder", lines), lambda: TextEncoder(parse_ranks(lines)))
        for texts in small_batches(batches):
            yield pd.Series([ids.astype(f"<u{width}").tobytes() + END * width for ids in encoder.encode_all(texts)], dtype=object)

    encode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return stored(docs.select("doc_id", F.pandas_udf(encode, "binary")("text").alias("ids")), "token-ids", "zstd")


def write_training_order(ids: DataFrame, key: int = 7, stride: int = STRIDE, shard_rows: int = SHARD_ROWS,
                         folder: str | None = None, pad: bytes = PAD) -> DataFrame:
    """Cut ``ids`` (binary) into records of ``stride`` bytes and write them in permuted order.

    The last two bytes of a record are line feeds and the rest holds ids and
    padding, so an even ``stride`` never cuts through a two-byte id and one
    of 4n + 2 none of four bytes.  Spark commits a shard only when its task
    has ended, so a repeated task leaves no partial file; ``_SUCCESS`` comes
    with the last shards.

    ``ids`` needs ``doc_id`` and ``ids`` and must come straight from stored
    files, as it is read again: once to count records per partition, then
    to cut them, once per wave.  Later passes compare their counts with the first and
    fail rather than number anything wrongly.  Null ``ids`` make no
    record.  Returns what was written where: doc_id, part (0-based position
    in its document), slot, shard, length (bytes before padding), record.
    """
    ship_package_with_tasks()
    spark = ids.sparkSession
    close = CLOSE.encode()
    room = stride - len(close)
    parts = F.ceil(F.coalesce(F.octet_length("ids"), F.lit(0)) / room)
    counts = dict(ids.groupBy(F.spark_partition_id()).agg(F.sum(parts)).collect())
    first = dict(zip(sorted(counts), np.cumsum([0, *(counts[p] for p in sorted(counts))]).tolist()))
    total = sum(counts.values())
    order = FeistelOrder(total, key)

    def cut(begin, end):
        """The records whose slots lie in ``begin`` .. ``end - 1``."""
        def records(batches):
            task = TaskContext.get().partitionId()
            start = at = first.get(task, 0)
            for batch in batches:
                for row in range(0, len(batch), 500):
                    docs, texts = (batch[c].iloc[row:row + 500].to_numpy() for c in ("doc_id", "ids"))
                    n = np.array([0 if text is None else -(-len(text) // room) for text in texts])
                    doc, part = np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    slot = order.slot(np.arange(at, at + len(doc)))
                    at += len(doc)
                    here = (slot >= begin) & (slot < end)
                    doc, part = doc[here], part[here]
                    pieces = [bytes(texts[d][i:i + room]) for d, i in zip(doc.tolist(), (part * room).tolist())]
                    yield pd.DataFrame({"doc_id": docs[doc], "part": part, "length": [len(piece) for piece in pieces],
                                        "record": [piece.ljust(room, pad) + close for piece in pieces], "slot": slot[here]})
            if at - start != counts.get(task, 0):
                raise RuntimeError("the input was dealt out anew between two reads; store it first")

        return (ids.mapInPandas(records, f"doc_id {doc_type}, part int, length int, record binary, slot long")
                .withColumn("shard", F.floor(F.col("slot") / shard_rows).cast("int")))

    doc_type = ids.schema["doc_id"].dataType.simpleString()
    shards = max(1, -(-total // shard_rows))
    path = folder or shared_scratch(spark, "training-order")
    wave = -(-shards // WAVES)
    cleanup = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")  # a wave's shuffle goes before the next one comes
    try:
        for begin in range(0, shards, wave):
            end = min(begin + wave, shards)
            (cut(begin * shard_rows, end * shard_rows)
             .select("shard", "slot", F.expr(f"substring(record, 1, {room})").alias("record"))
             .repartitionById(end - begin, F.col("shard") - begin).sortWithinPartitions("shard", "slot")
             .select("shard", F.col("record").cast("string").alias("value"))
             .write.mode("append" if begin else "errorifexists").partitionBy("shard")
             .option("lineSep", CLOSE).option("compression", "none").option("maxRecordsPerFile", 0)
             .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", end == shards).text(path))
    finally:
        if cleanup is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, cleanup)
    return cut(0, total)
