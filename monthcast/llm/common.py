"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.plans.outputs import shared_scratch

# Bytes that separate words: ASCII space and the five ASCII control blanks.
BLANKS = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def kept_in_worker(key, make):
    """``make()``, or what an earlier task of this worker process made for ``key``.

    Functions reach a worker anew with every task, so what should outlive a
    task is kept in a module of its own.
    """
    kept = vars(sys.modules.setdefault("_monthcast_kept", types.ModuleType("_monthcast_kept")))
    if key not in kept:
        kept[key] = make()
    return kept[key]


def release_kept() -> None:
    """Free what earlier tasks of this worker process kept, before work that needs much memory itself."""
    sys.modules.pop("_monthcast_kept", None)


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: later steps and lost executors reread the files
    instead of recomputing what came before.  ``compression`` is a Parquet
    codec, by default the session's.
    """
    spark = df.sparkSession
    path = shared_scratch(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(text: Column) -> Column:
    """The text, null counting as empty."""
    return F.coalesce(text, F.lit(""))


# Letters and digits keep their (lower-cased) byte, bytes above 127 belong to
# words too; every other ASCII byte separates words and maps to 0.
_WORD_BYTE = np.zeros(256, np.uint8)
for _b in range(256):
    if _b >= 128 or chr(_b).isalnum():
        _WORD_BYTE[_b] = ord(chr(_b).lower()) if _b < 128 else _b
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base & 0xFFFFFFFFFFFFFFFF, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordArrays:
    """The words of a batch of texts as flat arrays.

    ``doc`` is each word's text number, ``start`` and ``end`` its byte range
    in the joined lower-cased ``data``, ``offset`` the first byte of each
    text.  Words are runs of letters, digits and non-ASCII characters.
    :meth:`hashes` hashes every word, or its first bytes, at once.
    """

    def __init__(self, texts):
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        size = np.fromiter((len(r) + 1 for r in raw), np.int64, len(raw))
        self.offset = np.concatenate([[0], np.cumsum(size)])
        self.data = _WORD_BYTE[np.frombuffer(b"\0".join([*raw, b""]), np.uint8)]
        inside = np.concatenate([[False], self.data != 0, [False]])
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edge[::2], edge[1::2]
        self.doc = np.searchsorted(self.offset, self.start, "right") - 1
        self.count = np.bincount(self.doc, minlength=len(raw))
        self._sums = None

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        if self._sums is None:
            n = len(self.data)
            terms = self.data.astype(np.uint64) * _powers(_BASE, n)[:n]
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
            self._back = _powers(_INVERSE, n)
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        return mix64((self._sums[end] - self._sums[self.start]) * self._back[self.start]
                     + (end - self.start).astype(np.uint64))


def text_blocks(texts, limit: int = 1 << 20):
    """Split a batch into ranges of about ``limit`` characters; yields (from, to).

    Keeps memory in a task bounded however many long texts share a batch.
    """
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
