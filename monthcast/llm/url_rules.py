"""Allow or block URLs by host and path rules kept in a sorted digest array.

The rules become three flat files: their 64-bit xxHash digests in order,
the place of each rule's text, and the texts.  Spark hands the files to the
executors, whose tasks memory-map them, so all tasks of a machine share one
copy and nothing is parsed.  For a batch of URLs every host suffix joined
with every path prefix a rule could have is hashed, found by one vectorised
binary search, and confirmed against the stored text, so that two texts
with one digest are told apart.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators.forecast import ship_package_with_tasks

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
MAX_RULES = 50_000_000


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty when there is none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty when there is none."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


class DigestArray:
    """Sorted digests of rule texts with the texts to confirm a hit, memory-mapped."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            n, size = np.frombuffer(file.read(16), np.int64)
        self.digests = np.memmap(path, np.uint64, "r", 16, (n,)) if n else np.zeros(0, np.uint64)
        self.places = np.memmap(path, np.int64, "r", 16 + 8 * n, (n + 1,))
        self.texts = np.memmap(path, np.uint8, "r", 24 + 16 * n, (size,)) if size else b""

    @staticmethod
    def write(texts: Iterable[bytes], path: str) -> None:
        """``texts`` are distinct; the first byte of each is its mark, not part of the key."""
        texts = list(texts)
        digests = np.array([xxhash.xxh64_intdigest(t[1:]) for t in texts], np.uint64)
        order = np.argsort(digests, kind="stable")
        places = np.concatenate([[0], np.cumsum([len(texts[i]) for i in order])]).astype(np.int64)
        with open(path, "wb") as file:
            for part in (np.array([len(texts), places[-1]], np.int64), digests[order], places):
                file.write(part.tobytes())
            for i in order:
                file.write(texts[i])

    def find(self, keys: Sequence[bytes]) -> list[bytes | None]:
        """The mark of each key, or None if no rule has exactly this text."""
        wanted = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, wanted)
        out: list[bytes | None] = [None] * len(keys)
        inside = np.flatnonzero(at < len(self.digests))
        for i in inside[self.digests[at[inside]] == wanted[inside]]:
            spot = int(at[i])
            while spot < len(self.digests) and self.digests[spot] == wanted[i]:  # equal digests lie side by side
                text = bytes(self.texts[self.places[spot]:self.places[spot + 1]])
                if text[1:] == keys[i]:
                    out[i] = text[:1]
                    break
                spot += 1
        return out


def share_rules(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> str:
    """Write ``(verdict, host, path)`` rules as a digest array and hand it to all executors."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit on every machine")
    marks = {host + path: verdict for verdict, host, path in sorted(rules)}  # block wins over allow
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), name)
    DigestArray.write([(mark[0] + key).encode() for key, mark in marks.items()], path)
    spark.sparkContext.addFile(path)
    return name


def _candidates(host: str, path: str, lengths: Sequence[int], longest: int) -> Iterable[str]:
    """Host suffixes with path prefixes, as rules write them, longest host first.

    Suffixes longer than the ``longest`` host of a rule fit none.
    """
    if len(host) > longest:
        host = host[-longest - 1:].partition(".")[2]
    while host:
        for n in lengths:
            if n <= len(path):
                yield host + path[:n]
        host = host.partition(".")[2]


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page by its ``url``.

    A rule fits its host and all subdomains when the path starts with the
    rule's; the longest fitting rule decides, and without one ``default``.
    Null urls and urls without ``://`` have an empty host and path, which no
    rule fits.  Input columns with these four names are replaced.
    """
    ship_package_with_tasks()
    name = share_rules(pages.sparkSession, rules)
    lengths = sorted({len(path) for _, _, path in rules}, reverse=True)
    longest = max((len(host) for _, host, _ in rules), default=0)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        table = DigestArray(SparkFiles.get(name))
        keys, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            for key in _candidates(host, path, lengths, longest):
                keys.append(key)
                owner.append(i)
        rule: list[str | None] = [None] * len(hosts)
        verdict = [default] * len(hosts)
        for key, i, mark in zip(keys, owner, table.find([k.encode("utf-8", "surrogatepass") for k in keys])):
            if mark and (rule[i] is None or len(key) > len(rule[i])):
                rule[i], verdict[i] = key, "block" if mark == b"b" else "allow"
        return pd.DataFrame({"rule": rule, "verdict": verdict})

    return (pages.drop("host", "path", "rule", "verdict")
            .withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
            .withColumn("_judged", judge("host", "path"))
            .withColumn("rule", F.col("_judged.rule")).withColumn("verdict", F.col("_judged.verdict"))
            .drop("_judged"))
