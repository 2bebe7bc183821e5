"""Compress vectors to one byte per part, with codebooks fitted by dual-tree Lloyd rounds.

Vectors become integers and are cut into equal parts; each part position has
a codebook.  A round assigns every part to its nearest entry and moves each
entry to the mean of its parts.  Both sides are kept in trees of boxes: the
distances between two boxes bound those of all parts and entries inside, so
most combinations are ruled out for whole nodes at once.  A node left with a
single entry is assigned by its cached sum; only leaves that several entries
still compete for are compared one by one.  All arithmetic is on integers,
so results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.common import stored
from monthcast.operators.forecast import ship_package_with_tasks

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
BLOCK, LEAF = 8192, 32  # vectors that share a tree, and parts in its leaves at least


def _borders(n: int, level: int) -> np.ndarray:
    """Where the 2**level nodes of a level begin, and the end."""
    return (np.arange((1 << level) + 1) * n) >> level


def tree_order(rows: np.ndarray, depth: int) -> np.ndarray:
    """Order in which every node's halves lie side by side, split along its widest component."""
    order = np.arange(len(rows))
    for level in range(depth):
        border, here = _borders(len(rows), level), rows[order]
        wide = np.maximum.reduceat(here, border[:-1]) - np.minimum.reduceat(here, border[:-1])
        node = np.repeat(np.arange(1 << level), np.diff(border))
        order = order[np.lexsort((here[np.arange(len(rows)), wide.argmax(axis=1)[node]], node))]
    return order


def tree_depth(n: int, leaf: int) -> int:
    return max(n // leaf, 1).bit_length() - 1


class BoxTree:
    """Boxes and sums of all nodes over ``rows``, which lie in :func:`tree_order`."""

    def __init__(self, rows: np.ndarray, depth: int):
        self.rows, self.depth = rows, depth
        start = _borders(len(rows), depth)[:-1]
        self.levels = [(np.minimum.reduceat(rows, start), np.maximum.reduceat(rows, start), np.add.reduceat(rows, start))]
        while len(self.levels) <= depth:
            low, high, total = self.levels[0]
            self.levels.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), total[::2] + total[1::2]))


def assign(tree: BoxTree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every row of ``tree``, and the sum and number of rows of each entry.

    Equally near entries: the first one.
    """
    size = 1 << (len(book) - 1).bit_length()
    padded = np.concatenate([book, np.repeat(book[-1:], size - len(book), axis=0)])  # a later equal entry never wins
    places = tree_order(padded, size.bit_length() - 1)
    entries = BoxTree(padded[places], size.bit_length() - 1)
    n, codes = len(tree.rows), np.empty(len(tree.rows), np.int64)
    sums, counts = np.zeros_like(padded), np.zeros(size, np.int64)
    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for step in range(max(tree.depth, entries.depth) + 1):
        level, entry_level = min(step, tree.depth), min(step, entries.depth)
        low, high, total = tree.levels[level]
        entry_low, entry_high, _ = entries.levels[entry_level]
        near = np.maximum(np.maximum(low[node] - entry_high[entry], entry_low[entry] - high[node]), 0)
        far = np.maximum(high[node] - entry_low[entry], entry_high[entry] - low[node])
        first = np.flatnonzero(np.diff(node, prepend=-1))
        rivals = np.diff(np.append(first, len(node)))
        bound = np.minimum.reduceat((far * far).sum(axis=1), first)
        keep = (near * near).sum(axis=1) <= np.repeat(bound, rivals)
        node, entry = node[keep], entry[keep]
        if entry_level == entries.depth:
            alone = np.bincount(node, minlength=1 << level)[node] == 1
            whole, place = node[alone], places[entry[alone]]
            border = _borders(n, level)
            np.add.at(sums, place, total[whole])
            np.add.at(counts, place, border[whole + 1] - border[whole])
            for begin, end, code in zip(border[whole], border[whole + 1], place):
                codes[begin:end] = code
            node, entry = node[~alone], entry[~alone]
            if not len(node):
                break
        if step < tree.depth:
            node = np.repeat(node * 2, 2) + np.tile([0, 1], len(node))
            entry = np.repeat(entry, 2)
        if step < entries.depth:
            node = np.repeat(node, 2)
            entry = np.repeat(entry * 2, 2) + np.tile([0, 1], len(entry))
        order = np.argsort(node, kind="stable")
        node, entry = node[order], entry[order]
    border, edges = _borders(n, tree.depth), np.flatnonzero(np.diff(node, prepend=-1, append=-1))
    # Floating point is exact for whole numbers up to 2**53 and much faster.
    peak = int(max(np.abs(tree.rows).max(initial=0), np.abs(book).max(initial=0)))
    kind = np.float64 if 4 * peak * peak * book.shape[1] < 1 << 53 else np.int64
    for begin, end in zip(edges, edges[1:]):
        rows = slice(border[node[begin]], border[node[begin] + 1])
        rivals = np.sort(places[entry[begin:end]])
        x, c = tree.rows[rows].astype(kind), padded[rivals].astype(kind)
        codes[rows] = rivals[((c * c).sum(axis=1) - 2 * (x @ c.T)).argmin(axis=1)]
        np.add.at(sums, codes[rows], tree.rows[rows])
        np.add.at(counts, codes[rows], 1)
    return codes, sums[:len(book)], counts[:len(book)]


def _whole_numbers(vectors, length: int, scale: int) -> np.ndarray:
    """floor(scale * x), short vectors filled up with zeros, huge values held where squares still fit."""
    limit = 1 << ((62 - length.bit_length()) // 2 - 1)
    out = np.zeros((len(vectors), length))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return np.clip(np.floor(out * scale), -limit, limit).astype(np.int64)


def _pack(length: int, parts: int, scale: int):
    """Blocks of vectors as rows: ids, labels, and each part's numbers in the order of its tree."""
    def pack(batches):
        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                some = batch.iloc[begin:begin + BLOCK]
                rows = _whole_numbers(some["embedding"].tolist(), length, scale)
                values, orders = [], []
                for part in np.split(rows, parts, axis=1):
                    order = tree_order(part, tree_depth(len(part), LEAF))
                    values.append(part[order].astype("<i4").tobytes())
                    orders.append(order.astype("<i4").tobytes())
                yield pd.DataFrame({"ids": [some["id"].tolist()], "labels": [some["label"].tolist()],
                                    "parts": [values], "orders": [orders]})
    return pack


def _trees(parts, width: int):
    for values in parts:
        rows = np.frombuffer(values, "<i4").reshape(-1, width).astype(np.int64)
        yield BoxTree(rows, tree_depth(len(rows), LEAF))


def _totals(books: list[np.ndarray]):
    """Sum and number of the parts of every entry, over all blocks of a task."""
    def total(batches):
        sums, counts = np.stack(books) * 0, np.zeros((len(books), len(books[0])), np.int64)
        for batch in batches:
            for parts in batch["parts"]:
                for i, tree in enumerate(_trees(parts, books[0].shape[1])):
                    _, s, c = assign(tree, books[i])
                    sums[i] += s
                    counts[i] += c
        part, entry, place = np.indices(sums.shape)
        yield pd.DataFrame({"part": part.ravel(), "entry": entry.ravel(), "place": place.ravel(),
                            "total": sums.ravel(), "n": np.repeat(counts.ravel(), sums.shape[2])})
    return total


def _encode(books: list[np.ndarray]):
    def encode(batches):
        for batch in batches:
            for block in batch.itertuples(index=False):
                n = len(block.ids)
                codes, error = np.empty((n, len(books)), np.uint8), np.zeros(n, np.int64)
                for i, tree in enumerate(_trees(block.parts, books[0].shape[1])):
                    order = np.frombuffer(block.orders[i], "<i4")
                    code, _, _ = assign(tree, books[i])
                    codes[order, i] = code
                    error[order] += ((tree.rows - books[i][code]) ** 2).sum(axis=1)
                yield pd.DataFrame({"id": block.ids, "label": block.labels,
                                    "code": [row.tobytes().hex() for row in codes], "error": error})
    return encode


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors and the codebooks they refer to.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.
    Returns vec_id, label, code (two hex digits a part) and error (squared
    distance to the decoded integers), one row per kept vector, and one
    array of entries per part.  At most 256 ``entries``; they start as the
    parts of the vectors with the smallest ids, so fewer vectors give fewer.

    Null vectors and those with a null or non-finite component are left out.
    Vectors shorter than the longest count as filled up with zeros, as does
    a length that ``parts`` does not divide.  Null ids come last in order;
    repeated ids are vectors of their own.  Components beyond about 2**27
    after scaling count as that.  Without vectors there are no codebooks.
    """
    ship_package_with_tasks()
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is greatest
    kept = vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", "embedding", "label")
    length = kept.agg(F.max(F.size("embedding"))).first()[0]
    id_type, label_type = (kept.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    if length is None:
        return kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    length = max(-(-length // parts), 1) * parts
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    books = np.split(_whole_numbers([r["embedding"] for r in first], length, scale), parts, axis=1)
    blocks = stored(kept.select(F.col("vec_id").cast("string").alias("id"), "embedding", F.col("label").cast("string").alias("label"))
                    .mapInPandas(_pack(length, parts, scale), "ids array<string>, labels array<string>, "
                                 "parts array<binary>, orders array<binary>"), "vector-blocks")
    for _ in range(rounds):
        moved = (blocks.select("parts").mapInPandas(_totals(books), "part int, entry int, place int, total long, n long")
                 .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                 .where("n > 0").collect())  # as many rows as the codebooks have numbers
        books = [book.copy() for book in books]
        for part, entry, place, total, n in moved:
            books[part][entry, place] = total // n
    coded = blocks.mapInPandas(_encode(books), "id string, label string, code string, error long")
    return coded.select(F.col("id").cast(id_type).alias("vec_id"), F.col("label").cast(label_type).alias("label"), "code", "error"), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors of the same label; null is a label."""
    coded = stored(coded, "vector-codes")
    sums = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
