"""Move a sharded corpus to new shard sizes by moving as few bytes as possible.

Every shard consists of a fixed number of blocks (documents whose hash
falls into the block).  Sizes of old shards and capacities of new ones form
a transport problem, solved as a minimum-cost flow in which bytes that stay
cost nothing.  The flow is then rounded to whole blocks, and only shards
that gain or lose a block are written anew.

The driver sees one row per block (at most ``shards x BLOCKS``), never one
per document, and a text is shuffled once, on its way to its new file.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.plans.outputs import shared_scratch

BLOCKS = 1024


def minimum_cost_flow(supply, room, cost) -> np.ndarray:
    """Amounts to send from each source to each sink, all supply at the least total cost.

    Successive shortest paths: every round sends as much as possible along
    the cheapest path of the residual graph, which may take back earlier
    choices.  ``room`` must hold all of ``supply``.
    """
    left, space = np.array(supply, np.int64), np.array(room, np.int64)
    cost = np.asarray(cost, float)
    flow = np.zeros(cost.shape, np.int64)
    while left.any():
        at_source = np.where(left > 0, 0.0, np.inf)
        at_sink = np.full(len(space), np.inf)
        via, came_back = np.full(len(space), -1), np.full(len(left), -1)
        while True:
            reach = at_source[:, None] + cost
            nearer = reach.min(axis=0) < at_sink - 1e-9
            via[nearer] = reach.argmin(axis=0)[nearer]
            at_sink[nearer] = reach.min(axis=0)[nearer]
            back = np.where(flow > 0, at_sink[None, :] - cost, np.inf)
            better = back.min(axis=1) < at_source - 1e-9
            if not better.any():
                break
            came_back[better] = back.argmin(axis=1)[better]
            at_source[better] = back.min(axis=1)[better]
        sink = int(np.where(space > 0, at_sink, np.inf).argmin())
        path, j = [], sink
        while True:
            i = int(via[j])
            path.append((i, j, 1))
            j = int(came_back[i])
            if j < 0:
                break
            path.append((i, j, -1))
        amount = min([left[i], space[sink], *(flow[a, b] for a, b, way in path if way < 0)])
        for a, b, way in path:
            flow[a, b] += way * amount
        left[i] -= amount
        space[sink] -= amount
    return flow


def equal_capacities(total: int, shards: int) -> np.ndarray:
    """Capacities that differ by at most one byte."""
    return total // shards + (np.arange(shards) < total % shards)


def assign_blocks(old: np.ndarray, size: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """New shard of each block, given its old shard and its bytes.

    Follows the cheapest flow, largest blocks first, then evens out what
    rounding to whole blocks left over: while it helps, the block nearest
    to half the gap goes from the fullest shard to the emptiest.
    """
    sources = int(old.max()) + 1 if len(old) else 0
    moves = (np.arange(sources)[:, None] != np.arange(len(capacity))[None, :]).astype(float)
    rest = minimum_cost_flow(np.bincount(old, size, sources).astype(np.int64), capacity, moves)
    new = np.zeros(len(old), np.int64)
    for b in np.argsort(-size, kind="stable"):
        new[b] = rest[old[b]].argmax()
        rest[old[b], new[b]] -= size[b]
    over = np.bincount(new, size, len(capacity)).astype(np.int64) - capacity
    while True:
        full, empty = int(over.argmax()), int(over.argmin())
        gap = over[full] - over[empty]
        mine = np.flatnonzero((new == full) & (size > 0) & (size < gap))
        if not len(mine):
            return new
        b = mine[np.abs(size[mine] - gap / 2).argmin()]
        new[b] = empty
        over[full] -= size[b]
        over[empty] += size[b]


def byte_size(text: Column) -> Column:
    """Bytes a document takes: its UTF-8 text (null: none) and an 8-byte header."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def reshard(docs: DataFrame, old_shards: int, new_shards: int, blocks: int = BLOCKS,
            folder: str | None = None) -> DataFrame:
    """Place documents in ``new_shards`` shards of nearly equal bytes and write the changed ones.

    Documents lie in ``old_shards`` by a hash of their id and text.  Adds
    ``old_shard``, ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``size``; input columns of these names are replaced.  Rows with null
    ids or texts are placed like others; an empty table stays empty.  The
    changed shards are read back from ``folder`` (``shard=<n>``), by default
    a new one in the cluster's shared folder.
    """
    spark = docs.sparkSession
    cell = F.pmod(F.xxhash64("doc_id", "text"), F.lit(old_shards * blocks)).cast("int")
    rows = (docs.drop("old_shard", "shard", "slot", "size")
            .withColumn("size", byte_size(F.col("text"))).withColumn("_cell", cell))
    found = np.array([tuple(r) for r in rows.groupBy("_cell").agg(F.sum("size"), F.count(F.lit(1)))
                      .orderBy("_cell").collect()], np.int64).reshape(-1, 3)
    cells, size, count = found.T
    old = cells // blocks
    new = assign_blocks(old, size, equal_capacities(int(size.sum()), new_shards))
    order = np.lexsort((cells, new))
    before = np.concatenate([[0], np.cumsum(count[order])[:-1]]) if len(order) else count
    starts = {int(s): int(before[np.argmax(new[order] == s)]) for s in np.unique(new)}
    table = [(int(cells[b]), int(old[b]), int(new[b]), int(n) - starts[int(new[b])])
             for b, n in zip(order, before)]
    plan = spark.createDataFrame(table, "_cell int, old_shard int, shard int, _first long")
    changed = sorted({int(s) for b in np.flatnonzero(old != new) for s in (old[b], new[b]) if s < new_shards})

    turn = Window.partitionBy("shard", "_cell").orderBy("doc_id", "size")
    placed = rows.join(F.broadcast(plan), "_cell")  # one row per block at most
    columns = [c for c in rows.columns if c != "_cell"] + ["old_shard", "slot", "shard"]

    def with_slots(part: DataFrame) -> DataFrame:
        return (part.repartitionByRange("shard", "_cell")
                .withColumn("slot", F.col("_first") + F.row_number().over(turn) - 1).select(*columns))

    path = folder or shared_scratch(spark, "shards")
    written = with_slots(placed.where(F.col("shard").isin(changed)))
    written.write.partitionBy("shard").parquet(path)
    result = spark.read.schema(written.schema).parquet(path)
    if len(changed) < len(starts):
        result = result.unionByName(with_slots(placed.where(~F.col("shard").isin(changed))))
    return result
