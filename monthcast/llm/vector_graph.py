"""Approximate nearest neighbours by robustly pruned graphs, one per shard.

The vectors are dealt to shards of bounded size by a hash of their id, so a
shard's graph always fits a task.  Each vector proposes as neighbours what
a greedy search for it visits; pruning keeps a neighbour only if no kept
one is clearly nearer to it, which leaves long edges in many directions and
lets a search cross the shard in a few steps.  A beam search then answers
each block of queries on each shard, and the best of all shards win.

Largest inner product is turned into smallest distance by one more
coordinate that gives all vectors of a shard the same length.  Equal
vectors are one vertex with its smallest ids, which suffice for any top
``k``.  Reported scores are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.common import stored
from monthcast.operators.forecast import ship_package_with_tasks

SHARD_ROWS = 8_000
DEGREE, BEAM, SLACK = 24, 64, 1.2
QUERY_BEAM = 200  # searching is cheap beside building
QUERY_BLOCK = 1_000


def _distances(points: np.ndarray, ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Squared distance (less the target's own square) of candidates to each target; -1 is none."""
    near = points[ids]
    out = np.einsum("qcd,qcd->qc", near, near) - 2 * np.einsum("qcd,qd->qc", near, targets)
    out[ids < 0] = np.inf
    return out


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, targets: np.ndarray,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Nearest vertices found for each target and their distances, nearest first.

    All targets step together: each opens its nearest vertex not opened yet,
    until every vertex in its beam is open.
    """
    n = len(targets)
    ids = np.full((n, beam), -1)
    ids[:, 0] = start
    far = _distances(points, ids[:, :1], targets)
    far = np.concatenate([far, np.full((n, beam - 1), np.inf, far.dtype)], axis=1)
    opened = np.zeros((n, beam), bool)
    known = np.zeros((n, len(points)), bool)
    known[:, start] = True
    live = np.arange(n)
    while len(live):
        waiting = np.where(opened[live] | (ids[live] < 0), np.inf, far[live])
        pick = waiting.argmin(axis=1)
        more = np.isfinite(waiting[np.arange(len(live)), pick])
        live, pick = live[more], pick[more]
        if not len(live):
            break
        opened[live, pick] = True
        new = edges[ids[live, pick]]
        new = np.where((new >= 0) & ~known[live[:, None], new], new, -1)
        row, column = np.nonzero(new >= 0)
        known[live[row], new[row, column]] = True
        all_ids = np.concatenate([ids[live], new], axis=1)
        all_far = np.concatenate([far[live], _distances(points, new, targets[live])], axis=1)
        all_open = np.concatenate([opened[live], np.zeros(new.shape, bool)], axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        for target, source in ((ids, all_ids), (far, all_far), (opened, all_open)):
            target[live] = np.take_along_axis(source, best, axis=1)
    return ids, far


def robust_prune(points: np.ndarray, vertices: np.ndarray, proposed: np.ndarray, degree: int = DEGREE,
                 slack: float = SLACK) -> np.ndarray:
    """At most ``degree`` diverse neighbours for each vertex out of the proposed ones (-1: none).

    The nearest is kept and removes every other that is nearer to it, by the
    factor ``slack``, than to the vertex; then the next nearest, and so on.
    """
    proposed = np.sort(np.where(proposed == vertices[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    mine = points[vertices]
    own = _distances(points, proposed, mine) + np.einsum("vd,vd->v", mine, mine)[:, None]
    near = points[proposed]
    kept = np.full((len(vertices), degree), -1)
    rows = np.arange(len(vertices))
    for k in range(degree):
        pick = own.argmin(axis=1)
        found = np.isfinite(own[rows, pick])
        if not found.any():
            break
        kept[found, k] = proposed[rows, pick][found]
        chosen = near[rows, pick]
        between = ((near - chosen[:, None, :]) ** 2).sum(axis=2)
        own[(slack ** 2 * between <= own) & found[:, None]] = np.inf
        own[rows, pick] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, block: int = 1_000) -> tuple[np.ndarray, int]:
    """Neighbours of each vertex (-1: none) and the vertex where searches start.

    Vertices join in blocks that grow with the graph; a block searches the
    graph of all earlier ones, and its edges are added in both directions.
    """
    n = len(points)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin()) if n else 0
    edges = np.full((n, degree), -1)
    order = np.random.default_rng(1).permutation(n)
    order = np.concatenate([[start], order[order != start]]).astype(int)[:n]
    done = min(1, n)
    while done < n:
        vertices = order[done:done + min(block, done)]
        found, _ = beam_search(points, edges, start, points[vertices], beam)
        edges[vertices] = robust_prune(points, vertices, found, degree)
        _add_reverse(points, edges, vertices, degree)
        done += len(vertices)
    return edges, start


def _add_reverse(points: np.ndarray, edges: np.ndarray, vertices: np.ndarray, degree: int) -> None:
    """Give each new edge its opposite, pruning vertices that get too many."""
    source = np.repeat(vertices, degree)
    target = edges[vertices].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    heads, begin, count = np.unique(target, return_index=True, return_counts=True)
    for low in range(0, int(count.max(initial=0)), degree):  # a popular vertex takes several turns
        more = count > low
        new = np.full((more.sum(), degree), -1)
        for k in range(degree):
            has = count[more] > low + k
            new[has, k] = source[begin[more][has] + low + k]
        edges[heads[more]] = robust_prune(points, heads[more], np.concatenate([edges[heads[more]], new], axis=1), degree)


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors without null or non-finite parts that are not all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vectors.where(F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: its vectors, their smallest ids and its graph, as arrays of bytes.

    All vectors need one length.  ``k`` + 1 ids are kept of equal vectors.
    """
    ship_package_with_tasks()
    shards = max(1, -(-vectors.count() // shard_rows))

    def index(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        all_points = np.stack(group["embedding"].to_numpy()).astype(np.float32)
        points, place = np.unique(all_points, axis=0, return_inverse=True)
        place = place.ravel()
        order = np.argsort(place, kind="stable")
        begin = np.searchsorted(place[order], np.arange(len(points) + 1))
        ids = group["vec_id"].to_numpy()[order]
        turn = np.arange(len(ids)) - begin[place[order]]
        square = (points.astype(float) ** 2).sum(axis=1)
        longer = np.sqrt(np.maximum(square.max() - square, 0)).astype(np.float32)
        edges, start = build_graph(np.column_stack([points, longer]))
        keep = turn <= k
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "start": [start], "width": [points.shape[1]],
                             "points": [points.tobytes()], "longer": [longer.tobytes()],
                             "edges": [edges.astype(np.int32).tobytes()],
                             "owner": [place[order][keep].astype(np.int32).tobytes()],
                             "ids": [ids[keep].astype(np.int64).tobytes()]})

    return (vectors.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
            .repartition(shards, "shard").groupBy("shard").applyInPandas(
                index, "shard int, start int, width int, points binary, longer binary, edges binary, "
                       "owner binary, ids binary"))


def _search(k: int, beam: int):
    def search(batches):
        for batch in batches:
            for row in batch.itertuples():
                points = np.frombuffer(row.points, np.float32).reshape(-1, row.width)
                longer = np.frombuffer(row.longer, np.float32)
                edges = np.frombuffer(row.edges, np.int32).reshape(len(points), -1)
                owner, ids = np.frombuffer(row.owner, np.int32), np.frombuffer(row.ids, np.int64)
                begin = np.searchsorted(owner, np.arange(len(points) + 1))
                query_ids = np.asarray(row.query_ids)
                queries = np.stack([np.asarray(q, np.float32) for q in row.queries])
                wide = np.column_stack([queries, np.zeros(len(queries), np.float32)])
                found, _ = beam_search(np.column_stack([points, longer]), edges, row.start, wide, max(beam, k + 1))
                score = np.einsum("qcd,qd->qc", points[found].astype(float), queries.astype(float))
                rows = []
                for i, own in enumerate(query_ids):
                    mine = [(-s, v) for s, p in zip(score[i], found[i]) if p >= 0
                            for v in ids[begin[p]:begin[p + 1]].tolist() if v != own]
                    rows += [(own, v, -s) for s, v in sorted(mine)[:k]]
                yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = QUERY_BEAM,
            shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, its own id left out.

    Both tables have ``vec_id`` and ``embedding``.  Returns query_id, rank
    (from 1), vec_id and score, ties to the smaller id.  Vectors that are
    null, zero or hold null or non-finite parts take no part; rows without
    an id neither.
    """
    vectors, queries = (usable(t).where("vec_id is not null") for t in (vectors, queries))
    index = stored(build_index(vectors, k, shard_rows), "vector-index")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    packed = stored(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                    .groupBy("block").agg(F.collect_list("vec_id").alias("query_ids"),
                                          F.collect_list("embedding").alias("queries")), "query-blocks")
    # Every shard answers every block: shards are repeated by block number, then joined on it.
    work = (index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .repartition(F.col("shard"), F.col("block")).join(packed, "block"))
    found = work.mapInPandas(_search(k, beam), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
