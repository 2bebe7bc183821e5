"""Which beginnings conversations share, as the nodes of a prefix trie.

A conversation is the string of its turns' ids, and a burst trie keeps such
strings in containers below its upper nodes.  All start in one container.
One with too many different conversations bursts: the turns that all its
members share become nodes at once, and the rest goes to a new container for
each next turn.  When every container is small it is sorted, and one sweep
over neighbours opens and closes its nodes.  Statistics of upper nodes are
added up from what lies below them.

Equal conversations are one member with a count from the start, so no number
of copies makes a container large.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.common import stored, whole_text
from monthcast.operators.forecast import ship_package_with_tasks

TURN = 20  # bytes of a turn's id: MD5 of role and text, then the text's length in bytes
CONTAINER = 1000  # different conversations that a container holds before it bursts
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``, the ids of its turns side by side, from one row per turn.

    Turns are ordered by ``turn``, null first; equal ones by role and the
    first 100 characters of the text, then by id.  Null roles and texts count
    as empty.  Rows without ``conv_id`` are left out.
    """
    role, text = whole_text(F.col("role")), whole_text(F.col("text"))
    key = F.concat(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)),
                   F.lpad(F.lower(F.hex(F.octet_length(text))), 8, "0"))
    return (turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", role.alias("role"), F.left(text, F.lit(100)).alias("begins"), key.alias("key")).alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["key"].alias("keys"))
            .select("conv_id", F.unhex(F.array_join("keys", "")).alias("path")))


def turns_before(path: Column, n: Column) -> Column:
    """The first ``n`` turns of a path."""
    return path.substr(F.lit(1), n * TURN)


def turns_from(path: Column, n: Column) -> Column:
    """What follows the first ``n`` turns of a path."""
    return path.substr(n * TURN + 1, F.octet_length(path))


def _shared_turns(a: Column, b: Column) -> Column:
    """Number of turns that two paths have in common at their start."""
    both = F.least(F.octet_length(a), F.octet_length(b)) / TURN
    same = F.transform(F.sequence(F.lit(0), both.cast("int")), lambda i: (i < both) & (
        a.substr(i * TURN + 1, F.lit(TURN)) == b.substr(i * TURN + 1, F.lit(TURN))))
    return (F.array_position(same, False) - 1).cast("int")


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """One row per different path: its smallest conv_id, count and digest of all its ids."""
    blocks = (paths.where("conv_id is not null")
              .groupBy(F.coalesce("path", F.lit(b"")).alias("path"), F.shiftright("conv_id", 16).alias("block"))
              .agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def join(batches):
        path = digest = None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if path != row.path:
                    if path is not None:
                        rows.append((path, first, n, digest.hexdigest()))
                    path, first, n, digest = row.path, row.first, 0, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(row.ids.encode())
                n += row.n
            yield pd.DataFrame(rows, columns=["path", "conv_id", "n", "ends_sha256"])
        if path is not None:
            yield pd.DataFrame([(path, first, n, digest.hexdigest())], columns=["path", "conv_id", "n", "ends_sha256"])

    return (blocks.repartition("path").sortWithinPartitions("path", "block").select("path", "first", "n", "ids")
            .mapInPandas(join, "path binary, conv_id long, n long, ends_sha256 string"))


class _Node:
    """An open node of the sweep; ``done`` holds its closed children until its smallest member is known."""

    __slots__ = ("size", "first", "n", "children", "leaves", "saved", "ends", "done")

    def __init__(self, size):
        self.size, self.first, self.n, self.ends = size, None, 0, NO_ENDS
        self.children = self.leaves = self.saved = 0
        self.done = []


_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
_COLUMNS = [c.split()[0] for c in _NODE.split(", ")]


def _sweep(batches):
    """Nodes of sorted containers; the top of each has ``under`` set and no parent yet."""
    nodes, out, under, top, before = [], [], None, 0, None

    def close(depth):
        while len(nodes) > depth - top:
            node, at = nodes.pop(), top + len(nodes)
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.size
            out.extend((None, c[0], at + 1, node.first, *c[1:]) for c in node.done)
            row = (node.first, node.n, node.children, node.leaves, node.saved, node.ends)
            if not nodes:
                out.append((under, row[0], at, None, *row[1:]))
                continue
            parent = nodes[-1]
            parent.first = node.first if parent.first is None else min(parent.first, node.first)
            parent.n += node.n
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.done.append(row)

    for batch in batches:
        for row in batch.itertuples(index=False):
            path, length = row.path, len(row.path) // TURN
            shared = top
            if before is None or row.container != before[0]:
                close(top)
                under, top = row.under, row.depth
                shared = top - 1
            else:
                end = min(length, len(before[1]) // TURN)
                while shared < end and path[shared * TURN:shared * TURN + TURN] == before[1][shared * TURN:shared * TURN + TURN]:
                    shared += 1
                close(shared + 1)
            for depth in range(shared + 1, length + 1):
                nodes.append(_Node(int.from_bytes(path[depth * TURN - 4:depth * TURN], "big") if depth else 0))
            last = nodes[-1]
            last.first, last.n, last.ends = row.conv_id, row.n, row.ends_sha256
            before = (row.container, path)
        yield pd.DataFrame(out, columns=["under", *_COLUMNS])
        out.clear()
    close(top)
    yield pd.DataFrame(out, columns=["under", *_COLUMNS])


def _prefix_id(path: Column, depth: Column) -> Column:
    return F.unhex(F.md5(turns_before(path, depth)))


def prefix_nodes(paths: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths`` (``conv_id``, ``path``).

    Columns: conv_id (smallest member), depth (turns), parent_conv_id
    (smallest member of the beginning one turn shorter; null for the root),
    n_convs (members), n_children, n_leaves (beginnings without longer ones
    in its subtree, itself included), saved_tokens (bytes of last turns that
    a shared cache spares, over the subtree), ends_sha256 (digest of the ids
    of conversations that end here, ascending, comma-joined).

    The root has depth 0 and no text.  Null and empty paths end there.  Rows
    without ``conv_id`` are left out, repeated ones count again; without
    conversations there is no root either.
    """
    ship_package_with_tasks()
    rows = stored(_distinct_paths(paths), "distinct-conversations").withColumns({
        "depth": F.lit(0), "under": F.lit(None).cast("binary"), "container": F.lit(b"")})
    small, bursts = None, []
    while True:
        members = rows.groupBy("container").agg(
            F.count(F.lit(1)).alias("members"), F.min("path").alias("path"), F.max("path").alias("last_path"),
            F.any_value("depth").alias("top"), F.any_value("under").alias("under"), F.min("conv_id").alias("conv_id"),
            F.sum("n").alias("n_convs"), F.min_by("ends_sha256", "path").alias("ends_sha256"))
        burst = stored(members.where(F.col("members") > container)
                       .withColumn("depth", _shared_turns(F.col("path"), F.col("last_path")))
                       .withColumn("ends_here", F.octet_length("path") == F.col("depth") * TURN)
                       .withColumn("path", turns_before(F.col("path"), F.col("depth")))
                       .withColumn("id", F.unhex(F.md5("path"))).drop("members", "last_path"), "burst-containers")
        marked = rows.join(burst.select("container", F.col("depth").alias("shared")), "container", "left")
        kept = marked.where("shared is null").drop("shared")
        small = kept if small is None else small.unionByName(kept)
        if burst.isEmpty():
            break
        bursts.append(burst)
        rows = stored(marked.where(F.octet_length("path") > F.col("shared") * TURN)
                      .withColumns({"depth": F.col("shared") + 1, "under": _prefix_id(F.col("path"), F.col("shared")),
                                    "container": _prefix_id(F.col("path"), F.col("shared") + 1)}).drop("shared"), "burst-members")
    swept = stored(small.repartition("container").sortWithinPartitions("container", "path")
                   .select("container", "under", "depth", "path", "conv_id", "n", "ends_sha256")
                   .mapInPandas(_sweep, f"under binary, {_NODE}"), "swept-nodes")
    return _with_upper_nodes(swept, bursts) if bursts else swept.drop("under")


def _with_upper_nodes(swept: DataFrame, bursts: list[DataFrame]) -> DataFrame:
    """Add the nodes of burst containers, from the lowest up, and name the parents of those below."""
    below = swept.where("under is not null").groupBy("under").agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    chains = []
    for burst in reversed(bursts):
        sums = below.groupBy(F.col("under").alias("id")).agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
        # All turns from the container's top to where it burst have the same members.
        spared = F.transform(F.sequence("top", "depth"), lambda d: F.struct(
            d.alias("at"), F.when(d > 0, (F.col("n_convs") - 1) * F.conv(F.hex(F.col("path").substr(d * TURN - 3, F.lit(4))), 16, 10)
                                  .cast("long")).otherwise(F.lit(0).cast("long")).alias("saved")))
        chain = stored(burst.join(sums, "id").withColumn("spared", spared), "upper-nodes")
        chains.append(chain)
        whole = F.col("saved_tokens") + F.aggregate("spared", F.lit(0).cast("long"), lambda s, x: s + x["saved"])
        below = below.unionByName(chain.where("under is not null").select(
            "under", F.lit(1).cast("long").alias("n_children"), "n_leaves", whole.alias("saved_tokens")))
    upper = chains[0]
    for chain in chains[1:]:
        upper = upper.unionByName(chain)
    each = upper.withColumn("node", F.explode("spared"))
    at = F.col("node.at")
    lower = F.aggregate(F.filter("spared", lambda x: x["at"] >= at), F.lit(0).cast("long"), lambda s, x: s + x["saved"])
    last = at == F.col("depth")
    upper_nodes = each.select(
        F.when(at == F.col("top"), F.col("under")).alias("under"), "conv_id", at.cast("long").alias("depth"),
        F.when(at > F.col("top"), F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved_tokens") + lower).alias("saved_tokens"),
        F.when(last & F.col("ends_here"), F.col("ends_sha256")).otherwise(NO_ENDS).alias("ends_sha256"))
    parents = upper.select(F.col("id").alias("under"), F.col("conv_id").alias("_parent"))
    return (swept.unionByName(upper_nodes).join(parents, "under", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).select(*_COLUMNS))
