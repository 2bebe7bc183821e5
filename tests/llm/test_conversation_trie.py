"""The prefix trie against a brute-force one.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from monthcast.llm.conversation_trie import conversation_paths, prefix_nodes, turns_before, turns_from


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes from every beginning of every conversation."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = set()
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in subtree if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in subtree)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(len(m) == len(node) + 1 for m in subtree), len(leaves),
                 sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def turn_rows(spark, conversations):
    rows = [(c, i if i else None, role or None, text or None, 1) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)


@pytest.mark.parametrize("container", [1, 3, 1000])
def test_nodes_match_brute_force(spark, container):
    rng = random.Random(2)
    conversations = {}
    for c in range(70):
        turns = [("user", "é" * rng.randrange(3)), ("", "")] if c % 10 else [("system", "only")]
        conversations[c * 40_000 - 9] = turns + [(rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(rng.randrange(5))]
    for c in range(10, 20):  # many copies, and a long beginning that all share
        conversations[c] = [("user", "same")] * 30
    conversations[21] = [("user", "same")] * 30 + [("user", "more")]
    conversations[22] = [("user", "same")] * 12
    got = prefix_nodes(conversation_paths(turn_rows(spark, conversations)), container).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, brute_force(conversations)))


@pytest.mark.parametrize("container", [1, 1000])
def test_conversations_without_turns_end_at_the_root(spark, container):
    paths = spark.createDataFrame([(3, None), (1, b""), (2, b"x" * 20), (None, b"x" * 20)], "conv_id long, path binary")
    root = prefix_nodes(paths, container).where("depth = 0").first()
    assert (root["conv_id"], root["n_convs"], root["n_children"], root["n_leaves"]) == (1, 3, 1, 1)
    assert root["ends_sha256"] == hashlib.sha256(b"1,3").hexdigest() and root["parent_conv_id"] is None
    assert prefix_nodes(paths.where("false"), container).count() == 0


def test_paths_are_cut_between_turns(spark):
    path = F.lit(b"a" * 20 + b"b" * 20)
    row = spark.range(1).select(turns_before(path, F.lit(1)), turns_from(path, F.lit(1)), turns_from(path, F.lit(5))).first()
    assert [bytes(x) for x in row] == [b"a" * 20, b"b" * 20, b""]
