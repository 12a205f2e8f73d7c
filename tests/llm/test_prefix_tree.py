import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from medgraph.llm import prefix_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, n long"


def plain_tree(convs):
    """The nodes of {conv_id: turns}, by listing every beginning of every conversation."""
    members, kids = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                kids[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    rows, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(below[k][0] for k in kids[node]) or 1
        saved = sum(below[k][1] for k in kids[node])
        if node:
            saved += (len(members[node]) - 1) * len(node[-1][1].split())
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in members[node] if len(convs[c]) == len(node))
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                     len(kids[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up(rng, count):
    """Invented conversations with hot first turns, copies and beginnings of each other."""
    turns = [(r, " ".join(["word"] * n + [str(i)])) for i, (r, n) in enumerate(
        [("user", 2), ("user", 5), ("assistant", 1), ("", 0), ("user", 0), ("assistant", 9)])]
    convs = {}
    for i in range(count):
        convs[i * 7 % 1001] = ([turns[0]] * rng.randint(0, 2) + rng.choices(turns, k=rng.randint(0, 5)))
    convs.update({2000 + i: [turns[1]] * 3 for i in range(40)} | {3000: [turns[2]] * 300})
    return convs


@pytest.mark.parametrize("shard_turns", [5, 60, 1 << 20])
def test_tree_equals_listing_all_beginnings(spark, monkeypatch, shard_turns):
    # Small shards, so that many nodes lie on an edge and are merged.
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_tree, "LISTED_TOGETHER", 7)
    convs = made_up(random.Random(4), 400)
    docs = spark.createDataFrame([(c, t, 0) for c, t in convs.items()], SCHEMA).repartition(5)
    got = sorted((tuple(r) for r in prefix_tree.prefix_tree(docs).collect()), key=repr)
    assert got == plain_tree(convs)


def test_trie_keeps_steps_apart():
    rng = np.random.default_rng(6)
    trie, known = prefix_tree.DoubleArray(), {}
    nodes = np.zeros(1, np.int64)
    for _ in range(4):
        steps = [(int(p), int(t)) for p in nodes for t in rng.choice(500, rng.integers(0, 5), replace=False)]
        parents, turns = (np.array(x, np.int64) for x in zip(*steps or [(0, 1)]))
        trie.add(parents, turns)
        nodes = trie.step(parents, turns)
        assert (nodes > 0).all()
        known.update(zip(zip(parents.tolist(), turns.tolist()), nodes.tolist()))
    assert len(set(known.values())) == len(known)
    for parent in {p for p, _ in known}:
        to = trie.step(np.full(500, parent), np.arange(500)).tolist()
        assert {(parent, t): n for t, n in enumerate(to) if n >= 0} == {k: n for k, n in known.items() if k[0] == parent}


def test_odd_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_tree.prefix_tree(empty).count() == 0
    rows = [(None, [("user", "a b")], 1), (5, [], 1)]
    got = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())]


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "n"), (1, 1, "b", None), (1, 1, "a", "z"), (1, 1, "a", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = turns.groupBy("conv_id").agg(prefix_tree.ordered_turns().alias("t")).first()["t"]
    assert [tuple(t) for t in got] == [("", "n"), ("a", "z"), ("a", "z"), ("b", ""), ("b", "x")]
