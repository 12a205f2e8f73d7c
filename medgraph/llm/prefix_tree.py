"""The tree of conversation beginnings: what conversations share from their first turn on.

Equal conversations count once, with their number. They are sorted by their turns,
and every stretch of that order is a shard whose beginnings form a double-array
trie: turns have dense numbers, BASE of a node plus the number of a turn is the
place of the next node, and CHECK there names the node it came from. A shard knows
all about its nodes but for those on its two edges, which its neighbours may hold
too. Only these few are merged across shards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medgraph.llm.common import words
from medgraph.session import materialize

# Turns in one trie; bounds the memory of a task.
SHARD_TURNS = 1 << 20
# Conversation numbers that are listed together before they are hashed.
LISTED_TOGETHER = 1 << 16
TRIES = 200
NOTHING = hashlib.sha256().hexdigest()

NODE_FIELDS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string, path long, counted boolean, key binary, "
               "parent_key binary, words long, childless boolean")


def ordered_turns(turn: str = "turn", role: str = "role", text: str = "text") -> Column:
    """Aggregate: the (role, text) of all turns in order, null turns first. Turns with one
    number are ordered by role and text; a null role or text is empty."""
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in (role, text)]
    listed = F.array_sort(F.collect_list(F.struct(F.col(turn).isNotNull().alias("numbered"),
                                                  F.coalesce(F.col(turn), F.lit(0)).alias("turn"), *filled)))
    return F.transform(listed, lambda t: F.struct(t[role].alias("role"), t[text].alias("text")))


class DoubleArray:
    """A trie whose node 0 is the root. Nodes are places in ``base`` and ``check``."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0] = 0
        self.used, self.free = 1, np.empty(0, np.int64)

    def _reach(self, end: int) -> None:
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])
        self.used = max(self.used, end)

    def _place(self, parent: int, turns: np.ndarray) -> None:
        """Finds a BASE at which all next nodes fall on free places."""
        low, span = int(turns.min()), int(turns.max() - turns.min()) + 1
        for start in self.free[:TRIES].tolist():
            if start + span <= self.used and (self.check[start - low + turns] < 0).all():
                break
        else:
            start = self.used
            self._reach(start + span)
        self.base[parent] = start - low
        self.check[start - low + turns] = parent

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Adds the distinct steps (parent, turn), grouped by parent; no parent has any yet."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(first, append=len(parents))
        if (sizes > 1).any():
            for at, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                self._place(int(parents[at]), turns[at:at + size])
            self.free = np.flatnonzero(self.check[:self.used] < 0)
        # Nodes with one way on take any free place.
        alone = first[sizes == 1]
        spare, self.free = self.free[:len(alone)], self.free[len(alone):]
        start = self.used
        self._reach(start + len(alone) - len(spare))
        places = np.concatenate([spare, np.arange(start, self.used)])
        self.base[parents[alone]] = places - turns[alone]
        self.check[places] = parents[alone]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The node after each turn, or -1 where the trie has none."""
        to = self.base[nodes] + turns
        inside = (to > 0) & (to < self.used)
        return np.where(inside & (self.check[np.where(inside, to, 0)] == nodes), to, -1)


def dense_numbers(keys: list[bytes], depths: np.ndarray) -> np.ndarray:
    """A number from 0 for every distinct key. Keys that first appear at one depth get
    neighbouring numbers, which packs the trie tightly."""
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(k, len(known)) for k in keys], np.int64)
    order = np.argsort(depths, kind="stable")
    first = np.unique(numbers[order], return_index=True)[1]
    renamed = np.empty(len(known), np.int64)
    renamed[np.argsort(first)] = np.arange(len(known))
    return renamed[numbers]


def shard_nodes(rows: list[dict], path: int) -> pa.RecordBatch:
    """The nodes of one shard, given its distinct conversations in sorted order. Those on
    the first and last conversation carry the number of that path, ``path`` and
    ``path + 1``, and a key; the values of a node on both count once."""
    lengths = np.array([len(r["keys"]) for r in rows])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    keys = [k for r in rows for k in r["keys"]]
    turns = dense_numbers(keys, np.arange(len(keys)) - np.repeat(starts, lengths))
    trie, levels = DoubleArray(), []
    at, visited = np.zeros(len(rows), np.int64), np.empty(len(keys), np.int64)
    open_ = np.flatnonzero(lengths > 0)
    while len(open_):
        place = starts[open_] + len(levels)
        fresh = (np.diff(at[open_], prepend=-1) != 0) | (np.diff(turns[place], prepend=-1) != 0)
        trie.add(at[open_][fresh], turns[place][fresh])
        at[open_] = visited[place] = trie.step(at[open_], turns[place])
        levels.append(at[open_][fresh])
        open_ = open_[lengths[open_] > len(levels)]

    size, parent = trie.used, trie.check[:trie.used]
    count = np.array([r["n"] for r in rows])
    smallest = np.array([r["conv_id"] for r in rows])
    convs, first = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    np.add.at(convs, visited, np.repeat(count, lengths))
    np.minimum.at(first, visited, np.repeat(smallest, lengths))
    convs[0], first[0] = count.sum(), smallest.min()
    size_of_turn, depth = np.zeros(size, np.int64), np.zeros(size, np.int64)
    size_of_turn[visited] = [w for r in rows for w in r["words"]]
    digests = np.full(size, NOTHING, object)
    digests[at] = [r["ends"] for r in rows]
    nodes = np.concatenate([np.zeros(1, np.int64), *levels])
    children = np.bincount(parent[nodes[1:]], minlength=size)
    childless = children == 0
    leaves, saved = childless.astype(np.int64), (convs - 1) * size_of_turn
    for number, level in reversed([*enumerate(levels, 1)]):
        depth[level] = number
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])

    edge_keys, edges = {}, []
    for side, row in enumerate((0, len(rows) - 1)):
        digest = hashlib.md5()
        walk = [0, *visited[starts[row]:ends[row]].tolist()]
        for node, key in zip(walk, [b"", *rows[row]["keys"]]):
            digest.update(key)
            edges.append((node, path + side, node not in edge_keys))
            edge_keys.setdefault(node, digest.digest())
    on_edge = np.zeros(size, bool)
    on_edge[list(edge_keys)] = True
    inner = nodes[~on_edge[nodes]]
    # Neighbouring shards add to the nodes on the edge, which are told apart later.
    children -= np.bincount(parent[[n for n in edge_keys if n]], minlength=size)
    chosen = np.concatenate([inner, np.array([e[0] for e in edges])])
    counted = np.array([True] * len(inner) + [e[2] for e in edges])

    def tally(values: np.ndarray) -> pa.Array:
        return pa.array(np.where(counted, values[chosen], 0))

    blank = [None] * len(inner)
    up = parent[chosen]
    return pa.RecordBatch.from_arrays([
        pa.array(first[chosen]), pa.array(depth[chosen]), pa.array(first[up], mask=on_edge[up]),
        tally(convs), tally(children), tally(leaves), tally(saved), pa.array(digests[chosen], pa.string()),
        pa.array(blank + [e[1] for e in edges], pa.int64()), pa.array(counted),
        pa.array(blank + [edge_keys[e[0]] for e in edges], pa.binary()),
        pa.array([edge_keys[u] if n and on_edge[u] else None for n, u in zip(chosen.tolist(), up.tolist())],
                 pa.binary()),
        pa.array(size_of_turn[chosen]), pa.array(childless[chosen])],
        [f.split()[0] for f in NODE_FIELDS.split(", ")])


def _member_digests(convs: DataFrame) -> DataFrame:
    """(whole, ends): the SHA-256 of the ascending ids of equal conversations. Ids are joined
    in pieces first, so that the task that hashes a very common one reads few rows."""
    pieces = (convs.groupBy("whole", F.floor(F.col("conv_id") / LISTED_TOGETHER).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def pairs(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                           pa.array([r[1] for r in rows], pa.string())], ["whole", "ends"])

    def digest(batches):
        whole, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == whole:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((whole, state.hexdigest()))
                whole, state = key, hashlib.sha256(ids.encode())
            yield pairs(done)
        yield pairs([(whole, state.hexdigest())] if state else [])

    return (pieces.repartition("whole").sortWithinPartitions("whole", "piece").select("whole", "ids")
            .mapInArrow(digest, "whole binary, ends string"))


def _all_nodes(convs: DataFrame) -> DataFrame:
    """The nodes of all shards, see ``shard_nodes``."""
    distinct = (convs.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"),
                                           F.first("keys").alias("keys"), F.first("words").alias("words"))
                .join(_member_digests(convs), "whole"))

    def build(batches):
        rows, turns, path = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for row in batch.to_pylist():
                rows.append(row)
                turns += len(row["keys"]) + 1
                if turns >= SHARD_TURNS:
                    yield shard_nodes(rows, path)
                    rows, turns, path = [], 0, path + 2
        if rows:
            yield shard_nodes(rows, path)

    return (distinct.select("keys", "words", "n", "conv_id", "ends")
            .repartitionByRange("keys").sortWithinPartitions("keys").mapInArrow(build, NODE_FIELDS))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``conversations`` has one row for each: conv_id and ``turns``, an array of (role, text)
    that may be empty. A beginning is known by the smallest conversation that has it and
    its depth in turns. n_convs conversations have it; n_children beginnings are one turn
    longer; of its subtree, itself included, n_leaves have none that are longer, and
    saved_tokens are the words that needn't be read again when each turn is read once.
    ends_sha256 is made of the ids of the conversations that end there. Rows without an id
    are left out, and without any row there is no tree.
    """
    key = F.transform("turns", lambda t: F.unhex(F.md5(F.concat_ws(
        ":", F.length(t["role"]).cast("string"), t["role"], t["text"]).cast("binary"))))
    sizes = F.transform("turns", lambda t: F.size(words(t["text"])).cast("long"))
    convs = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", key.alias("keys"), sizes.alias("words"))
    whole = F.unhex(F.md5(F.concat_ws("", F.transform("keys", lambda k: F.hex(k))).cast("binary")))
    convs = materialize(convs.withColumn("whole", whole), "turn-keys")
    nodes = materialize(_all_nodes(convs), "tree-nodes")

    # A node that m shards hold was taken once too often in m - 1 of them, both where its
    # words count as read once and where it has no longer beginning.
    edges = nodes.where(F.col("path").isNotNull())
    merged = materialize(edges.where("counted").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.min(F.when(F.col("ends_sha256") != NOTHING, F.col("ends_sha256"))).alias("ends"),
        F.min("path").alias("path"), ((F.count(F.lit(1)) - 1) * F.max("words")).alias("more_saved"),
        (F.min("childless").cast("long") - F.sum(F.col("childless").cast("long"))).alias("more_leaves")), "edges")
    # The corrections of a node count for all nodes above it, which lie on the same path.
    below = Window.partitionBy("path").orderBy(F.desc("depth"))
    fixes = (edges.select("path", "key", "depth").join(merged.select("path", "key", "more_saved", "more_leaves"),
                                                      ["path", "key"], "left")
             .select("key", *(F.sum(F.coalesce(c, F.lit(0))).over(below).alias(c)
                              for c in ("more_saved", "more_leaves")))
             .groupBy("key").agg(F.sum("more_saved").alias("fix_saved"), F.sum("more_leaves").alias("fix_leaves")))
    longer = merged.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("longer"))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("known_parent"))
    shared = (merged.join(fixes, "key").join(longer, "key", "left").select(
        "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        (F.col("n_children") + F.coalesce("longer", F.lit(0))).alias("n_children"),
        (F.col("n_leaves") + F.col("fix_leaves")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("fix_saved")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256"), "parent_key"))
    inner = nodes.where(F.col("path").isNull()).select(shared.columns)
    return (inner.unionByName(shared).join(parents, "parent_key", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "known_parent"))
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", "ends_sha256"))
