"""Graph algorithms as iterated DataFrame joins and aggregations.

Iterative algorithms keep their state (labels, ranks, visited sets) in a
DataFrame, one row per node or per pair, and cut the growing lineage by
writing it as Parquet to the session's shared work folder every round, so a
lost executor costs one round, not a recomputation from the start.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medgraph.operators.ranking import row_numbers
from medgraph.session import fresh_dir, materialize, remove_dir

MAX_ROUNDS = 100
SETS_PER_BLOCK = 1000
# Words of 64 bits that share a row where nodes pass on sets of nodes.
MASKS = 16


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df, "round")


def undirected_links(rels: DataFrame, rel_types: Iterable[str] | None = None) -> DataFrame:
    """Distinct (a, b) with a link in either direction, self loops dropped.
    Each undirected link appears twice, once from each end."""
    if rel_types is not None:
        rels = rels.where(F.col("rel_type").isin(list(rel_types)))
    pairs = rels.select(F.col("source").alias("a"), F.col("target").alias("b")).unionByName(
        rels.select(F.col("target").alias("a"), F.col("source").alias("b")))
    return pairs.where(F.col("a") != F.col("b")).distinct()


# ------------------------------------------------------------ components

def star_components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node of the component of every node that has
    a link in ``links`` (a, b). Links may repeat, point either way or loop;
    nodes may be of any ordered type.

    Alternates two steps until nothing changes. Large star: each node hands its
    larger neighbours to the smallest node it knows. Small star: it hands its
    smaller neighbours, and itself, to the smallest of them. Both keep the
    components and never add links, and long chains fold up in a number of
    rounds that grows with the logarithm of the component size. The joins are
    plain equi-joins, so adaptive execution splits the partition of a root with
    very many members. Only the newest round's table is kept.
    """
    spark = links.sparkSession

    def save(frame: DataFrame) -> tuple[DataFrame, str, tuple]:
        path = fresh_dir(spark, "links")
        frame.write.parquet(path)
        saved = spark.read.parquet(path)
        state = saved.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        return saved, path, tuple(state.first())

    current, path, state = save(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while state[0]:
        both = current.select(F.explode(F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
            .alias("link")).select("link.*")
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select("low", F.explode(F.array("a", "b")).alias("a"))
                 .where(F.col("a") != F.col("low")).select("a", F.col("low").alias("b")).distinct())
        new, new_path, new_state = save(small)
        remove_dir(spark, path)
        done = new_state == state
        current, path, state = new, new_path, new_state
        if done:
            break
    return (current.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root")))
            .distinct())


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component): the smallest id by code point of each node's component.
    Nodes without a link are their own component."""
    roots = star_components(links.select("a", "b"))
    return (nodes.select("id").join(roots.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("root", "id").alias("component")))


# -------------------------------------------------------------- PageRank

def pagerank(nodes: DataFrame, arcs: DataFrame, damping: float = 0.85,
             relative_error: float = 1e-3, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, score) solving r = (1-d)/N + d * (sum of r(u)/outdeg(u) over arcs
    u->v + dangling mass / N); scores sum to 1.

    ``arcs`` are distinct (source, target) pairs without self loops. The arc
    table with each source's out-degree is built once; every round joins the
    current ranks to it, sums contributions per target and spreads the mass of
    nodes without out-arcs evenly. One small aggregate per round returns the
    dangling mass and the largest relative change of any score. Near
    convergence a score's remaining error is about d/(1-d) times its last
    change, so rounds stop once every change is below
    relative_error * (1-d)/d.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("score"))
    out = arcs.groupBy("source").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = _checkpoint(arcs.join(out, "source")
                           .select("source", "target", (1.0 / F.col("outdeg")).alias("w")))
    has_out = out.select(F.col("source").alias("id"), F.lit(True).alias("has_out"))
    ranks = _checkpoint(nodes.select("id").join(has_out, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"),
        F.lit(1.0 / n).alias("score")))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    base = (1.0 - damping) / n
    tolerance = relative_error * (1.0 - damping) / damping
    for _ in range(max_rounds):
        contrib = (weighted.join(ranks.select(F.col("id").alias("source"), "score"), "source")
                   .groupBy(F.col("target").alias("id"))
                   .agg(F.sum(F.col("score") * F.col("w")).alias("inflow")))
        new = (ranks.join(contrib, "id", "left").select(
            "id", "has_out", F.col("score").alias("old"),
            (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0))
                                             + F.lit(dangling / n))).alias("score")))
        new = _checkpoint(new)
        stats = new.agg(F.sum(F.when(~F.col("has_out"), F.col("score"))).alias("dangling"),
                        F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))
                        .alias("delta")).first()
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tolerance:
            return ranks.select("id", "score")
    raise RuntimeError(f"scores still change by more than {tolerance:g} after {max_rounds} rounds")


# ------------------------------------------------------------ reachability

def encode_ids(ids: DataFrame) -> DataFrame:
    """(id, code): a long code per distinct id, counted from 0, for joins and shuffles
    on 8-byte keys instead of strings and for places in sets of bits."""
    return row_numbers(ids.select("id").distinct(), [F.col("id")], "code").withColumn("code", F.col("code") - 1)


def reached_sets(arcs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What every node reaches by a directed chain of one or more arcs, as sets.

    Returns (start, depth, block, mask0, mask1, ...) and the codes (id, code) of the nodes.
    ``start`` is a code. Bit b of mask i in a block says that the start reaches code
    (block * MASKS + i) * 64 + b, and that its shortest chain has ``depth`` arcs.
    A start reached again through a cycle is not listed.

    Each round, nodes take over from the next ones what those found in the round before,
    many nodes in a row, so that the pairs are never listed.
    """
    spark = arcs.sparkSession
    codes = materialize(encode_ids(arcs.select(F.col("source").alias("id")).unionByName(
        arcs.select(F.col("target").alias("id")))), "codes")
    coded = _checkpoint(arcs.join(codes.select(F.col("id").alias("source"), F.col("code").alias("start")), "source")
                        .join(codes.select(F.col("id").alias("target"), F.col("code").alias("node")), "target")
                        .select("start", "node").distinct())
    masks = [f"mask{i}" for i in range(MASKS)]
    bit = F.expr("shiftleft(1L, cast(code % 64 as int))")
    newest = _checkpoint(codes.select(
        F.col("code").alias("start"), F.lit(0).alias("depth"), F.floor(F.col("code") / (64 * MASKS)).alias("block"),
        *[F.when(F.floor(F.col("code") / 64) % MASKS == i, bit).otherwise(F.lit(0).cast("long")).alias(m)
          for i, m in enumerate(masks)]))

    def save(frame: DataFrame) -> tuple[DataFrame, str]:
        path = fresh_dir(spark, "seen")
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path), path

    def united(frame: DataFrame) -> DataFrame:
        return frame.groupBy("start", "block").agg(*[F.bit_or(m).alias(m) for m in masks])

    seen, path = save(newest.drop("depth"))
    found, depth = newest.where("depth > 0"), 0
    while True:
        depth += 1
        step = united(coded.join(newest.drop("depth").withColumnRenamed("start", "node"), "node"))
        before = seen.select("start", "block", *[F.col(m).alias(f"old_{m}") for m in masks])
        fresh = [F.col(m).bitwiseAND(F.bitwise_not(F.coalesce(f"old_{m}", F.lit(0).cast("long")))).alias(m)
                 for m in masks]
        newest = _checkpoint(step.join(before, ["start", "block"], "left")
                             .select("start", F.lit(depth).alias("depth"), "block", *fresh)
                             .where(" or ".join(f"{m} != 0" for m in masks)))
        if newest.isEmpty():
            return found, codes
        found = found.unionByName(newest)
        new, new_path = save(united(seen.unionByName(newest.drop("depth"))))
        remove_dir(spark, path)
        seen, path = new, new_path


def reachability(arcs: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """(start, node, depth): every node reachable from each start by a directed
    chain of one or more arcs, with its shortest chain length.

    A start reached again through a cycle is not listed. ``starts`` (column ``start``)
    defaults to every arc source. See ``reached_sets``.
    """
    sets, codes = reached_sets(arcs)
    names = {c: codes.select(F.col("code").alias(f"{c}_code"), F.col("id").alias(c)) for c in ("start", "node")}
    sets = sets.withColumnRenamed("start", "start_code").join(names["start"], "start_code")
    if starts is not None:
        sets = sets.join(starts, "start", "left_semi")
    words = sets.select("start", "depth", "block", F.posexplode(F.array(*[f"mask{i}" for i in range(MASKS)])).alias("at", "mask"))
    bits = words.where("mask != 0").select(
        "start", "depth", "mask", F.expr(f"(block * {MASKS} + at) * 64").alias("first"),
        F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).where("getbit(mask, bit) = 1")
    return (bits.withColumn("node_code", F.col("first") + F.col("bit")).join(names["node"], "node_code")
            .select("start", "node", "depth"))


def path_lengths(pairs: DataFrame, links: DataFrame, most: int) -> DataFrame:
    """(a, b, hops) for the distinct ``pairs`` (a, b) of different nodes that a path of at
    most ``most`` links joins, with the length of the shortest.

    ``links`` holds each undirected link from both its ends (a, b). Most nodes that aren't
    linked have a neighbour in common, which the end with fewer links finds without
    following those of a hub. Only pairs without one go on, with the neighbours of either
    end in turn in its place.
    """
    links = _checkpoint(links)
    degrees = _checkpoint(links.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("links")))

    def ordered(rows: DataFrame) -> DataFrame:
        """``rows`` with columns near and far, near being the one with fewer links."""
        ends = {c: F.struct(F.col(f"{c}_links").alias("links"), F.col(c).alias("node")) for c in ("near", "far")}
        for c in ends:
            rows = rows.join(degrees.select(F.col("node").alias(c), F.col("links").alias(f"{c}_links")), c)
        return (rows.withColumn("low", F.least(*ends.values())).withColumn("high", F.greatest(*ends.values()))
                .withColumn("near", F.col("low.node")).withColumn("far", F.col("high.node"))
                .drop("near_links", "far_links", "low", "high"))

    def moved(rows: DataFrame, end: str) -> DataFrame:
        return rows.join(links.select(F.col("a").alias(end), F.col("b").alias("next")), end).drop(end).withColumnRenamed(
            "next", end)

    direct = links.select(F.col("a").alias("near"), F.col("b").alias("far"))
    left = _checkpoint(ordered(pairs.select("a", "b", F.col("a").alias("near"), F.col("b").alias("far"))))
    found = left.join(direct, ["near", "far"], "left_semi").select("a", "b", F.lit(1).alias("hops"))
    left = left.join(direct, ["near", "far"], "left_anti")
    for hops in range(2, most + 1):
        if hops > 2:
            left = moved(left, "near" if hops % 2 else "far").distinct()
        left = _checkpoint(left)
        if left.isEmpty():
            break
        ends = ordered(left.select("near", "far", F.col("near").alias("x"), F.col("far").alias("y")).distinct())
        meeting = moved(ends, "near").join(direct, ["near", "far"], "left_semi").select(
            F.col("x").alias("near"), F.col("y").alias("far")).distinct()
        met = _checkpoint(left.join(meeting, ["near", "far"], "left_semi").select("a", "b").distinct())
        found = found.unionByName(met.withColumn("hops", F.lit(hops)))
        left = left.join(met, ["a", "b"], "left_anti")
    return found


# ------------------------------------------------------- set similarity

def element_pairs(members: DataFrame) -> DataFrame:
    """(a, b) once for every element that two sets of ``members`` (set, element) share,
    a < b by code point.

    An element of very many sets is split into blocks, and every two blocks meet in a
    join key of their own, so that no single task has to pair all of its sets.
    """
    blocks = members.groupBy("element").agg(
        F.ceil(F.count(F.lit(1)) / SETS_PER_BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "element").select(
        "set", "element", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    left = dealt.select(F.col("set").alias("a"), "element", "own", "other")
    right = dealt.select(F.col("set").alias("b"), "element", F.col("other").alias("own"),
                         F.col("own").alias("other"))
    return left.join(right, ["element", "own", "other"]).where(F.col("a") < F.col("b")).select("a", "b")


def overlapping_pairs(members: DataFrame, min_shared: int) -> DataFrame:
    """(a, b, shared, jaccard) for pairs of sets sharing at least ``min_shared``
    elements, a < b by code point. ``members`` holds distinct (set, element).

    Sets that share enough elements share one beyond any ``min_shared`` - 1 of them. So
    that many of the most common elements, which nearly all sets may hold, pair no sets.
    Each set notes in a bit whether it holds them, and pairs found by others compare bits.
    """
    members = materialize(members, "set-members")
    widest = [r["element"] for r in members.groupBy("element").agg(F.count(F.lit(1)).alias("sets"))
              .orderBy(F.desc("sets"), "element").limit(min(min_shared - 1, 63)).collect()]
    bit = F.lit(0).cast("long")
    for i, element in enumerate(widest):
        bit = F.when(F.col("element") == element, F.lit(1 << i).cast("long")).otherwise(bit)
    sets = members.groupBy("set").agg(F.count(F.lit(1)).alias("size"), F.bit_or(bit).alias("wide"))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set").alias(name), F.col("size").alias(f"size_{name}"),
                           F.col("wide").alias(f"wide_{name}"))

    shared = F.col("others") + F.bit_count(F.col("wide_a").bitwiseAND(F.col("wide_b")))
    return (element_pairs(members.where(bit == 0)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("others"))
            .where(F.col("others") >= min_shared - len(widest))
            .join(side("a"), "a").join(side("b"), "b").withColumn("shared", shared)
            .where(F.col("shared") >= min_shared)
            .select("a", "b", "shared",
                    (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
                    .alias("jaccard")))


# ---------------------------------------------------------- clustering

def clustering(links: DataFrame) -> DataFrame:
    """(id, links, triangles, clustering) of every node in ``links``, which holds each
    undirected link from both its ends (a, b).

    Links are turned towards the end with more links. Even a hub then has few
    outgoing ones, at most the root of twice their number, so pairing them stays cheap.
    Nodes are numbered in that order, which keeps lists of them short.
    """
    links = _checkpoint(links)
    degrees = _checkpoint(row_numbers(links.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("links")),
                                      [F.col("links"), F.col("id")], "code"))
    ends = {c: degrees.select(F.col("id").alias(c), F.col("code").alias(f"code_{c}")) for c in ("a", "b")}
    turned = _checkpoint(links.where(F.col("a") < F.col("b")).join(ends["a"], "a").join(ends["b"], "b").select(
        F.least("code_a", "code_b").alias("low"), F.greatest("code_a", "code_b").alias("high")))
    # Each node sends its neighbours as one list to every one of them, to be compared with theirs.
    lists = _checkpoint(turned.groupBy("low").agg(F.array_sort(F.collect_list("high")).alias("nexts")))
    sent = lists.select(F.col("low").alias("corner"), "nexts", F.posexplode("nexts").alias("at", "low")).select(
        "corner", "low", F.slice("nexts", F.col("at") + 2, F.size("nexts")).alias("others")).where(F.size("others") > 0)
    closed = sent.join(lists, "low").select("corner", "low", F.array_intersect("others", "nexts").alias("closing"))
    triangles = (closed.where(F.size("closing") > 0)
                 .select(F.explode(F.concat(
                     F.array(*(F.struct(F.col(c).alias("code"), F.size("closing").alias("n")) for c in ("corner", "low"))),
                     F.transform("closing", lambda c: F.struct(c.alias("code"), F.lit(1).alias("n"))))).alias("end"))
                 .groupBy("end.code").agg(F.sum("end.n").alias("triangles")))
    found = F.coalesce("triangles", F.lit(0).cast("long"))
    pairs = F.col("links") * (F.col("links") - 1) / 2
    return degrees.join(triangles, "code", "left").select(
        "id", "links", found.alias("triangles"), F.when(F.col("links") > 1, found / pairs).alias("clustering"))


# --------------------------------------------------------- communities

def label_propagation(nodes: DataFrame, links: DataFrame, rounds: int = 20) -> DataFrame:
    """(id, community) by label propagation: a node adopts the label most
    common among its neighbours (ties to the smallest label). Nodes update in
    two alternating halves, which stops the two-colour oscillation of fully
    synchronous updates. Isolated nodes keep their own label.

    Labels that still change after ``rounds`` are settled by ``_settle_labels``."""
    links = _checkpoint(links)
    labels = _checkpoint(nodes.select("id", F.col("id").alias("label"),
                                      (F.abs(F.xxhash64("id")) % 2).alias("half")))
    for r in range(rounds):
        votes = (links.join(labels.select(F.col("id").alias("b"), "label"), "b")
                 .groupBy(F.col("a").alias("id"), "label").agg(F.count(F.lit(1)).alias("n")))
        best = votes.groupBy("id").agg(
            F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("best"))
        new = labels.join(best, "id", "left").select(
            "id", F.when((F.col("half") == r % 2) & F.col("best").isNotNull(), F.col("best"))
            .otherwise(F.col("label")).alias("label"), "half")
        new = _checkpoint(new)
        changed = (new.join(labels.select("id", F.col("label").alias("old")), "id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0 and r % 2 == 1:
            break
    return _settle_labels(labels.select("id", "label"), links).select("id", F.col("label").alias("community"))


def _settle_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, label), changed until no node has a label that is more common among
    its neighbours than its own.

    Of neighbours that would both change, only one does in a round. Every change then adds
    to the links between equal labels, so the rounds come to an end.
    """
    turn = 0
    while True:
        own = labels.select(F.col("id").alias("a"), F.col("label").alias("own"))
        votes = (links.join(labels.select(F.col("id").alias("b"), "label"), "b")
                 .groupBy("a", "label").agg(F.count(F.lit(1)).alias("n")).join(own, "a"))
        unsettled = _checkpoint(
            votes.groupBy("a").agg(F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("best"),
                                   F.max("n").alias("most"),
                                   F.sum(F.when(F.col("label") == F.col("own"), F.col("n")).otherwise(0)).alias("agree"))
            .where("most > agree").select("a", "best", F.struct(F.xxhash64("a", F.lit(turn)), "a").alias("order")))
        if unsettled.isEmpty():
            return labels
        later = (links.join(unsettled, "a")
                 .join(unsettled.select(F.col("a").alias("b"), F.col("order").alias("other")), "b")
                 .where(F.col("other") < F.col("order")).select("a").distinct())
        moving = unsettled.join(later, "a", "left_anti").select(F.col("a").alias("id"), "best")
        labels = _checkpoint(labels.join(moving, "id", "left").select("id", F.coalesce("best", "label").alias("label")))
        turn += 1
