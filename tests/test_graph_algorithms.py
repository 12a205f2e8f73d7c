import numpy as np
import pytest

from medgraph.operators import algorithms as alg
from medgraph.operators.graph import relationships, stored_nodes
from medgraph.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _graph(spark, folder):
    nodes = [r.id for r in stored_nodes(tables.node_rows(spark, folder), ("kind",)).collect()]
    rels = [tuple(r) for r in relationships(tables.node_rows(spark, folder),
                                            tables.edge_rows(spark, folder)).collect()]
    return nodes, rels


def test_label_propagation_finds_planted_communities(spark):
    # Two 6-cliques joined by one link, and an isolated node.
    left = [f"l{i}" for i in range(6)]
    right = [f"r{i}" for i in range(6)]
    pairs = [(a, b) for grp in (left, right) for a in grp for b in grp if a < b] + [("l0", "r0")]
    rels = spark.createDataFrame([(a, "GiG", b) for a, b in pairs], "source string, rel_type string, target string")
    nodes = spark.createDataFrame([(x,) for x in left + right + ["solo"]], "id string")
    got = {r.id: r.community for r in alg.label_propagation(nodes, alg.undirected_links(rels)).collect()}
    assert len({got[x] for x in left}) == 1 and len({got[x] for x in right}) == 1
    assert got["l1"] != got["r1"] and got["solo"] == "solo"


@pytest.mark.parametrize("sets_per_block", [1000, 4])
def test_overlap_pairs_match_brute_force(spark, monkeypatch, sets_per_block):
    # Every set holds element 99, which small blocks split.
    monkeypatch.setattr(alg, "SETS_PER_BLOCK", sets_per_block)
    import itertools
    import random
    rnd = random.Random(7)
    sets = {f"s{i}": set(rnd.sample(range(30), rnd.randint(0, 12))) | {99} for i in range(25)}
    members = spark.createDataFrame([(s, f"e{e:02d}") for s, es in sets.items() for e in es],
                                    "set string, element string")
    got = {(r.a, r.b): (r.shared, round(r.jaccard, 9))
           for r in alg.overlapping_pairs(members, 3).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared >= 3:
            want[(a, b)] = (shared, round(shared / len(sets[a] | sets[b]), 9))
    assert got == want


def test_elements_of_nearly_all_sets_pair_none(spark, monkeypatch):
    rows = [(f"s{i}", e) for i in range(300) for e in ("x", "y", f"e{i // 2}")]
    paired, pair = [], alg.element_pairs
    monkeypatch.setattr(alg, "element_pairs", lambda members: paired.append(pair(members)) or paired[-1])
    got = alg.overlapping_pairs(spark.createDataFrame(rows, "set string, element string"), 3).collect()
    assert {(r.a, r.b) for r in got} == {tuple(sorted((f"s{i}", f"s{i + 1}"))) for i in range(0, 300, 2)}
    assert all(r.shared == 3 and r.jaccard == 1 for r in got)
    assert paired[0].count() == 150


def test_path_lengths_match_search_and_spare_hubs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    chords = {(int(a), int(b)) for a, b in rng.integers(0, 60, (50, 2)) if a != b}
    # All but a few nodes are linked to a hub of their own half, which has many more neighbours.
    chords |= {(i, 100 + i % 2) for i in range(40)} | {(100 + i % 2, 200 + i) for i in range(2000)}
    near = {}
    for a, b in chords:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    pairs = [(a, b) for a in range(0, 62, 3) for b in range(1, 62, 3)]
    want = {}
    for a, b in pairs:
        reached = {a}
        for hops in range(1, 5):
            reached = reached | {y for x in reached for y in near.get(x, ())}
            if b in reached:
                want[a, b] = hops
                break
    saved, save = [], alg._checkpoint
    monkeypatch.setattr(alg, "_checkpoint", lambda df: saved.append(save(df)) or saved[-1])
    links = spark.createDataFrame([(a, b) for a in near for b in near[a]], "a int, b int")
    got = {(r.a, r.b): r.hops for r in alg.path_lengths(spark.createDataFrame(pairs, "a int, b int"), links, 4).collect()}
    assert got == want and set(want.values()) == {1, 2, 3, 4} and len(want) < len(pairs)
    # Balls around the ends would list a hub's neighbours for nearly every one of them.
    one_hub = spark.createDataFrame([(a, b) for a in range(40, 60) for b in range(20)], "a int, b int")
    star = spark.range(20, 5000).selectExpr("cast(id as int) a", "-1 b").union(spark.range(20).selectExpr("cast(id as int)", "-1"))
    saved.clear()
    found = alg.path_lengths(one_hub, star.union(star.select("b", "a")), 4).collect()
    assert len(found) == 400 and {r.hops for r in found} == {2}
    assert all(df.count() <= 400 for df in saved[2:])


def test_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    order = [0, *range(2, 400), 1, *range(400, 800)]
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    rounds = []
    fresh = alg.fresh_dir
    monkeypatch.setattr(alg, "fresh_dir", lambda *a: rounds.append(a) or fresh(*a))
    roots = alg.star_components(links).collect()
    assert len(roots) == 800 and {r["root"] for r in roots} == {0}
    assert len(rounds) <= 16


def test_clustering_of_a_hub(spark):
    # A wheel: the hub's neighbours form a ring. One more node hangs on the hub.
    n = 3000
    rels = [("hub", f"r{i}") for i in range(n)] + [(f"r{i}", f"r{(i + 1) % n}") for i in range(n)] + [("end", "hub")]
    links = alg.undirected_links(spark.createDataFrame(rels + rels[:5] + [("hub", "hub")], "source string, target string"))
    got = {r["id"]: tuple(r)[1:] for r in alg.clustering(links).collect()}
    assert got.pop("hub") == (n + 1, n, pytest.approx(n / ((n + 1) * n / 2)))
    assert got.pop("end") == (1, 0, None)
    assert set(got.values()) == {(3, 2, 2 / 3)}


def test_clustering_lists_neighbours_not_pairs(spark, monkeypatch):
    saved, save = [], alg._checkpoint
    monkeypatch.setattr(alg, "_checkpoint", lambda df: saved.append(save(df)) or saved[-1])
    links = spark.range(40).selectExpr("id AS a").join(spark.range(40).selectExpr("id AS b"), how="cross").where("a != b")
    got = {tuple(r) for r in alg.clustering(links).collect()}
    assert got == {(i, 39, 39 * 38 // 2, 1.0) for i in range(40)}
    assert saved[-1].count() == 39


@pytest.mark.parametrize("rounds", [0, 1, 20])
def test_labels_settle_after_any_number_of_rounds(spark, rounds):
    rng = np.random.default_rng(5)
    pairs = {(int(a), int(b)) for a, b in rng.integers(0, 60, (150, 2)) if a != b}
    links = {(f"n{x}", f"n{y}") for a, b in pairs for x, y in ((a, b), (b, a))}
    nodes = spark.createDataFrame([(f"n{i}",) for i in range(62)], "id string")
    got = dict(map(tuple, alg.label_propagation(
        nodes, spark.createDataFrame(sorted(links), "a string, b string"), rounds).collect()))
    assert len(got) == 62 and got["n61"] == "n61"
    for node in got:
        near = [got[b] for a, b in links if a == node]
        assert all(near.count(label) <= near.count(got[node]) for label in near)
