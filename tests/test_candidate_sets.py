import re

import pytest

from medgraph.operators import traverse
from medgraph.operators.graph import build_graph
from medgraph.plans import  disease_queries
from tests import graphs


@pytest.fixture(scope="module")
def wide(spark):
    """150 compounds that each lower both genes that one anatomy of two diseases raises."""
    compounds = [f"c{i:03}" for i in range(150)]
    nodes = [("d1", "one", "Disease"), ("d2", "two", "Disease"), ("a", "place", "Anatomy"),
             ("g1", "G1", "Gene"), ("g2", "G2", "Gene"), *[(c, c.upper(), "Compound") for c in compounds]]
    edges = [("d1", "DlA", "a"), ("d2", "DlA", "a"), ("a", "AuG", "g1"), ("a", "AuG", "g2"),
             ("c007", "CtD", "d1"), ("c149", "CpD", "d1"),
             *[(c, "CdG", g) for c in compounds for g in ("g1", "g2")]]
    return build_graph(graphs.node_rows(spark, nodes), graphs.edge_rows(spark, edges))


def plan_lines(frame):
    return frame._jdf.queryExecution().executedPlan().toString().splitlines()


def test_candidates_fill_several_words(wide):
    rows = {tuple(r) for r in traverse.treatment_candidates(wide).collect()}
    assert rows == {(d, f"c{i:03}", f"C{i:03}") for d in ("d1", "d2") for i in range(150)
                    if d == "d2" or i not in (7, 149)}


def test_counts_leave_known_drugs_out(wide):
    rows = {tuple(r) for r in disease_queries.candidate_counts_frame(wide).collect()}
    assert rows == {("d1", 148, 2), ("d2", 150, 0)}


def test_candidates_of_asked_diseases_only(spark, wide):
    asked = traverse.diseases_matching(spark.createDataFrame([("d1",), ("D2",), (None,)], "disease_id string"), wide)
    candidates = traverse.treatment_candidates(wide, asked)
    assert not [line for line in plan_lines(candidates) if "disease_id#" in line and "gene_id#" in line]
    assert {r.disease_id for r in candidates.collect()} == {"d1"} and candidates.count() == 148


def test_listed_candidates_are_dealt_by_compound(wide):
    """Files then name few compounds each, which keeps them small."""
    assert any("hashpartitioning(word#" in line for line in plan_lines(traverse.treatment_candidates(wide)))


def test_listed_candidates_of_asked_diseases_are_dealt_by_compound(spark, wide):
    asked = spark.createDataFrame([("d2",)], "disease_id string")
    candidates = traverse.treatment_candidates(wide, asked)
    assert any("hashpartitioning(word#" in line for line in plan_lines(candidates))
    assert {tuple(r) for r in candidates.collect()} == {("d2", f"c{i:03}", f"C{i:03}") for i in range(150)}


def test_support_of_a_compound_with_many_genes(spark):
    """Its genes fill two words, and each anatomy still counts once."""
    genes = [f"g{i:03}" for i in range(100)]
    nodes = [("d", "one", "Disease"), ("a", "place", "Anatomy"), ("b", "other", "Anatomy"), ("c", "C", "Compound"),
             ("e", "E", "Compound"), *[(g, g, "Gene") for g in genes]]
    edges = [("d", "DlA", "a"), ("d", "DlA", "b"), ("e", "CtD", "d"), ("e", "CdG", "g000"), ("b", "AuG", "g099"),
             *[("a", "AuG", g) for g in genes], *[("c", "CdG", g) for g in genes]]
    graph = build_graph(graphs.node_rows(spark, nodes), graphs.edge_rows(spark, edges))
    assert [tuple(r) for r in traverse.candidate_support(graph).collect()] == [("d", "c", 100, 2, 101)]
