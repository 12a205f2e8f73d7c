import pytest

from medgraph.operators.graph import relationships, stored_edges
from medgraph.plans import graph_stats as gs
from medgraph.plans import quality_queries as qq
from medgraph.sources import tables
from tests import graphs
from tests.oracle import assert_matches_sql

JOBS = [
    (gs.node_degrees, gs.NODE_DEGREES_SQL),
    (gs.metaedge_degree_histogram, gs.METAEDGE_DEGREE_HISTOGRAM_SQL),
    (gs.top_sources_per_metaedge, gs.TOP_SOURCES_PER_METAEDGE_SQL),
    (gs.metagraph_summary, gs.METAGRAPH_SUMMARY_SQL),
    (gs.orphan_nodes, gs.ORPHAN_NODES_SQL),
    (qq.store_nodes, qq.STORE_NODES_SQL),
    (qq.store_edges, qq.STORE_EDGES_SQL),
    (qq.dangling_edges, qq.DANGLING_EDGES_SQL),
    (qq.node_conflicts, qq.NODE_CONFLICTS_SQL),
    (qq.edge_kind_conformance, qq.EDGE_KIND_CONFORMANCE_SQL),
    (qq.unknown_edge_codes, qq.UNKNOWN_EDGE_CODES_SQL),
    (qq.kind_counts, qq.KIND_COUNTS_SQL),
    (qq.repeated_edge_lines, qq.REPEATED_EDGE_LINES_SQL),
    (qq.name_collisions, qq.NAME_COLLISIONS_SQL),
    (qq.late_edge_lines, qq.LATE_EDGE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), odd, sql)


def test_small_graph_load_counts(spark):
    nodes, edges = graphs.node_rows(spark), graphs.edge_rows(spark)
    assert qq.store_nodes_frame(nodes).count() == 16
    assert stored_edges(edges).count() == 28
    rels = relationships(nodes, edges)
    assert rels.count() == 23
    # Gr>G and GrG on one pair are one relationship.
    assert rels.where("rel_type = 'GrG'").count() == 1
    dangling = {(r.source, r.target): r.missing for r in qq.dangling_edges_frame(edges, nodes).collect()}
    assert dangling[("cmp9", "gen1")] == "source" and dangling[("cmp2", "dis9")] == "target"


def test_first_line_wins(spark):
    stored = {r.id: r for r in qq.store_nodes_frame(graphs.node_rows(spark)).collect()}
    assert stored["cmp4"].name == "5-fluoro agent" and stored["cmp4"].line_id == 7
    conflicts = {r.id: tuple(r)[1:] for r in qq.node_conflicts_frame(graphs.node_rows(spark)).collect()}
    assert conflicts == {"cmp4": (2, 2, "5-fluoro agent", "Compound")}


def test_degree_laws(spark, sf01):
    rels = relationships(tables.node_rows(spark, sf01), tables.edge_rows(spark, sf01))
    per_type = {r.rel_type: r["count"] for r in rels.groupBy("rel_type").count().collect()}
    sums = {}
    for r in gs.metaedge_degree_histogram_frame(rels).collect():
        sums[(r.rel_type, r.direction)] = sums.get((r.rel_type, r.direction), 0) + r.degree * r.nodes
    for (rel_type, _), total in sums.items():
        assert total == per_type[rel_type]


def test_title_case_names_match_python(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = qq.title_case_names(spark, f"{data_root}/{folder}").collect()
        assert rows
        for r in rows:
            assert r.title_name == r.name.title(), (r.name, r.title_name)


def test_title_case_examples(spark):
    from medgraph.functions.text import title_case
    words = ["A1BG", "crohn's disease", "HLA-DRB1", "ßeta", "ﬁx", "ǆemal", "İzmir", "ΣΊΣΥΦΟΣ", "  x  y", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.t for r in df.select(title_case("w").alias("t")).collect()]
    assert got == [w.title() for w in words]
