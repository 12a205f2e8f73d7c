import pytest
from pyspark.sql import Row

from medgraph.plans import degree_queries as dq
from tests.oracle import assert_matches_sql

JOBS = [
    (dq.genes_per_compound, dq.GENES_PER_COMPOUND_SQL),
    (dq.diseases_per_compound, dq.DISEASES_PER_COMPOUND_SQL),
    (dq.drugs_per_disease, dq.DRUGS_PER_DISEASE_SQL),
    (dq.degree_histogram, dq.DEGREE_HISTOGRAM_SQL),
    (dq.compound_degrees, dq.COMPOUND_DEGREES_SQL),
    (dq.top_compounds, dq.TOP_COMPOUNDS_SQL),
    (dq.drug_count_distribution, dq.DRUG_COUNT_DISTRIBUTION_SQL),
    (dq.top_compound_names, dq.TOP_COMPOUND_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), odd, sql)


def _edges(spark, rows):
    return spark.createDataFrame(
        [Row(source=s, metaedge=m, target=t) for s, m, t in rows],
        "source string, metaedge string, target string")


def _nodes(spark, rows):
    return spark.createDataFrame(
        [Row(id=i, name=n, kind=k) for i, n, k in rows], "id string, name string, kind string")


# A small graph with repeated, dangling, null and wrong-code lines.
EDGES = [
    ("cmp1", "CtD", "dis1"), ("cmp1", "CtD", "dis1"), ("cmp1", "CpD", "dis1"),
    ("cmp2", "CtD", "dis1"), ("cmp3", "CpD", "dis1"), ("cmp4", "CtD", "dis2"),
    ("cmp1", "CdG", "gen1"), ("cmp3", "CuG", "gen2"),
    ("cmp4", "CdG", "gen1"), ("cmp4", "CuG", "gen2"), ("cmp4", "CuG", "gen1"),
    ("cmp5", "CuG", "gen1"), ("cmp6", "CuG", "gen2"), ("cmp7", "CbG", "gen1"),
    ("cmp9", "CdG", "gen1"), ("cmp9", "CdG", "gen2"), ("cmp9", "CuG", "gen3"),
    ("cmp2", "CtD", "dis9"), ("cmp8", "cug", "gen1"),
    (None, "CuG", "gen1"), (None, "CtD", "dis1"), ("cmp5", "CuG", None),
]


def test_top_compounds_small_graph(spark):
    got = [tuple(r) for r in dq.top_compounds_frame(_edges(spark, EDGES), k=8).collect()]
    assert got == [("cmp9", 3, None), ("cmp4", 2, 1), ("cmp1", 1, 1), ("cmp3", 1, 1),
                   ("cmp5", 1, None), ("cmp6", 1, None), (None, 1, None), ("cmp2", None, 2)]


def test_null_source_groups_stay_apart(spark):
    rows = dq.compound_degrees_frame(_edges(spark, EDGES)).where("source is null").collect()
    assert sorted(((r.gene, r.disease) for r in rows), key=repr) == [(1, None), (None, 1)]


def test_drug_count_distribution_small_graph(spark):
    got = [tuple(r) for r in dq.drug_count_distribution_frame(_edges(spark, EDGES)).collect()]
    assert got == [(1, 2), (3, 1)]


def test_histogram_sums_to_targets(spark):
    edges = _edges(spark, EDGES)
    total = sum(r.num_diseases for r in dq.degree_histogram_frame(edges).collect())
    assert total == dq.drugs_per_disease_frame(edges).count() == 3


def test_top_compound_names_keeps_unknown_and_repeats(spark):
    nodes = _nodes(spark, [("cmp1", "aspirin", "Compound"), ("cmp3", "ZINC", "Compound"),
                           ("cmp4", "5-fluoro agent", "Compound"), ("cmp5", "same way", "Compound"),
                           ("cmp4", "late duplicate", "Compound"), ("cmp9", "gene?", "Gene")])
    got = sorted((tuple(r) for r in dq.top_compound_names_frame(_edges(spark, EDGES), nodes).collect()),
                 key=repr)
    assert got == sorted([(None, 3), ("5-fluoro agent", 2), ("late duplicate", 2),
                          ("aspirin", 1), ("ZINC", 1), ("same way", 1)], key=repr)
