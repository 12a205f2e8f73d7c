import pytest

from medgraph.plans.publishing import PUBLISH_GRAPH_FILES_SQL, publish_graph_files
from medgraph.sources.graph_files import read_graph_files, write_graph_files
from tests.oracle import assert_matches_sql

# Made-up texts that separated files easily damage.
TEXTS = ["a\tb", 'say "x"', '"', '""', "\\", "ends in \\", '\\"', "two\nlines", "old\r\nbreak", "\r", "\n", " outer ",
         "\t", "#note", "null", "NULL", "\\N", "é ß", " ", "\x00", "\x00#", "id", "a,b", "'", "﻿mark", "x" * 100_000]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder):
    assert_matches_sql(publish_graph_files(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}",
                       PUBLISH_GRAPH_FILES_SQL)


def test_every_text_survives(spark, scratch):
    nodes = [(t, TEXTS[-i], TEXTS[i - 3]) for i, t in enumerate(TEXTS)]
    edges = [(t, TEXTS[i - 5], TEXTS[i - 1]) for i, t in enumerate(TEXTS)]
    left_out = [("", "no id", "K"), ("no kind", "n", "")]
    write_graph_files(
        spark.createDataFrame(nodes + left_out + [("n1", None, "K"), ("n2", "", "K")], "id string, name string, kind string"),
        spark.createDataFrame(edges + [("", "E", "n1"), ("n1", "", "n2"), ("n1", "E", "no kind"), ("n1", "E", "n2")],
                              "source string, metaedge string, target string"), f"{scratch}/first")
    want = set(nodes) | {("n1", None, "K"), ("n2", None, "K")}, set(edges) | {("n1", "E", "n2")}
    read = read_graph_files(spark, f"{scratch}/first")
    assert tuple(set(map(tuple, frame.collect())) for frame in read) == want
    write_graph_files(*read, f"{scratch}/second")
    again = read_graph_files(spark, f"{scratch}/second")
    assert tuple(sorted(map(str, frame.collect())) for frame in again) == tuple(
        sorted(map(str, frame.collect())) for frame in read)


def test_empty_graph(spark, scratch):
    write_graph_files(spark.createDataFrame([], "id string, name string, kind string"),
                      spark.createDataFrame([], "source string, metaedge string, target string"), scratch + "/none")
    assert [frame.count() for frame in read_graph_files(spark, scratch + "/none")] == [0, 0]
