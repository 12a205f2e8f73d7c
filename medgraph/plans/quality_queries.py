"""Data-quality reports over the deliveries: what the load keeps, drops,
leaves dangling or finds inconsistent, and which lines arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.functions.text import normalize_edge_type, title_case
from medgraph.operators.graph import (TRIPLE, accepted_edge_lines, accepted_node_lines,
                                      build_graph, stored_edges, stored_nodes)
from medgraph.operators.names import near_names
from medgraph.operators.store import GraphStore
from medgraph.plans.graph_sql import GRAPH_CTES
from medgraph.session import fresh_dir
from medgraph.sources import tables

LATE_AFTER = "7 days"
STORED_NODE_COLUMNS = ("name", "kind", "source", "url", "description", "line_id")


# ---------------------------------------------------------------- frames

def store_nodes_frame(node_rows: DataFrame) -> DataFrame:
    """One row per id: the first accepted line's values and its line_id."""
    return stored_nodes(node_rows, STORED_NODE_COLUMNS).select("id", *STORED_NODE_COLUMNS)


def dangling_edges_frame(edge_rows: DataFrame, node_rows: DataFrame) -> DataFrame:
    """Stored triples whose source, target or both are not stored ids."""
    ids = accepted_node_lines(node_rows).select("id").distinct()
    src = ids.select(F.col("id").alias("source"), F.lit(True).alias("_s"))
    dst = ids.select(F.col("id").alias("target"), F.lit(True).alias("_t"))
    edges = stored_edges(edge_rows).join(src, "source", "left").join(dst, "target", "left")
    missing = (F.when(F.col("_s").isNull() & F.col("_t").isNull(), "both")
               .when(F.col("_s").isNull(), "source").when(F.col("_t").isNull(), "target"))
    return edges.select(*TRIPLE, missing.alias("missing")).where(F.col("missing").isNotNull())


def node_conflicts_frame(node_rows: DataFrame) -> DataFrame:
    """Ids whose accepted lines carry two or more (name, kind) versions."""
    first = F.min_by(F.struct("name", "kind"), F.col("line_id"))
    return (accepted_node_lines(node_rows).groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct("name", "kind")).alias("variants"),
        first.alias("_first"))
        .where(F.col("variants") >= 2)
        .select("id", "lines", "variants", F.col("_first.name").alias("stored_name"),
                F.col("_first.kind").alias("stored_kind")))


def vocabulary(edge_codes: DataFrame) -> DataFrame:
    """Edge codes keyed by relationship type (the code without '>')."""
    return edge_codes.select(normalize_edge_type("metaedge").alias("rel_type"),
                             F.col("source_kind").alias("expected_source_kind"),
                             F.col("target_kind").alias("expected_target_kind")).distinct()


def edge_kind_conformance_frame(typed_rels: DataFrame, edge_codes: DataFrame) -> DataFrame:
    """Relationships of a known code whose endpoint kinds differ from the code's."""
    return (typed_rels.join(vocabulary(edge_codes), "rel_type")
            .where((F.col("source_kind") != F.col("expected_source_kind"))
                   | (F.col("target_kind") != F.col("expected_target_kind")))
            .select("source", "rel_type", "target", "source_kind", "target_kind",
                    "expected_source_kind", "expected_target_kind"))


def unknown_edge_codes_frame(edge_rows: DataFrame, edge_codes: DataFrame) -> DataFrame:
    """Per delivered code not in the vocabulary (case-sensitive): lines and
    distinct (source, target) triples with both ends non-null."""
    known = edge_codes.select(normalize_edge_type("metaedge").alias("_code"))
    lines = edge_rows.where(F.col("metaedge").isNotNull()).withColumn(
        "_code", normalize_edge_type("metaedge"))
    return (lines.join(known, "_code", "left_anti").groupBy("metaedge").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("source", "target").alias("triples")))


def kind_counts_frame(node_rows: DataFrame) -> DataFrame:
    nodes = stored_nodes(node_rows, ("kind", "name"))
    unnamed = F.col("name").isNull() | (F.col("name") == "")
    return nodes.groupBy("kind").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(unnamed).alias("unnamed"))


def repeated_edge_lines_frame(edge_rows: DataFrame) -> DataFrame:
    """Triples carried by two or more lines (re-sent copies included)."""
    return (accepted_edge_lines(edge_rows).groupBy(*TRIPLE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("batch").alias("batches"),
        F.min("line_id").alias("first_line_id"),
        F.min_by("received_at", "line_id").alias("first_received_at"))
        .where(F.col("lines") >= 2))


def name_collisions_frame(node_rows: DataFrame) -> DataFrame:
    """(kind, name) pairs held by two or more stored ids, with the ids sorted."""
    nodes = stored_nodes(node_rows, ("kind", "name")).where(F.col("name").isNotNull())
    return (nodes.groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("ids"), F.array_sort(F.collect_list("id")).alias("id_list"))
        .where(F.col("ids") >= 2))


def title_case_names_frame(node_rows: DataFrame) -> DataFrame:
    nodes = stored_nodes(node_rows, ("name",)).where(F.col("name").isNotNull())
    return nodes.select("id", "name", title_case("name").alias("title_name"))


def late_edge_lines_frame(edge_rows: DataFrame) -> DataFrame:
    """Lines received more than seven days after they were asserted, once per line_id."""
    late = edge_rows.where(F.col("asserted_at").isNotNull()
                           & (F.col("asserted_at") < F.col("received_at") - F.expr(f"INTERVAL {LATE_AFTER}")))
    hours = (F.timestamp_diff("MICROSECOND", F.col("asserted_at"), F.col("received_at"))
             / F.lit(3_600_000_000.0))
    return late.dropDuplicates(["line_id"]).select(
        "line_id", "batch", "source", "metaedge", "target", "asserted_at", "received_at",
        hours.alias("lateness_hours"))


# ------------------------------------------------------------------ jobs

def store_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The node table of a new store, partitioned by kind, after loading all node lines."""
    store = GraphStore(spark, fresh_dir(spark, "node-store"))
    store.load(tables.node_rows(spark, tables_dir), tables.edge_rows(spark, tables_dir).where("false"))
    return store.nodes().select("id", *STORED_NODE_COLUMNS)


def store_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table of a new store, partitioned by code, after loading all edge lines."""
    store = GraphStore(spark, fresh_dir(spark, "edge-store"))
    store.load(tables.node_rows(spark, tables_dir).where("false"), tables.edge_rows(spark, tables_dir))
    return store.edges().select(*TRIPLE)


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dangling_edges_frame(tables.edge_rows(spark, tables_dir),
                                tables.node_rows(spark, tables_dir))


def node_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return node_conflicts_frame(tables.node_rows(spark, tables_dir))


def edge_kind_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = build_graph(tables.node_rows(spark, tables_dir), tables.edge_rows(spark, tables_dir))
    return edge_kind_conformance_frame(graph.relationships, tables.edge_codes(spark, tables_dir))


def unknown_edge_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_edge_codes_frame(tables.edge_rows(spark, tables_dir),
                                    tables.edge_codes(spark, tables_dir))


def kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kind_counts_frame(tables.node_rows(spark, tables_dir))


def repeated_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_edge_lines_frame(tables.edge_rows(spark, tables_dir))


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_collisions_frame(tables.node_rows(spark, tables_dir))


def misspelled_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of one kind that differ only by a typo, letter case or outer spaces."""
    return near_names(stored_nodes(tables.node_rows(spark, tables_dir)))


def title_case_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_case_names_frame(tables.node_rows(spark, tables_dir))


def late_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_edge_lines_frame(tables.edge_rows(spark, tables_dir))


# ------------------------------------------------------------------- SQL

STORE_NODES_SQL = f"""
WITH {GRAPH_CTES}
SELECT id, name, kind, source, url, description, line_id FROM nodes
"""

STORE_EDGES_SQL = f"""
WITH {GRAPH_CTES}
SELECT source, metaedge, target FROM stored_edges
"""

DANGLING_EDGES_SQL = f"""
WITH {GRAPH_CTES}
SELECT source, metaedge, target,
  CASE WHEN source NOT IN (SELECT id FROM nodes) AND target NOT IN (SELECT id FROM nodes) THEN 'both'
       WHEN source NOT IN (SELECT id FROM nodes) THEN 'source' ELSE 'target' END AS missing
FROM stored_edges
WHERE source NOT IN (SELECT id FROM nodes) OR target NOT IN (SELECT id FROM nodes)
"""

NODE_CONFLICTS_SQL = f"""
WITH {GRAPH_CTES},
acc AS (SELECT * FROM node_rows WHERE id IS NOT NULL AND kind IS NOT NULL),
agg AS (
  SELECT id, count(*) AS lines,
         count(DISTINCT (name, kind)) AS variants
  FROM acc GROUP BY id)
SELECT agg.id, agg.lines, agg.variants, n.name AS stored_name, n.kind AS stored_kind
FROM agg JOIN nodes AS n ON n.id = agg.id WHERE agg.variants >= 2
"""

EDGE_KIND_CONFORMANCE_SQL = f"""
WITH {GRAPH_CTES},
codes AS (SELECT DISTINCT replace(metaedge, '>', '') AS rel_type, source_kind, target_kind FROM edge_codes)
SELECT t.source, t.rel_type, t.target, t.source_kind, t.target_kind,
       c.source_kind AS expected_source_kind, c.target_kind AS expected_target_kind
FROM typed AS t JOIN codes AS c ON c.rel_type = t.rel_type
WHERE t.source_kind <> c.source_kind OR t.target_kind <> c.target_kind
"""

UNKNOWN_EDGE_CODES_SQL = """
SELECT metaedge, count(*) AS lines,
       count(DISTINCT CASE WHEN source IS NOT NULL AND target IS NOT NULL THEN (source, target) END) AS triples
FROM edge_rows
WHERE metaedge IS NOT NULL
  AND replace(metaedge, '>', '') NOT IN (SELECT replace(metaedge, '>', '') FROM edge_codes)
GROUP BY metaedge
"""

KIND_COUNTS_SQL = f"""
WITH {GRAPH_CTES}
SELECT kind, count(*) AS nodes, count(*) FILTER (WHERE name IS NULL OR name = '') AS unnamed
FROM nodes GROUP BY kind
"""

REPEATED_EDGE_LINES_SQL = """
SELECT source, metaedge, target, count(*) AS lines, count(DISTINCT batch) AS batches,
       min(line_id) AS first_line_id, arg_min(received_at, line_id) AS first_received_at
FROM edge_rows
WHERE source IS NOT NULL AND metaedge IS NOT NULL AND target IS NOT NULL
GROUP BY source, metaedge, target
HAVING count(*) >= 2
"""

NAME_COLLISIONS_SQL = f"""
WITH {GRAPH_CTES}
SELECT kind, name, count(*) AS ids, list_sort(list(id)) AS id_list
FROM nodes WHERE name IS NOT NULL
GROUP BY kind, name HAVING count(*) >= 2
"""

LATE_EDGE_LINES_SQL = """
SELECT DISTINCT line_id, batch, source, metaedge, target, asserted_at, received_at,
       (epoch_us(received_at) - epoch_us(asserted_at)) / 3600000000.0 AS lateness_hours
FROM edge_rows
WHERE asserted_at IS NOT NULL AND asserted_at < received_at - INTERVAL 7 DAY
"""
