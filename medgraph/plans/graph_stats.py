"""Shape of the loaded graph: degrees per relationship type, degree
histograms, top sources, the kind-level metagraph and nodes without links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.operators.degrees import top_k_per_group
from medgraph.operators.graph import Graph, build_graph, relationships, stored_nodes
from medgraph.plans.graph_sql import GRAPH_CTES
from medgraph.sources import tables

TOP_K = 5


def _rels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relationships(tables.node_rows(spark, tables_dir), tables.edge_rows(spark, tables_dir))


# ---------------------------------------------------------------- frames

def node_degrees_frame(rels: DataFrame) -> DataFrame:
    """Out- and in-degree per (node, rel_type) in one aggregation: each
    relationship contributes an 'out' row for its source and an 'in' row for
    its target, so a self loop counts once in each."""
    ends = rels.select(F.col("source").alias("node_id"), "rel_type",
                       F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        rels.select(F.col("target").alias("node_id"), "rel_type",
                    F.lit(0).alias("o"), F.lit(1).alias("i")))
    return ends.groupBy("node_id", "rel_type").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree"))


def directed_degrees(rels: DataFrame) -> DataFrame:
    """rel_type, direction ('out' per source, 'in' per target), node, degree."""
    out = rels.groupBy("rel_type", F.col("source").alias("node")).agg(
        F.count(F.lit(1)).alias("degree")).withColumn("direction", F.lit("out"))
    inc = rels.groupBy("rel_type", F.col("target").alias("node")).agg(
        F.count(F.lit(1)).alias("degree")).withColumn("direction", F.lit("in"))
    return out.unionByName(inc)


def metaedge_degree_histogram_frame(rels: DataFrame) -> DataFrame:
    return directed_degrees(rels).groupBy("rel_type", "direction", "degree").agg(
        F.count(F.lit(1)).alias("nodes"))


def top_sources_per_metaedge_frame(rels: DataFrame, k: int = TOP_K) -> DataFrame:
    degrees = rels.groupBy("rel_type", "source").agg(F.count(F.lit(1)).alias("degree"))
    ranked = top_k_per_group(degrees, "rel_type",
                             [F.col("degree").desc(), F.col("source").asc()], k)
    return ranked.select("rel_type", F.col("rank").cast("int").alias("rank"), "source", "degree")


def metagraph_summary_frame(graph: Graph) -> DataFrame:
    return graph.relationships.groupBy("source_kind", "rel_type", "target_kind").agg(
        F.count(F.lit(1)).alias("relationships"),
        F.count_distinct("source").alias("sources"),
        F.count_distinct("target").alias("targets"))


def orphan_nodes_frame(nodes: DataFrame, rels: DataFrame) -> DataFrame:
    linked = rels.select(F.col("source").alias("id")).unionByName(
        rels.select(F.col("target").alias("id")))
    return nodes.join(linked, "id", "left_anti").select("id", "kind", "name")


# ------------------------------------------------------------------ jobs

def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return node_degrees_frame(_rels(spark, tables_dir))


def metaedge_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metaedge_degree_histogram_frame(_rels(spark, tables_dir))


def top_sources_per_metaedge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_sources_per_metaedge_frame(_rels(spark, tables_dir))


def metagraph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metagraph_summary_frame(build_graph(tables.node_rows(spark, tables_dir),
                                               tables.edge_rows(spark, tables_dir)))


def orphan_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = stored_nodes(tables.node_rows(spark, tables_dir), ("kind", "name"))
    return orphan_nodes_frame(nodes, _rels(spark, tables_dir))


# ------------------------------------------------------------------- SQL

NODE_DEGREES_SQL = f"""
WITH {GRAPH_CTES},
ends AS (
  SELECT source AS node_id, rel_type, 1 AS o, 0 AS i FROM rels
  UNION ALL SELECT target, rel_type, 0, 1 FROM rels)
SELECT node_id, rel_type, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree
FROM ends GROUP BY node_id, rel_type
"""

METAEDGE_DEGREE_HISTOGRAM_SQL = f"""
WITH {GRAPH_CTES},
deg AS (
  SELECT rel_type, 'out' AS direction, source AS node, count(*) AS degree FROM rels GROUP BY rel_type, source
  UNION ALL
  SELECT rel_type, 'in', target, count(*) FROM rels GROUP BY rel_type, target)
SELECT rel_type, direction, degree, count(*) AS nodes FROM deg GROUP BY rel_type, direction, degree
"""

TOP_SOURCES_PER_METAEDGE_SQL = f"""
WITH {GRAPH_CTES},
deg AS (SELECT rel_type, source, count(*) AS degree FROM rels GROUP BY rel_type, source),
ranked AS (
  SELECT rel_type, CAST(row_number() OVER (PARTITION BY rel_type ORDER BY degree DESC, source ASC) AS INTEGER) AS rank,
         source, degree FROM deg)
SELECT rel_type, rank, source, degree FROM ranked WHERE rank <= 5
"""

METAGRAPH_SUMMARY_SQL = f"""
WITH {GRAPH_CTES}
SELECT source_kind, rel_type, target_kind, count(*) AS relationships,
       count(DISTINCT source) AS sources, count(DISTINCT target) AS targets
FROM typed GROUP BY source_kind, rel_type, target_kind
"""

ORPHAN_NODES_SQL = f"""
WITH {GRAPH_CTES}
SELECT id, kind, name FROM nodes
WHERE id NOT IN (SELECT source FROM rels) AND id NOT IN (SELECT target FROM rels)
"""
