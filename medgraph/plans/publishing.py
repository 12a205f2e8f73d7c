"""Publishing the cleaned graph as files that other programs can load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.operators.graph import stored_edges, stored_nodes
from medgraph.plans.graph_sql import STORED_EDGES_CTE, STORED_NODES_CTE
from medgraph.session import fresh_dir
from medgraph.sources import tables
from medgraph.sources.graph_files import EDGE_COLUMNS, NODE_COLUMNS, read_graph_files, write_graph_files


def publish_graph_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored nodes and edges as tab-separated files and return every record
    that the files hold: file, id, name, kind, source, metaedge, target."""
    folder = fresh_dir(spark, "graph-files")
    write_graph_files(stored_nodes(tables.node_rows(spark, tables_dir)),
                      stored_edges(tables.edge_rows(spark, tables_dir)), folder)
    nodes, edges = read_graph_files(spark, folder)

    def records(name: str, frame: DataFrame) -> DataFrame:
        return frame.select(F.lit(name).alias("file"), *(
            F.col(c) if c in frame.columns else F.lit(None).cast("string").alias(c)
            for c in NODE_COLUMNS + EDGE_COLUMNS))

    return records("nodes", nodes).unionByName(records("edges", edges))


PUBLISH_GRAPH_FILES_SQL = f"""
WITH {STORED_NODES_CTE}, {STORED_EDGES_CTE},
published AS (SELECT id, nullif(name, '') AS name, kind FROM nodes WHERE id != '' AND kind != '')
SELECT 'nodes' AS file, id, name, kind, NULL AS source, NULL AS metaedge, NULL AS target FROM published
UNION ALL
SELECT 'edges', NULL, NULL, NULL, source, metaedge, target FROM stored_edges
WHERE metaedge != '' AND source IN (SELECT id FROM published) AND target IN (SELECT id FROM published)
"""
