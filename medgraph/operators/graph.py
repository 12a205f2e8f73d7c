"""From raw deliveries to the stored graph.

* Stored nodes: per id, the accepted line (id and kind non-null) with the
  lowest ``line_id`` - first write wins, later lines never change a node.
* Stored edges: the distinct (source, metaedge, target) triples of accepted
  lines (all three non-null), exactly as written, dangling ones included.
* Relationships: distinct (source, rel_type, target), rel_type being the code
  with every '>' removed, over stored edges whose two endpoints are stored ids.
  Endpoint kinds are not checked against the code.

All comparisons are exact; ids, names and codes are never trimmed or folded.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medgraph.functions.text import normalize_edge_type

NODE_VALUE_COLUMNS = ("name", "kind", "source", "url", "description", "line_id")
TRIPLE = ("source", "metaedge", "target")


def accepted_node_lines(node_rows: DataFrame) -> DataFrame:
    """Node lines that can be loaded: id and kind both non-null."""
    return node_rows.where(F.col("id").isNotNull() & F.col("kind").isNotNull())


def rejected_node_lines(node_rows: DataFrame) -> DataFrame:
    return node_rows.where(F.col("id").isNull() | F.col("kind").isNull())


def accepted_edge_lines(edge_rows: DataFrame) -> DataFrame:
    """Edge lines that can be loaded: source, metaedge and target non-null."""
    return edge_rows.where(F.col("source").isNotNull() & F.col("metaedge").isNotNull()
                           & F.col("target").isNotNull())


def rejected_edge_lines(edge_rows: DataFrame) -> DataFrame:
    return edge_rows.where(F.col("source").isNull() | F.col("metaedge").isNull()
                           | F.col("target").isNull())


def first_lines(lines: DataFrame, key: str | Sequence[str], order: str,
                columns: Iterable[str]) -> DataFrame:
    """One row per key holding ``columns`` of the line with the lowest ``order``.

    ``min_by`` over a struct aggregates partially on the map side, so a key
    repeated on many lines costs one buffer per task, not one row per line.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in columns if c not in keys]
    payload = list(dict.fromkeys(cols + [order]))
    first = F.min_by(F.struct(*payload), F.col(order)).alias("_first")
    return (lines.groupBy(*keys).agg(first)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols]))


def stored_nodes(node_rows: DataFrame, columns: Iterable[str] = ("name", "kind")) -> DataFrame:
    """Stored nodes: ``id`` plus the requested columns of the first accepted line.

    Ask only for the columns you need: the scan then skips the others (node
    descriptions can be tens of KB).
    """
    return first_lines(accepted_node_lines(node_rows), "id", "line_id", columns)


def stored_edges(edge_rows: DataFrame) -> DataFrame:
    """Distinct accepted triples, exactly as written."""
    return accepted_edge_lines(edge_rows).select(*TRIPLE).distinct()


def edge_triples(edge_rows: DataFrame, rel_types: Iterable[str] | None = None) -> DataFrame:
    """Distinct (source, rel_type, target) of accepted lines, endpoints unchecked."""
    lines = accepted_edge_lines(edge_rows)
    rel = lines.select("source", normalize_edge_type("metaedge").alias("rel_type"), "target")
    if rel_types is not None:
        rel = rel.where(F.col("rel_type").isin(list(rel_types)))
    return rel.distinct()


def endpoint_kinds(triples: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep triples whose two endpoints are stored nodes and add both kinds.

    ``nodes`` has one row per id, so the inner joins never multiply rows. A hub
    endpoint makes one join key heavy; adaptive execution either broadcasts the
    node side when it is small at run time or splits the skewed partition.
    """
    src = nodes.select(F.col("id").alias("source"), F.col("kind").alias("source_kind"))
    dst = nodes.select(F.col("id").alias("target"), F.col("kind").alias("target_kind"))
    return (triples.join(src, "source").join(dst, "target")
            .select("source", "source_kind", "rel_type", "target", "target_kind"))


@dataclass
class Graph:
    """The loaded graph: stored nodes and typed relationships.

    ``nodes``: id, name, kind (one row per stored id).
    ``relationships``: source, source_kind, rel_type, target, target_kind.
    """

    nodes: DataFrame
    relationships: DataFrame

    def rels(self, *rel_types: str) -> DataFrame:
        if not rel_types:
            return self.relationships
        return self.relationships.where(F.col("rel_type").isin(list(rel_types)))

    def of_kind(self, kind: str) -> DataFrame:
        return self.nodes.where(F.col("kind") == kind)

    def materialize(self) -> "Graph":
        """Compute nodes and relationships once and write them to the session's
        shared work folder.

        Questions that read several relationship types would otherwise scan
        and de-duplicate the raw lines once per type (each type filter is
        pushed down into its own branch of the plan). After this, each type
        is a filter over the written subset, and the lineage stays short.
        """
        from medgraph.session import materialize
        return Graph(nodes=materialize(self.nodes, "graph-nodes"),
                     relationships=materialize(self.relationships, "graph-relationships"))


def build_graph(node_rows: DataFrame, edge_rows: DataFrame,
                rel_types: Iterable[str] | None = None,
                node_columns: Iterable[str] = ("name", "kind"),
                materialize: bool = False) -> Graph:
    """Stored nodes and relationships from raw lines, optionally of some types only.

    Restricting ``rel_types`` filters the edge scan before de-duplication and
    joins, so questions about a few relationship types never touch the rest.
    """
    cols = list(dict.fromkeys(["kind", *node_columns]))
    nodes = stored_nodes(node_rows, cols)
    rels = endpoint_kinds(edge_triples(edge_rows, rel_types), nodes)
    graph = Graph(nodes=nodes, relationships=rels)
    return graph.materialize() if materialize else graph


def relationships(node_rows: DataFrame, edge_rows: DataFrame,
                  rel_types: Iterable[str] | None = None) -> DataFrame:
    """The graph's relationships: source, rel_type, target.

    Only endpoint existence matters here, so the node side is the bare set of
    accepted ids (no first-line aggregation needed).
    """
    ids = accepted_node_lines(node_rows).select("id")
    triples = edge_triples(edge_rows, rel_types)
    return (triples
            .join(ids.withColumnRenamed("id", "source"), "source", "left_semi")
            .join(ids.withColumnRenamed("id", "target"), "target", "left_semi")
            .select("source", "rel_type", "target"))
