"""The loaded graph stated in plain SQL, for checking the DataFrame jobs.

``GRAPH_CTES`` defines ``nodes`` (stored nodes: per id the accepted line with
the lowest line_id) and ``rels`` (distinct source, rel_type, target with '>'
removed from the code and both endpoints stored). Queries write
``WITH {GRAPH_CTES}, ... SELECT ...``.
"""

STORED_NODES_CTE = """
nodes AS (
  SELECT id, name, kind, source, url, description, line_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_id) AS rn
    FROM node_rows WHERE id IS NOT NULL AND kind IS NOT NULL) AS ranked
  WHERE rn = 1
)"""

STORED_EDGES_CTE = """
stored_edges AS (
  SELECT DISTINCT source, metaedge, target FROM edge_rows
  WHERE source IS NOT NULL AND metaedge IS NOT NULL AND target IS NOT NULL
)"""

RELATIONSHIPS_CTE = """
rels AS (
  SELECT DISTINCT e.source, replace(e.metaedge, '>', '') AS rel_type, e.target
  FROM stored_edges AS e
  WHERE e.source IN (SELECT id FROM nodes) AND e.target IN (SELECT id FROM nodes)
)"""

TYPED_RELATIONSHIPS_CTE = """
typed AS (
  SELECT r.source, s.kind AS source_kind, r.rel_type, r.target, t.kind AS target_kind
  FROM rels AS r JOIN nodes AS s ON s.id = r.source JOIN nodes AS t ON t.id = r.target
)"""

GRAPH_CTES = ",".join([STORED_NODES_CTE, STORED_EDGES_CTE, RELATIONSHIPS_CTE,
                       TYPED_RELATIONSHIPS_CTE])
