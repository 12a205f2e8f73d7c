"""Disease questions over the loaded graph.

* Profiles: a disease's name with the names of the compounds that treat or
  palliate it, the genes it is associated with and the anatomies it localizes
  to; the report renders them as title-cased, sorted, comma-separated text.
* Treatment candidates: compounds that push a gene the opposite way from one
  of the disease's anatomies (anatomy up-regulates, compound down-regulates, or
  the reverse) and do not already treat or palliate the disease. Paths,
  support counts and per-disease counts explain and size the candidates.
* Request checks: whether a typed id is a stored disease, near one, of another
  kind, unknown or blank; and each requested disease's one-step neighbours.

Requests match a stored Disease id exactly: no trimming, case-sensitive. The
request jobs answer many diseases at once; the ``all_*`` jobs answer every
stored disease.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.functions.text import name_or_unknown, strip_lower, title_case_list
from medgraph.operators import traverse
from medgraph.operators.graph import Graph, build_graph, stored_nodes
from medgraph.plans.graph_sql import GRAPH_CTES
from medgraph.sources import tables

PROFILE_TYPES = ("CtD", "CpD", "DaG", "DlA")
CANDIDATE_TYPES = ("DlA", "AuG", "AdG", "CuG", "CdG", "CtD", "CpD")


def _graph(spark: SparkSession, tables_dir: str, rel_types=None) -> Graph:
    """The graph restricted to ``rel_types``, computed once for the question
    (it is read once per relationship type and pattern step)."""
    return build_graph(tables.node_rows(spark, tables_dir), tables.edge_rows(spark, tables_dir),
                       rel_types, materialize=True)


def _requested(spark: SparkSession, tables_dir: str, graph: Graph, ask: str | None) -> DataFrame:
    return traverse.requested_diseases(tables.disease_requests(spark, tables_dir), graph, ask)


# ---------------------------------------------------------------- frames

def report_frame(profiles: DataFrame) -> DataFrame:
    """Render profiles as the text users read: names title-cased (restarting
    after every uncased character), lists sorted after title-casing and joined
    with ', '; 'Unknown' for a missing name and 'None' for an empty list."""
    return profiles.select(
        "disease_id",
        name_or_unknown("disease_name").alias("disease_name"),
        title_case_list("drugs").alias("drugs"),
        title_case_list("genes").alias("genes"),
        title_case_list("anatomies").alias("anatomies"))


def candidate_support_frame(paths: DataFrame) -> DataFrame:
    """Per candidate pair: distinct genes, distinct anatomies and paths."""
    return paths.groupBy("disease_id", "compound_id").agg(
        F.count_distinct("gene_id").alias("genes"),
        F.count_distinct("anatomy_id").alias("anatomies"),
        F.count(F.lit(1)).alias("paths"))


def candidate_counts_frame(graph: Graph) -> DataFrame:
    """Per stored disease: candidates and known drugs (stored Compounds), 0 if none."""
    diseases = traverse.all_diseases(graph)
    cands = traverse.candidate_counts(graph)
    known = (graph.rels(*traverse.DRUG_TYPES).where(F.col("source_kind") == traverse.COMPOUND)
             .select(F.col("target").alias("disease_id"), "source").distinct()
             .groupBy("disease_id").agg(F.count(F.lit(1)).alias("known_drugs")))
    return (diseases.join(cands, "disease_id", "left").join(known, "disease_id", "left")
            .select("disease_id", F.coalesce("candidates", F.lit(0)).alias("candidates"),
                    F.coalesce("known_drugs", F.lit(0)).alias("known_drugs")))


def opposite_path_count_frame(graph: Graph) -> DataFrame:
    diseases = traverse.all_diseases(graph)
    return diseases.join(traverse.path_counts(graph), "disease_id", "left").select(
        "disease_id", F.coalesce("paths", F.lit(0)).cast("bigint").alias("paths"))


def request_lookup_frame(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Classify every request: blank, found, other_kind, near or unknown.

    'near' means equal to a stored Disease id once white space at both ends is
    removed and both sides are lower-cased; the smallest such id is reported.
    """
    exact = nodes.select(F.col("id").alias("disease_id"), F.col("kind").alias("_kind"))
    near = (nodes.where(F.col("kind") == traverse.DISEASE)
            .select(strip_lower("id").alias("_key"), "id")
            .groupBy("_key").agg(F.min("id").alias("_near")))
    req = requests.select("request_id", "disease_id",
                          strip_lower("disease_id").alias("_key"))
    joined = req.join(exact, "disease_id", "left").join(near, "_key", "left")
    status = (F.when(F.col("disease_id").isNull() | (F.col("disease_id") == ""), "blank")
              .when(F.col("_kind") == traverse.DISEASE, "found")
              .when(F.col("_kind").isNotNull(), "other_kind")
              .when(F.col("_near").isNotNull(), "near")
              .otherwise("unknown"))
    matched = (F.when(F.col("status") == "found", F.col("disease_id"))
               .when(F.col("status") == "near", F.col("_near")))
    return (joined.withColumn("status", status)
            .select("request_id", "disease_id", "status", matched.alias("matched_id")))


def neighbours_frame(graph: Graph, diseases: DataFrame) -> DataFrame:
    """One row per (disease, rel_type, direction, neighbour) with the
    neighbour's kind and name; a self loop gives both directions."""
    d = diseases.select("disease_id")
    outgoing = graph.relationships.join(d.withColumnRenamed("disease_id", "source"),
                                        "source", "left_semi").select(
        F.col("source").alias("disease_id"), "rel_type", F.lit("out").alias("direction"),
        F.col("target").alias("neighbour_id"), F.col("target_kind").alias("neighbour_kind"))
    incoming = graph.relationships.join(d.withColumnRenamed("disease_id", "target"),
                                        "target", "left_semi").select(
        F.col("target").alias("disease_id"), "rel_type", F.lit("in").alias("direction"),
        F.col("source").alias("neighbour_id"), F.col("source_kind").alias("neighbour_kind"))
    names = graph.nodes.select(F.col("id").alias("neighbour_id"),
                               F.col("name").alias("neighbour_name"))
    return outgoing.unionByName(incoming).join(names, "neighbour_id").select(
        "disease_id", "rel_type", "direction", "neighbour_id", "neighbour_kind",
        "neighbour_name")


# ------------------------------------------------------------------ jobs

def disease_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of the diseases users asked to profile."""
    graph = _graph(spark, tables_dir, PROFILE_TYPES)
    return traverse.profiles(graph, _requested(spark, tables_dir, graph, "profile"))


def disease_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requested profiles as the title-cased text users read."""
    graph = _graph(spark, tables_dir, PROFILE_TYPES)
    return traverse.reports(graph, _requested(spark, tables_dir, graph, "profile"))


def all_disease_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traverse.profiles(_graph(spark, tables_dir, PROFILE_TYPES))


def treatment_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates for the diseases users asked candidates for."""
    graph = _graph(spark, tables_dir, CANDIDATE_TYPES)
    return traverse.treatment_candidates(
        graph, _requested(spark, tables_dir, graph, "candidates"))


def all_treatment_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traverse.treatment_candidates(_graph(spark, tables_dir, CANDIDATE_TYPES))


def candidate_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every opposite path behind the requested diseases' candidates."""
    graph = _graph(spark, tables_dir, CANDIDATE_TYPES)
    return traverse.opposite_paths(graph, _requested(spark, tables_dir, graph, "candidates"))


def candidate_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = _graph(spark, tables_dir, CANDIDATE_TYPES)
    return traverse.candidate_support(graph, _requested(spark, tables_dir, graph, "candidates"))


def candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidate_counts_frame(_graph(spark, tables_dir, CANDIDATE_TYPES))


def weighted_candidate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compounds scored for every disease by their opposite paths, hubs counting less."""
    return traverse.weighted_scores(_graph(spark, tables_dir, CANDIDATE_TYPES))


def opposite_path_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opposite_path_count_frame(_graph(spark, tables_dir, ("DlA", "AuG", "AdG", "CuG", "CdG")))


def request_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from medgraph.operators.graph import stored_nodes
    nodes = stored_nodes(tables.node_rows(spark, tables_dir), ("kind",))
    return request_lookup_frame(tables.disease_requests(spark, tables_dir), nodes)


def _neighbours(spark: SparkSession, tables_dir: str, asked: DataFrame, kind: str) -> DataFrame:
    """Neighbours of the asked (disease_id) ids that are stored nodes of a kind.
    Only the edge lines that touch one of them are built into relationships."""
    node_rows, edge_rows = (tables.node_rows(spark, tables_dir), tables.edge_rows(spark, tables_dir))
    stored = stored_nodes(node_rows, ("kind",)).where(F.col("kind") == kind)
    asked = asked.select("disease_id").distinct().join(
        stored.select(F.col("id").alias("disease_id")), "disease_id", "left_semi")
    touching = edge_rows.join(asked.withColumnRenamed("disease_id", "source"), "source",
                              "left_semi").unionByName(
        edge_rows.join(asked.withColumnRenamed("disease_id", "target"), "target", "left_semi"))
    return neighbours_frame(build_graph(node_rows, touching), asked)


def disease_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every one-step neighbour of each requested disease."""
    return _neighbours(spark, tables_dir, tables.disease_requests(spark, tables_dir), "Disease")


def compound_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every one-step neighbour of each requested compound: what it binds, regulates,
    treats, causes and resembles."""
    asked = tables.compound_requests(spark, tables_dir).select(F.col("compound_id").alias("disease_id"))
    return _neighbours(spark, tables_dir, asked, "Compound").withColumnRenamed(
        "disease_id", "compound_id")


# ------------------------------------------------------------------- SQL

PROFILES_CTE = """
ctd AS (
  SELECT r.target AS disease_id, list_sort(list_distinct(list(c.name) FILTER (WHERE c.name IS NOT NULL))) AS names
  FROM rels AS r JOIN nodes AS c ON c.id = r.source
  WHERE r.rel_type = 'CtD' AND c.kind = 'Compound' GROUP BY r.target),
cpd AS (
  SELECT r.target AS disease_id, list_sort(list_distinct(list(c.name) FILTER (WHERE c.name IS NOT NULL))) AS names
  FROM rels AS r JOIN nodes AS c ON c.id = r.source
  WHERE r.rel_type = 'CpD' AND c.kind = 'Compound' GROUP BY r.target),
dag AS (
  SELECT r.source AS disease_id, list_sort(list_distinct(list(g.name) FILTER (WHERE g.name IS NOT NULL))) AS names
  FROM rels AS r JOIN nodes AS g ON g.id = r.target
  WHERE r.rel_type = 'DaG' AND g.kind = 'Gene' GROUP BY r.source),
dla AS (
  SELECT r.source AS disease_id, list_sort(list_distinct(list(a.name) FILTER (WHERE a.name IS NOT NULL))) AS names
  FROM rels AS r JOIN nodes AS a ON a.id = r.target
  WHERE r.rel_type = 'DlA' AND a.kind = 'Anatomy' GROUP BY r.source),
profiles AS (
  SELECT d.id AS disease_id, d.name AS disease_name,
         coalesce(ctd.names, CAST([] AS VARCHAR[])) || coalesce(cpd.names, CAST([] AS VARCHAR[])) AS drugs,
         coalesce(dag.names, CAST([] AS VARCHAR[])) AS genes,
         coalesce(dla.names, CAST([] AS VARCHAR[])) AS anatomies
  FROM nodes AS d
  LEFT JOIN ctd ON ctd.disease_id = d.id LEFT JOIN cpd ON cpd.disease_id = d.id
  LEFT JOIN dag ON dag.disease_id = d.id LEFT JOIN dla ON dla.disease_id = d.id
  WHERE d.kind = 'Disease')
"""

ALL_DISEASE_PROFILES_SQL = f"""
WITH {GRAPH_CTES}, {PROFILES_CTE}
SELECT * FROM profiles
"""

DISEASE_PROFILE_SQL = f"""
WITH {GRAPH_CTES}, {PROFILES_CTE}
SELECT * FROM profiles
WHERE disease_id IN (SELECT disease_id FROM disease_requests WHERE ask = 'profile')
"""

_PATHS_BODY = """
paths AS (
  SELECT dl.source AS disease_id, dl.target AS anatomy_id, ag.rel_type AS anatomy_rel,
         ag.target AS gene_id, cg.rel_type AS compound_rel, cg.source AS compound_id
  FROM typed AS dl
  JOIN typed AS ag ON ag.source = dl.target
  JOIN typed AS cg ON cg.target = ag.target
  WHERE dl.rel_type = 'DlA' AND dl.source_kind = 'Disease' AND dl.target_kind = 'Anatomy'
    AND ag.source_kind = 'Anatomy' AND ag.target_kind = 'Gene'
    AND cg.source_kind = 'Compound'
    AND ((ag.rel_type = 'AuG' AND cg.rel_type = 'CdG') OR (ag.rel_type = 'AdG' AND cg.rel_type = 'CuG'))),
kept AS (
  SELECT * FROM paths AS p WHERE NOT EXISTS (
    SELECT 1 FROM rels AS k WHERE k.source = p.compound_id AND k.target = p.disease_id
      AND k.rel_type IN ('CtD', 'CpD')))
"""

ALL_TREATMENT_CANDIDATES_SQL = f"""
WITH {GRAPH_CTES}, {_PATHS_BODY}
SELECT DISTINCT k.disease_id, k.compound_id, c.name AS compound_name
FROM kept AS k JOIN nodes AS c ON c.id = k.compound_id
"""

TREATMENT_CANDIDATES_SQL = f"""
WITH {GRAPH_CTES}, {_PATHS_BODY}
SELECT DISTINCT k.disease_id, k.compound_id, c.name AS compound_name
FROM kept AS k JOIN nodes AS c ON c.id = k.compound_id
WHERE k.disease_id IN (SELECT disease_id FROM disease_requests WHERE ask = 'candidates')
"""

CANDIDATE_PATHS_SQL = f"""
WITH {GRAPH_CTES}, {_PATHS_BODY}
SELECT DISTINCT disease_id, anatomy_id, anatomy_rel, gene_id, compound_rel, compound_id
FROM kept
WHERE disease_id IN (SELECT disease_id FROM disease_requests WHERE ask = 'candidates')
"""

CANDIDATE_SUPPORT_SQL = f"""
WITH {GRAPH_CTES}, {_PATHS_BODY}
SELECT disease_id, compound_id, count(DISTINCT gene_id) AS genes,
       count(DISTINCT anatomy_id) AS anatomies,
       count(DISTINCT (anatomy_id, anatomy_rel, gene_id, compound_rel)) AS paths
FROM kept
WHERE disease_id IN (SELECT disease_id FROM disease_requests WHERE ask = 'candidates')
GROUP BY disease_id, compound_id
"""

CANDIDATE_COUNTS_SQL = f"""
WITH {GRAPH_CTES}, {_PATHS_BODY},
cands AS (SELECT disease_id, count(DISTINCT compound_id) AS n FROM kept GROUP BY disease_id),
known AS (
  SELECT r.target AS disease_id, count(DISTINCT r.source) AS n FROM typed AS r
  WHERE r.rel_type IN ('CtD', 'CpD') AND r.source_kind = 'Compound' GROUP BY r.target)
SELECT d.id AS disease_id, coalesce(cands.n, 0) AS candidates, coalesce(known.n, 0) AS known_drugs
FROM nodes AS d LEFT JOIN cands ON cands.disease_id = d.id LEFT JOIN known ON known.disease_id = d.id
WHERE d.kind = 'Disease'
"""

OPPOSITE_PATH_COUNT_SQL = f"""
WITH {GRAPH_CTES}, {_PATHS_BODY},
counted AS (SELECT disease_id, count(*) AS n FROM paths GROUP BY disease_id)
SELECT d.id AS disease_id, coalesce(counted.n, 0) AS paths
FROM nodes AS d LEFT JOIN counted ON counted.disease_id = d.id
WHERE d.kind = 'Disease'
"""

REQUEST_LOOKUP_SQL = f"""
WITH {GRAPH_CTES},
near AS (
  SELECT lower(trim(id)) AS k, min(id) AS near_id FROM nodes WHERE kind = 'Disease'
  GROUP BY lower(trim(id))),
classified AS (
  SELECT r.request_id, r.disease_id, n.kind, near.near_id,
    CASE WHEN r.disease_id IS NULL OR r.disease_id = '' THEN 'blank'
         WHEN n.kind = 'Disease' THEN 'found'
         WHEN n.kind IS NOT NULL THEN 'other_kind'
         WHEN near.near_id IS NOT NULL THEN 'near'
         ELSE 'unknown' END AS status
  FROM disease_requests AS r
  LEFT JOIN nodes AS n ON n.id = r.disease_id
  LEFT JOIN near ON near.k = lower(trim(r.disease_id)))
SELECT request_id, disease_id, status,
  CASE WHEN status = 'found' THEN disease_id WHEN status = 'near' THEN near_id END AS matched_id
FROM classified
"""

DISEASE_NEIGHBOURS_SQL = f"""
WITH {GRAPH_CTES},
asked AS (
  SELECT DISTINCT r.disease_id FROM disease_requests AS r
  JOIN nodes AS n ON n.id = r.disease_id AND n.kind = 'Disease')
SELECT r.source AS disease_id, r.rel_type, 'out' AS direction, r.target AS neighbour_id,
       t.kind AS neighbour_kind, t.name AS neighbour_name
FROM rels AS r JOIN nodes AS t ON t.id = r.target
WHERE r.source IN (SELECT disease_id FROM asked)
UNION ALL
SELECT r.target, r.rel_type, 'in', r.source, s.kind, s.name
FROM rels AS r JOIN nodes AS s ON s.id = r.source
WHERE r.target IN (SELECT disease_id FROM asked)
"""

COMPOUND_NEIGHBOURS_SQL = (DISEASE_NEIGHBOURS_SQL.replace("disease_requests", "compound_requests")
                           .replace("disease_id", "compound_id").replace("'Disease'", "'Compound'"))

WEIGHTED_CANDIDATE_SCORES_SQL = f"""
WITH {GRAPH_CTES},
weighted AS (
  SELECT *, pow(count(*) OVER (PARTITION BY rel_type, source) * count(*) OVER (PARTITION BY rel_type, target),
                -0.4) AS w
  FROM typed),
known AS (SELECT DISTINCT target AS disease_id, source AS compound_id FROM rels WHERE rel_type IN ('CtD', 'CpD')),
scores AS (
  SELECT l.source AS disease_id, c.source AS compound_id, sum(l.w * a.w * c.w) AS score
  FROM weighted AS l JOIN weighted AS a ON a.source = l.target JOIN weighted AS c ON c.target = a.target
  WHERE l.rel_type = 'DlA' AND l.source_kind = 'Disease' AND l.target_kind = 'Anatomy'
    AND a.target_kind = 'Gene' AND c.source_kind = 'Compound'
    AND ((a.rel_type = 'AuG' AND c.rel_type = 'CdG') OR (a.rel_type = 'AdG' AND c.rel_type = 'CuG'))
  GROUP BY ALL)
SELECT s.disease_id, s.compound_id, s.score, k.disease_id IS NOT NULL AS known
FROM scores AS s LEFT JOIN known AS k ON k.disease_id = s.disease_id AND k.compound_id = s.compound_id
"""
