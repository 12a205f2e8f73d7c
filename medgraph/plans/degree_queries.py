"""Degree analytics over the raw edge lines.

These read every delivered edge line: repeated lines, dangling endpoints and
wrong-kind endpoints all count, and no load is needed. Counts are distinct, so
repeats are harmless. A null grouping value forms its own group and a null
counted value is ignored. Codes compare exactly ('ctd' is not 'CtD').

"Genes" of a compound are the targets of its 'CuG' and 'CdG' lines (a gene
regulated both ways counts once; 'CbG' binding does not count). "Diseases" of a
compound, and "drugs" of a disease, come from 'CtD' and 'CpD' lines.

Each job has a function over DataFrames and a job of (spark, tables_dir); the
``*_SQL`` constants state the same answers in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.operators.degrees import distinct_degree, histogram, top_k
from medgraph.sources import tables

REGULATES = ("CuG", "CdG")
TREATS_OR_PALLIATES = ("CtD", "CpD")
TOP_K = 5


# ---------------------------------------------------------------- frames

def genes_per_compound_frame(edge_rows: DataFrame) -> DataFrame:
    return distinct_degree(edge_rows, REGULATES, "source", "target", "gene")


def diseases_per_compound_frame(edge_rows: DataFrame) -> DataFrame:
    return distinct_degree(edge_rows, TREATS_OR_PALLIATES, "source", "target", "disease")


def drugs_per_disease_frame(edge_rows: DataFrame) -> DataFrame:
    return distinct_degree(edge_rows, TREATS_OR_PALLIATES, "target", "source", "num_drugs")


def degree_histogram_frame(edge_rows: DataFrame) -> DataFrame:
    return histogram(drugs_per_disease_frame(edge_rows), "num_drugs", "num_diseases")


def compound_degrees_frame(edge_rows: DataFrame) -> DataFrame:
    """Gene and disease counts lined up by source; an absent count is null.

    One scan serves both counts: distinct targets are counted per (source,
    measure) and the two measures are then folded into columns. Null sources
    are keyed by their measure as well, so the null group of the gene count
    and that of the disease count stay two rows, as a join on source would
    keep them.
    """
    measure = F.when(F.col("metaedge").isin(list(REGULATES)), "gene").otherwise("disease")
    per_measure = (edge_rows.where(F.col("metaedge").isin(list(REGULATES + TREATS_OR_PALLIATES)))
                   .select("source", "target", measure.alias("measure"))
                   .groupBy("source", "measure").agg(F.count_distinct("target").alias("n")))
    null_part = F.when(F.col("source").isNull(), F.col("measure")).alias("null_part")
    return (per_measure.groupBy("source", null_part).agg(
        F.max(F.when(F.col("measure") == "gene", F.col("n"))).alias("gene"),
        F.max(F.when(F.col("measure") == "disease", F.col("n"))).alias("disease"))
        .select("source", "gene", "disease"))


def top_compounds_frame(edge_rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k compounds regulating the most genes, with their disease counts.

    Ties break on source by code point; a null gene count sorts last.
    """
    order = [F.col("gene").desc_nulls_last(), F.col("source").asc_nulls_last()]
    return top_k(compound_degrees_frame(edge_rows), order, k)


def drug_count_distribution_frame(edge_rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most common drugs-per-disease counts, ranked by how many diseases."""
    order = [F.col("num_diseases").desc(), F.col("num_drugs").asc()]
    return top_k(degree_histogram_frame(edge_rows), order, k)


def top_compound_names_frame(edge_rows: DataFrame, node_rows: DataFrame,
                             k: int = TOP_K) -> DataFrame:
    """Names of the k compounds with the most genes, ranked before naming.

    Names come from raw node lines of kind 'Compound': a repeated line repeats
    the row, and an unknown (or null) source keeps its place with a null name,
    so more than k rows can result.
    """
    order = [F.col("gene").desc(), F.col("source").asc_nulls_last()]
    top = top_k(genes_per_compound_frame(edge_rows), order, k)
    names = (node_rows.where(F.col("kind") == "Compound")
             .select(F.col("id").alias("_id"), "name"))
    return (top.join(names, top["source"] == names["_id"], "left")
            .select("name", "gene"))


# ------------------------------------------------------------------ jobs

def genes_per_compound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genes_per_compound_frame(tables.edge_rows(spark, tables_dir))


def diseases_per_compound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diseases_per_compound_frame(tables.edge_rows(spark, tables_dir))


def drugs_per_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drugs_per_disease_frame(tables.edge_rows(spark, tables_dir))


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degree_histogram_frame(tables.edge_rows(spark, tables_dir))


def compound_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compound_degrees_frame(tables.edge_rows(spark, tables_dir))


def top_compounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_compounds_frame(tables.edge_rows(spark, tables_dir))


def drug_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drug_count_distribution_frame(tables.edge_rows(spark, tables_dir))


def top_compound_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_compound_names_frame(tables.edge_rows(spark, tables_dir),
                                    tables.node_rows(spark, tables_dir))


# ------------------------------------------------------------------- SQL

GENES_PER_COMPOUND_SQL = """
SELECT source, count(DISTINCT target) AS gene
FROM edge_rows WHERE metaedge IN ('CuG', 'CdG')
GROUP BY source
"""

DISEASES_PER_COMPOUND_SQL = """
SELECT source, count(DISTINCT target) AS disease
FROM edge_rows WHERE metaedge IN ('CtD', 'CpD')
GROUP BY source
"""

DRUGS_PER_DISEASE_SQL = """
SELECT target, count(DISTINCT source) AS num_drugs
FROM edge_rows WHERE metaedge IN ('CtD', 'CpD')
GROUP BY target
"""

DEGREE_HISTOGRAM_SQL = f"""
SELECT num_drugs, count(*) AS num_diseases
FROM ({DRUGS_PER_DISEASE_SQL}) AS per_disease
GROUP BY num_drugs
"""

COMPOUND_DEGREES_SQL = f"""
SELECT coalesce(g.source, d.source) AS source, g.gene, d.disease
FROM ({GENES_PER_COMPOUND_SQL}) AS g
FULL OUTER JOIN ({DISEASES_PER_COMPOUND_SQL}) AS d ON g.source = d.source
"""

TOP_COMPOUNDS_SQL = f"""
SELECT source, gene, disease FROM ({COMPOUND_DEGREES_SQL}) AS lined
ORDER BY gene DESC NULLS LAST, source ASC NULLS LAST
LIMIT 5
"""

DRUG_COUNT_DISTRIBUTION_SQL = f"""
SELECT num_drugs, num_diseases FROM ({DEGREE_HISTOGRAM_SQL}) AS h
ORDER BY num_diseases DESC, num_drugs ASC
LIMIT 5
"""

TOP_COMPOUND_NAMES_SQL = f"""
WITH top AS (
  SELECT source, gene FROM ({GENES_PER_COMPOUND_SQL}) AS g
  ORDER BY gene DESC, source ASC NULLS LAST LIMIT 5
)
SELECT n.name, top.gene
FROM top LEFT JOIN (SELECT id, name FROM node_rows WHERE kind = 'Compound') AS n
  ON top.source = n.id
"""
