"""Readers for the delivered tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``node_rows`` - one row per delivered node line (line_id, batch, id, name,
  kind, source, url, description, received_at).
* ``edge_rows`` - one row per delivered edge line (line_id, batch, source,
  metaedge, target, evidence, asserted_at, received_at).
* ``edge_codes`` - the edge vocabulary (metaedge, source_kind, verb,
  target_kind, directed).
* ``disease_requests`` - diseases users asked about (request_id, disease_id,
  ask, requested_at).
* ``compound_requests`` - compounds users asked about (request_id, compound_id,
  requested_at).
* ``tsv_lines`` - raw lines of delivered tab-separated files (file, line_no,
  line).

Readers return lazy scans, so column pruning and filters reach Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("node_rows", "edge_rows", "edge_codes", "disease_requests",
          "compound_requests", "tsv_lines")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def node_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "node_rows")


def edge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_rows")


def edge_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_codes")


def disease_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "disease_requests")


def compound_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "compound_requests")


def tsv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tsv_lines")
