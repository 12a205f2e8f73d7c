"""Edges whose nodes never came.

An edge line waits until both its ends are known. What still lacks one after the time
allowed is reported once, so that the supplier can be asked for the missing nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medgraph.session import fresh_dir
from medgraph.streaming.jobs import StreamRun, _run, read_stream, table_stream_path
from medgraph.streaming.tables import EpochTable, insert_if_absent

# 90 days of 24 hours, whatever the clocks do.
ALLOWED = "INTERVAL '2160' HOUR"
ENDS = ("source", "target")


def expired_edges_stream(spark: SparkSession, node_rows_path: str, edge_rows_path: str,
                         run: StreamRun) -> EpochTable:
    """(line_id, source, metaedge, target, missing) of accepted edge lines with an end that
    no accepted node line brought in time.

    Files of both streams come in the order of ``received_at``; lines within one may be
    mixed. The time reached is the latest one that both streams have seen. Every
    micro-batch looks up the ends of its own edges among all ids, but those of waiting
    edges only among its new ids, and writes the edges that go on waiting.
    """
    time = spark.read.parquet(edge_rows_path).schema["received_at"].dataType.simpleString()
    line = "line_id long, source string, metaedge string, target string"
    ids = EpochTable(spark, run.table("ids"), StructType.fromDDL(f"id string, first {time}"))
    waiting = EpochTable(spark, run.table("waiting"), StructType.fromDDL(
        f"{line}, deadline {time}, no_source boolean, no_target boolean"))
    clocks = EpochTable(spark, run.table("clocks"), StructType.fromDDL(f"nodes {time}, edges {time}"))
    expired = EpochTable(spark, run.table("expired"), StructType.fromDDL(f"{line}, missing string"))

    def text(*names: str) -> list:
        return [F.lit(None).cast("string").alias(n) for n in names]

    nodes = read_stream(spark, node_rows_path, run.max_files_per_trigger).select(
        F.lit(True).alias("is_node"), "received_at", "line_id", F.when(F.col("kind").isNotNull(), F.col("id")).alias("id"),
        *text("source", "metaedge", "target"))
    edges = read_stream(spark, edge_rows_path, run.max_files_per_trigger).select(
        F.lit(False).alias("is_node"), "received_at", "line_id", *text("id"), "source", "metaedge", "target")

    def without_found(lines: DataFrame, arrived: DataFrame) -> DataFrame:
        """``lines`` with the ends that came in time no longer marked as missing."""
        for end in ENDS:
            known = arrived.select(F.col("id").alias(end), F.col("first").alias("came"))
            in_time = F.coalesce(F.col("came") <= F.col("deadline"), F.lit(False))
            lines = (lines.join(known, end, "left").withColumn(f"no_{end}", F.col(f"no_{end}") & ~in_time)
                     .drop("came"))
        return lines.where("no_source or no_target").select(*waiting.schema.fieldNames())

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        seen = batch.agg(F.max(F.when(F.col("is_node"), F.col("received_at"))).alias("nodes"),
                         F.max(F.when(~F.col("is_node"), F.col("received_at"))).alias("edges"))
        clocks.write(seen, epoch)
        # As text, which no time zone changes.
        now = clocks.read(before_epoch=epoch + 1).agg(F.max("nodes").alias("n"), F.max("edges").alias("e")).select(
            F.when(F.col("n").isNotNull() & F.col("e").isNotNull(), F.least("n", "e")).cast("string")).first()[0]

        new_ids = batch.where("id is not null").groupBy("id").agg(F.min("received_at").alias("first"))
        insert_if_absent(new_ids, ids, ["id"], epoch)
        lines = (batch.where("source is not null and metaedge is not null and target is not null")
                 .select("line_id", "source", "metaedge", "target",
                         (F.col("received_at") + F.expr(ALLOWED)).alias("deadline"),
                         F.lit(True).alias("no_source"), F.lit(True).alias("no_target"))
                 .dropDuplicates(["line_id"]))
        before = waiting.read(with_epoch=True).where(F.col("epoch") == epoch - 1).drop("epoch")
        # Copies of a line can come in several files.
        left = (without_found(lines, ids.read(before_epoch=epoch + 1)).unionByName(without_found(before, new_ids))
                .groupBy("line_id", "source", "metaedge", "target", "deadline")
                .agg(*[F.bool_and(f"no_{end}").alias(f"no_{end}") for end in ENDS]).persist())
        over = F.coalesce(F.col("deadline") < F.lit(now).cast(time), F.lit(False))
        missing = F.when(F.col("no_source") & F.col("no_target"), "both").when(F.col("no_source"), "source").otherwise("target")
        insert_if_absent(left.where(over).select("line_id", "source", "metaedge", "target", missing.alias("missing")),
                         expired, ["line_id"], epoch)
        waiting.write(left.where(~over), epoch)
        left.unpersist()
        batch.unpersist()

    _run(nodes.unionByName(edges), run, "expired", handle)
    return expired


def stream_expired_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge lines of the deliveries whose nodes did not arrive within 90 days."""
    return expired_edges_stream(spark, table_stream_path(tables_dir, "node_rows"),
                                table_stream_path(tables_dir, "edge_rows"),
                                StreamRun(fresh_dir(spark, "stream-expired-edges"))).read()


STREAM_EXPIRED_EDGES_SQL = """
WITH arrived AS (SELECT id, min(received_at) AS first FROM node_rows
                 WHERE id IS NOT NULL AND kind IS NOT NULL GROUP BY id),
lines AS (SELECT DISTINCT line_id, source, metaedge, target, received_at + INTERVAL 2160 HOUR AS deadline
          FROM edge_rows WHERE source IS NOT NULL AND metaedge IS NOT NULL AND target IS NOT NULL),
ends AS (SELECT l.*, s.id IS NULL AS no_source, t.id IS NULL AS no_target FROM lines AS l
         LEFT JOIN arrived AS s ON s.id = l.source AND s.first <= l.deadline
         LEFT JOIN arrived AS t ON t.id = l.target AND t.first <= l.deadline)
SELECT line_id, source, metaedge, target,
       CASE WHEN no_source AND no_target THEN 'both' WHEN no_source THEN 'source' ELSE 'target' END AS missing
FROM ends WHERE (no_source OR no_target) AND deadline < (SELECT max(received_at) FROM node_rows)
  AND deadline < (SELECT max(received_at) FROM edge_rows)
"""
