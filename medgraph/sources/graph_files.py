"""The graph as tab-separated files for other programs, and back.

Node files have the columns id, name, kind, edge files source, metaedge, target. Every
field is quoted and quotes are doubled, so tabs, line breaks, backslashes and outer spaces
survive. An empty field stands for null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NODE_COLUMNS = ("id", "name", "kind")
EDGE_COLUMNS = ("source", "metaedge", "target")
# A file with line breaks inside fields is read by one task.
ROWS_PER_FILE = 1_000_000

_FORMAT = {"sep": "\t", "quote": '"', "escape": '"', "header": True, "lineSep": "\n", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _write(frame: DataFrame, path: str) -> None:
    frame.write.options(**_FORMAT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def _read(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in columns)
    lines = spark.read.schema(schema).options(**_FORMAT, multiLine=True, mode="FAILFAST").csv(path)
    return lines.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in columns))


def write_graph_files(nodes: DataFrame, edges: DataFrame, folder: str) -> None:
    """Write ``nodes`` (id, name, kind) to ``folder``/nodes and ``edges`` (source, metaedge,
    target) to ``folder``/edges. Nodes without an id or kind are left out, and so are edges
    without a code or with an end that is left out."""
    nodes = nodes.select(*NODE_COLUMNS).where("id != '' AND kind != ''")
    edges = edges.select(*EDGE_COLUMNS).where("metaedge != ''")
    for end in ("source", "target"):
        edges = edges.join(nodes.select(F.col("id").alias(end)), end, "left_semi")
    _write(nodes, f"{folder}/nodes")
    _write(edges.select(*EDGE_COLUMNS), f"{folder}/edges")


def read_graph_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The nodes and the edges that ``write_graph_files`` wrote."""
    return _read(spark, f"{folder}/nodes", NODE_COLUMNS), _read(spark, f"{folder}/edges", EDGE_COLUMNS)
