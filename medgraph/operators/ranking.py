"""Row numbers over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medgraph.session import materialize

# Spark numbers the rows of each partition in the low bits of its row ids.
_ROW_BITS = 33


def row_numbers(frame: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``frame`` with every row's place, from 1, in the given order.

    The rows are dealt by range, sorted within their partitions and written. Only
    the row count of each partition is then added up in one place. Rows that tie
    get different numbers, so name enough columns to tell rows apart; that also
    keeps the ranges even when one value is very common.
    """
    saved = materialize(
        frame.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", _ROW_BITS)), "ordered")
    before = F.coalesce(F.sum("_rows").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (saved.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
             .select("_part", before.alias("_before")))
    inside = F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    return (saved.join(parts, "_part")
            .select(*frame.columns, (F.col("_before") + inside + 1).alias(name)))
