"""Degree counting, histograms, lining up and top-k."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def distinct_degree(lines: DataFrame, codes: Iterable[str], key: str, counted: str,
                    alias: str, code_column: str = "metaedge") -> DataFrame:
    """Per ``key`` value (null is one group), distinct non-null ``counted`` values
    over lines whose code is one of ``codes`` (exact comparison).

    Spark plans a distinct count as two aggregations: first on (key, counted),
    which spreads a hub key over many tasks, then a partial-and-final count per
    key. A key holding a large share of the lines therefore never lands whole
    in one task.
    """
    return (lines.where(F.col(code_column).isin(list(codes)))
            .groupBy(key).agg(F.count_distinct(counted).alias(alias)))


def histogram(degrees: DataFrame, value: str, alias: str) -> DataFrame:
    """How many rows have each ``value``."""
    return degrees.groupBy(value).agg(F.count(F.lit(1)).alias(alias))


def top_k(rows: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, planned as a partial top-k per task
    followed by one small merge (TakeOrderedAndProject)."""
    return rows.orderBy(*order).limit(k)


def top_k_per_group(rows: DataFrame, group: str, order: Sequence[Column], k: int,
                    rank_alias: str = "rank") -> DataFrame:
    """Ranks 1..k within each group by ``order`` (ties broken by the caller's order).

    Spark pushes the rank limit into a per-task group limit before the shuffle
    (WindowGroupLimit), so only k rows per group and task are exchanged.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (rows.withColumn(rank_alias, F.row_number().over(w))
            .where(F.col(rank_alias) <= k))
