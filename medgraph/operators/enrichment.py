"""Over-representation tests and false-discovery rates as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medgraph.session import materialize

_EXACT = 16


def log_factorial(n: Column) -> Column:
    """ln(n!) for whole numbers from 0: exact values first, then Stirling's series."""
    x = n.cast("double")
    table = F.array(*(F.lit(math.lgamma(i + 1)) for i in range(_EXACT)))
    series = (x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
              + 1 / (1260 * x * x * x * x * x))
    return F.when(n < _EXACT, F.get(table, n.cast("int"))).otherwise(series)


def _log_choose(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def enrichment_p(shared: Column, drawn: Column, marked: Column, total: Column) -> Column:
    """The chance that ``drawn`` of ``total`` items, taken without replacement, hold at
    least ``shared`` of the ``marked`` ones.

    One probability is computed from logarithms; its neighbours follow by their
    ratios. The smaller of the two tails is summed, so that tiny chances stay exact.
    """
    # The items that are neither drawn nor marked, when i are both.
    def rest(i: Column) -> Column:
        return total - drawn - marked + i

    def sum_from(first: Column, last: Column, step: int, ratio) -> Column:
        chance = F.exp(_log_choose(marked, first) + _log_choose(total - marked, drawn - first)
                       - _log_choose(total, drawn))
        start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))
        return chance * F.aggregate(F.sequence(first, last, F.lit(step).cast("long")), start, lambda acc, i: F.struct(
            (acc["term"] * ratio(i)).alias("term"), (acc["sum"] + acc["term"]).alias("sum")), lambda acc: acc["sum"])

    upper = sum_from(shared, F.least(drawn, marked), 1, lambda i: (
        (marked - i) * (drawn - i)).cast("double") / ((i + 1) * (rest(i) + 1)))
    lower = sum_from(shared - 1, F.lit(0).cast("long"), -1, lambda i: (
        i * F.greatest(rest(i), F.lit(0))).cast("double") / ((marked - i + 1) * (drawn - i + 1)))
    return (F.when((shared <= 0) | (rest(shared) <= 0), 1.0)
            .when(shared * total > drawn * marked, F.least(upper, F.lit(1.0)))
            .otherwise(F.greatest(1 - lower, F.lit(0.0))))


def false_discovery_rates(tests: DataFrame, p: str = "p_value", name: str = "q_value") -> DataFrame:
    """``tests`` with the Benjamini-Hochberg value of every row: the least p * R / r of all
    rows with at least its p, R being the number of rows and r those with at most that p.

    Distinct p values are dealt by range and sorted within their partitions. Counts run
    up and minima run down inside each partition; only one row for each partition is
    added up in one place.
    """
    order = F.col(p)
    saved = materialize(tests.groupBy(p).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(order)
                        .withColumn("part", F.spark_partition_id()), "p-values")
    parts = saved.groupBy("part").agg(F.sum("n").alias("held"))
    everywhere = Window.orderBy("part")
    parts = parts.select("part", (F.sum("held").over(everywhere) - F.col("held")).alias("before"),
                         F.sum("held").over(everywhere.rowsBetween(Window.unboundedPreceding,
                                                                   Window.unboundedFollowing)).alias("tests"))
    inside = Window.partitionBy("part")
    rank = F.col("before") + F.sum("n").over(inside.orderBy(order))
    values = saved.join(parts, "part").withColumn("value", F.col(p) * (F.col("tests") / rank))
    later = values.groupBy("part").agg(F.min("value").alias("least")).select("part", F.min("least").over(
        everywhere.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    rates = values.join(later, "part").select(
        p, F.least(F.min("value").over(inside.orderBy(order.desc())), "later").alias(name))
    return tests.join(rates, p).select(*tests.columns, name)
