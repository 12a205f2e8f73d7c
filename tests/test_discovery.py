import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from medgraph.operators.enrichment import enrichment_p, false_discovery_rates
from medgraph.operators.ranking import row_numbers


def chance(shared, drawn, marked, total):
    hits = sum(math.comb(marked, i) * math.comb(total - marked, drawn - i)
               for i in range(shared, min(drawn, marked) + 1))
    return Fraction(hits, math.comb(total, drawn))


def rates(values):
    """Benjamini-Hochberg by its definition."""
    steps = sorted((p, p * len(values) / sum(v <= p for v in values)) for p in set(values))
    return {p: min(s for _, s in steps[i:]) for i, (p, _) in enumerate(steps)}


def test_chances_are_exact(spark):
    cases = [(k, n, m, total) for total in (1, 5, 40, 900) for n in (1, 3, 30, 700) for m in (1, 4, 25, 600)
             if n <= total and m <= total
             for k in sorted({max(1, n + m - total), min(n, m), min(n, m) // 2 + 1, n * m // total + 1})
             if max(1, n + m - total) <= k <= min(n, m)]
    rows = spark.createDataFrame(cases, "k long, n long, m long, total long")
    got = rows.select("*", enrichment_p(*map(F.col, ("k", "n", "m", "total"))).alias("p")).collect()
    assert len(got) == len(cases) > 50
    for *case, p in map(tuple, got):
        assert p == pytest.approx(float(chance(*case)), rel=1e-8, abs=1e-300), case


def test_rates_across_partitions(spark):
    values = [((i * 37) % 101 + 1) / 400 for i in range(300)] + [0.9, 1.0, 1.0]
    got = false_discovery_rates(spark.createDataFrame([(v,) for v in values], "p_value double")).collect()
    want = rates(values)
    assert len(got) == len(values)
    assert all(q_value == pytest.approx(want[p]) for p, q_value in map(tuple, got))


def test_rows_are_numbered_across_partitions(spark):
    frame = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"), F.lit(1).alias("same"))
    got = row_numbers(frame, [F.col("same"), F.desc("v")]).collect()
    assert all(r["position"] == 1000 - r["v"] for r in got) and len(got) == 1000
