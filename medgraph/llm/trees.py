"""Fitted tree ensembles as column expressions.

Scoring by expression needs no vectors, no Python and no regrouping: it works on
array elements inside a row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def ensemble_sum(model, features: list[Column]) -> Column:
    """The weighted sum of the predictions of a fitted ``pyspark.ml`` tree ensemble
    whose feature vector holds ``features`` in order. For a forest with equal
    weights it is the number of trees that vote for class 1."""
    total, weight, lines = F.lit(0.0), 1.0, []

    def branch(at: int) -> tuple[Column, int]:
        line = lines[at].strip()
        if line.startswith("Predict:"):
            return F.lit(float(line.split()[1])), at + 1
        feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low, at = branch(at + 1)
        high, at = branch(at + 1)
        return F.when(features[int(feature)] <= float(threshold), low).otherwise(high), at

    for line in [*model.toDebugString.splitlines()[1:], "Tree end (weight 0)"]:
        if found := re.match(r"\s*Tree .*\(weight (\S+)\)", line):
            if lines:
                total = total + branch(0)[0] * weight
            weight, lines = float(found[1]), []
        elif line.strip():
            lines.append(line)
    return total


def threshold_for(scored: list[tuple[float, float]], precision: float) -> float:
    """The lowest score from which on the share of positives among (score, label)
    pairs is at least ``precision``; infinite if there is none."""
    best, hits = float("inf"), 0
    ordered = sorted(scored, reverse=True)
    for n, (score, label) in enumerate(ordered, 1):
        hits += label
        if hits >= precision * n and (n == len(ordered) or ordered[n][0] < score):
            best = score
    return best
