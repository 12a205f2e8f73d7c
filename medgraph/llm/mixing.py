"""Mixing sources to target weights by fitting exact word budgets.

Each source gets a share of the corpus by its weight, but never more than three
times its own size. Within a source, documents are counted by exact length. Whole
copies of everything come first; the rest of the budget is filled length by
length in proportion, and what then remains by a subset-sum search. Which documents
of a length are taken follows from a seeded hash, so reruns agree.
"""

from __future__ import annotations

from math import gcd

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medgraph.llm.common import free_name, read_documents, words
from medgraph.session import materialize

WEIGHTS = (5, 2, 1)
MAX_REPEAT = 3
SEED = 17
SALTS = 256
SEARCH_WORDS = 1 << 15
# The wider search covers so many times the longest document.
SEARCH_LENGTHS = 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeat: int = MAX_REPEAT) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size), one row a
    source. Sources in code-point order, null last, take the weights in turn and
    share the total size; what a source can't take goes to the others by weight.

    A source's share grows with its weight until it reaches its limit, so the
    sources fill up in the order of limit over weight. One running sum in that
    order finds the level at which the others stop.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*(F.lit(float(w)) for w in weights))
    everything = Window.partitionBy(F.lit(0))
    filling = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.col("all_weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("weight", table[place % len(weights)])
            .withColumn("most", (F.col("source_size") * max_repeat).cast("double"))
            .withColumn("fill", F.col("most") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumn("all_weights", F.sum("weight").over(everything))
            .withColumn("level", level)
            # The level rises with each source that fills up and falls afterwards.
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def fit_budget(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their total comes as
    near below ``budget`` as the search finds.

    Searches the last ``SEARCH_WORDS`` words first. If that leaves a gap, more of the
    budget is searched, up to several times the longest document. A budget within
    that range is met as nearly as any choice of documents can.
    """
    if budget >= sum(n * c for n, c in zip(lengths, counts)):
        return list(counts)
    # No total lies between the multiples of what all lengths have in common.
    unit = gcd(*lengths)
    lengths, budget = [n // unit for n in lengths], budget // unit
    take, gap = _fill(lengths, counts, budget, SEARCH_WORDS, budget)
    if gap:
        # Nothing within the wider room is settled before the search.
        room = max(SEARCH_WORDS, SEARCH_LENGTHS * max(lengths))
        wide = _fill(lengths, counts, budget, room, max(budget - room, 0))
        take = min((take, gap), wide, key=lambda found: found[1])[0]
    return take


def _fill(lengths: list[int], counts: list[int], budget: int, room: int,
          settled: int) -> tuple[list[int], int]:
    """How many documents of each length to take, and the words then missing.

    Takes each length's proportional part of ``settled`` words, then the longest that still fit while
    more than ``room`` words are left, and solves the rest as a bounded subset sum
    over bit sets of the totals that can be reached.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    take = [c * settled // total for c in counts]
    left = budget - sum(n * t for n, t in zip(lengths, take))
    order = sorted((i for i, n in enumerate(lengths) if n > 0), key=lambda i: -lengths[i])
    for i in order:
        if left <= room:
            break
        more = min(counts[i] - take[i], (left - room // 2) // lengths[i])
        take[i] += max(more, 0)
        left -= max(more, 0) * lengths[i]
    if left > room:
        return take, left
    mask, reached, steps = (1 << (left + 1)) - 1, 1, []
    for i in order:
        spare, size = min(counts[i] - take[i], left // lengths[i]), 1
        while spare > 0:
            size = min(size, spare)
            new = (reached | reached << (size * lengths[i])) & mask
            if new != reached:
                steps.append((i, size, reached))
                reached = new
            spare -= size
            size *= 2
        if reached >> left & 1:
            break
    at = reached.bit_length() - 1
    gap = left - at
    for i, size, before in reversed(steps):
        if not before >> at & 1:
            take[i] += size
            at -= size * lengths[i]
    return take, gap


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """(row, doc_id, source, size, source_size, target, copies) for every row of ``docs``
    (row, doc_id, source, size, digest): how often the mix takes it, at most three
    times. ``row`` may be null; rows without an id are drawn by their ``digest``.

    Documents without words and sources without words are never taken. Rows that
    repeat an id count one by one and may differ in their copies by one. Large
    groups of one source and length are ranked in ``SALTS`` parts.
    """
    salted = docs.select("row", "doc_id", F.coalesce("source", F.lit("")).alias("source"),
                         F.col("source").isNull().alias("unnamed"), "size",
                         F.when(F.col("doc_id").isNull(), F.xxhash64("digest", F.lit(seed)))
                         .otherwise(F.xxhash64("doc_id", F.lit(seed))).alias("draw"))
    salted = salted.withColumn("salt", F.pmod("draw", SALTS).cast("int"))
    cell = ["source", "unnamed", "size"]
    parts = materialize(salted.groupBy(*cell, "salt").agg(F.count(F.lit(1)).alias("n")), "lengths")
    lengths = parts.groupBy(*cell).agg(F.sum("n").alias("n"))
    sizes = lengths.groupBy("source", "unnamed").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    named = F.when(~F.col("unnamed"), F.col("source"))
    targets = (source_targets(sizes.select(named.alias("source"), "source_size"), weights)
               .select(F.coalesce("source", F.lit("")).alias("source"),
                       F.col("source").isNull().alias("unnamed"), "source_size", "target"))

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", kind="stable")
        own, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        whole = min(int(target // own), MAX_REPEAT) if own else 0
        rest = int(round(target - whole * own)) if own and whole < MAX_REPEAT else 0
        picked = fit_budget(rows["size"].tolist(), rows["n"].tolist(), rest) if rest else 0
        return rows.assign(whole=whole, picked=picked)[[*cell, "source_size", "target", "whole", "picked"]]

    # One row for each length that a source has, however many documents it holds.
    planned = lengths.join(targets, ["source", "unnamed"]).groupBy("source", "unnamed").applyInPandas(
        plan, "source string, unnamed boolean, size long, source_size long, target double, "
              "whole int, picked long")
    before = F.coalesce(F.sum("n").over(Window.partitionBy(*cell).orderBy("salt").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    quota = (parts.withColumn("before", before).join(planned, cell)
             .select(*cell, "salt", "source_size", "target", "whole",
                     (F.col("picked") - F.col("before")).alias("quota")))
    rank = F.row_number().over(Window.partitionBy(*cell, "salt").orderBy("draw", "doc_id", "row"))
    return (salted.withColumn("rank", rank).join(quota, [*cell, "salt"])
            .select("row", "doc_id", named.alias("source"), "size", "source_size", "target",
                    F.when(F.col("size") == 0, 0).otherwise(
                        F.col("whole") + (F.col("rank") <= F.col("quota")).cast("int")).alias("copies")))


def _sized(docs: DataFrame, row: Column) -> DataFrame:
    """The rows that ``mix`` takes, with their sizes in words."""
    return materialize(docs.select(
        row.cast("long").alias("row"), "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("digest")), "sizes")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document; sizes are in words."""
    docs = read_documents(spark, tables_dir, "doc_id", "source", "text")
    return mix(_sized(docs, F.lit(None))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as many times as it is taken. Rows without an id
    and rows that repeat one count one by one."""
    row, copies = free_name(docs, "row"), free_name(docs, "copies")
    # Written with the rows, so that every later read gives a row the same number.
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    taken = (mix(_sized(numbered, F.col(row))).where("copies > 0")
             .select(F.col("row").alias(row), F.col("copies").alias(copies)))
    return (numbered.join(taken, row)
            .withColumn(copies, F.explode(F.array_repeat(F.lit(1), F.col(copies).cast("int"))))
            .select(docs.columns))
