"""Nearest neighbours by cosine over randomly rotated one-bit codes.

Vectors are scaled to length one and rotated; only the signs are kept, packed into
bytes, together with one factor that corrects the estimate. A query's inner
product with a vector is estimated from the bits, with a bound on the error. Only
vectors whose upper bound reaches the k-th best lower bound are compared exactly.
Queries and vectors meet block by block, so no task holds all of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = 8192
QUERY_BLOCK = 1024
# Blocks are dealt to so many shelves at most, each of which gets one copy of the queries.
SHELVES = 64
# Standard deviations of the estimate that the bounds allow for.
SURE = 2.5


def rotation(dim: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))[0]


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, factors) of unit vectors: packed signs after rotation, and the inner
    product of each rotated vector with its code's direction."""
    turned = units @ rotation(units.shape[1]).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(units.shape[1])


def estimate(queries: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(inner products, errors): estimates for unit queries by coded vectors, and how
    far each vector's estimate may be off.

    Every byte of a code picks the sum of its eight signed components from a table
    that is made once for each query.
    """
    dim = queries.shape[1]
    turned = np.zeros((len(queries), codes.shape[1] * 8))
    turned[:, :dim] = queries @ rotation(dim).T
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    tables = (turned.reshape(len(queries), -1, 8) @ signs.T).astype(np.float32)
    total = np.zeros((len(queries), len(codes)), np.float32)
    for at in range(codes.shape[1]):
        total += tables[:, at][:, codes[:, at]]
    spread = np.sqrt(np.maximum(1 - factors ** 2, 0)) / factors / np.sqrt(max(dim - 1, 1))
    return total / (factors * np.sqrt(dim)), SURE * spread + 1e-6


def search_block(query_ids, queries, ids, vectors, k: int):
    """(query id, id, cosine) of the k nearest vectors of one block for every query."""
    norms = np.sqrt((vectors * vectors).sum(1))
    codes, factors = encode(vectors / norms[:, None])
    lengths = np.sqrt((queries * queries).sum(1))
    for at in range(0, len(queries), 64):
        part = slice(at, at + 64)
        near, error = estimate(queries[part] / lengths[part, None], codes, factors)
        near[query_ids[part, None] == ids[None, :]] = -np.inf
        lower = near - error
        bar = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -2.0)
        for q, own, reach, query, length in zip(query_ids[part], near + error, bar, queries[part],
                                                lengths[part]):
            chosen = np.flatnonzero((own >= reach) & np.isfinite(own))
            # Row-wise sums give equal vectors equal scores wherever they stand.
            score = (vectors[chosen] * query).sum(1) / (norms[chosen] * length)
            best = np.lexsort((ids[chosen], -score))[:k]
            yield from zip([q] * len(best), ids[chosen][best], score[best])


def nearest(frame: DataFrame, is_query, k: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for every row that ``is_query`` holds for, its k
    nearest other rows by cosine, ties to the smaller id.

    Vectors that are null, zero or hold null or non-finite components take no part,
    nor do rows without an id. Vectors are compared with those of equal length only.
    """
    body = F.col("vector")
    usable = (frame.select(F.col(key).cast("long").alias("id"),
                           F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query"))
              .where(F.col("id").isNotNull() & (F.size(body) > 0)
                     & ~F.exists(body, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
                     & F.exists(body, lambda x: x != 0)))

    def packed(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        """Blocks of about ``size`` rows as one row each."""
        blocks = max(-(-rows.count() // size), 1)

        def pack(table: pa.Table) -> pa.Table:
            block, dim = table["block"][0].as_py(), table["dim"][0].as_py()
            vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return pa.table({name: pa.array([block], pa.int32()), "dim": pa.array([dim], pa.int32()),
                             f"{name}_ids": [table["id"].to_numpy().tobytes()],
                             f"{name}_vectors": [vectors.tobytes()]})

        numbered = rows.select("id", "vector", F.size("vector").alias("dim"),
                               F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))
        return numbered.groupBy("block", "dim").applyInArrow(
            pack, f"{name} int, dim int, {name}_ids binary, {name}_vectors binary"), blocks

    data, blocks = packed(usable, BLOCK, "data")
    queries, _ = packed(usable.where("query"), QUERY_BLOCK, "asked")
    shelves = min(blocks, SHELVES)
    copies = queries.withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))))
    # Spark takes packed rows for small ones and would send all copies through the driver.
    pairs = data.withColumn("shelf", F.col("data") % shelves).join(copies.hint("merge"), ["shelf", "dim"])

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = (np.frombuffer(row[f"{n}_ids"], np.int64) for n in ("data", "asked"))
                vectors, wanted = (np.frombuffer(row[f"{n}_vectors"]).reshape(-1, row["dim"])
                                   for n in ("data", "asked"))
                found = list(zip(*search_block(asked, wanted, ids, vectors, k))) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(found[0], np.int64)), pa.array(np.array(found[1], np.int64)),
                     pa.array(np.array(found[2], np.float64))], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the five nearest neighbours of every 50th vector."""
    frame = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest(frame.select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)
