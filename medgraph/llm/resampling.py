"""Draws documents so that their wording is spread like that of a target corpus.

Runs of one to three words are hashed into buckets. A bucket that is more common
in the target than in the documents has a positive gain, and the gains of all its
runs add up to a document's weight. Noise from the Gumbel distribution, fixed by
the document's id, turns the highest weights into a random draw without
replacement in proportion to them.

The hashes are CRC-32 sums, made for many runs at once: distinct runs of equal
length form a matrix of bytes, whose columns update all sums of its rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.llm.common import read_documents
from medgraph.operators.ranking import row_numbers
from medgraph.session import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
# Words hashed together; bounds the memory of a task for texts of any length.
BLOCK_WORDS = 1 << 17
# Longer runs are rare, and hashed one by one.
MATRIX_WIDTH = 256


def _word_bytes() -> bytes:
    """Digits, letters and all bytes of non-ASCII characters stay, A-Z in lower case;
    the rest separates words."""
    return bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _crc_steps() -> np.ndarray:
    """The CRC-32 register after each value of its low byte (polynomial EDB88320)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> np.uint32(1) ^ np.uint32(0xEDB88320), steps >> np.uint32(1))
    return steps


_WORD_BYTES, _CRC_STEPS = _word_bytes(), _crc_steps()


def crc32_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:start + length]`` for every start and length."""
    out = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, first[1:])):
        if size > MATRIX_WIDTH:
            out[rows] = [zlib.crc32(data[at:at + size]) for at in starts[rows].tolist()]
            continue
        sums = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        # One row for each place in the runs, so that a step reads neighbouring bytes.
        matrix = data[np.arange(size)[:, None] + starts[rows]]
        for column in matrix:
            sums = _CRC_STEPS[(sums ^ column) & np.uint32(0xFF)] ^ sums >> np.uint32(8)
        out[rows] = ~sums
    return out


def _run_buckets(words: list[bytes], buckets: int, longest: int) -> Iterator[np.ndarray]:
    """For each run length from 1, the buckets of the runs that start at each word."""
    data = np.frombuffer(b" ".join(words), np.uint8)
    numbers = {word: i for i, word in enumerate(set(words))}
    own = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    runs = np.zeros(len(words), np.int64)
    for size in range(1, min(longest, len(words)) + 1):
        count = len(words) - size + 1
        # A run is named by the number of its first words and that of its last one.
        _, first, runs = np.unique(runs[:count] * len(numbers) + own[size - 1:],
                                   return_index=True, return_inverse=True)
        sums = crc32_slices(data, starts[first], ends[first + size - 1] - starts[first])
        yield (sums % np.uint32(buckets)).astype(np.int32)[runs]


def bucket_batches(texts: pa.Array, buckets: int = BUCKETS, longest: int = LONGEST_RUN
                   ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, bucket, starts_word) for all runs of the texts, some blocks of words at a
    time; ``starts_word`` is 1 for runs of one word."""
    words: list[bytes] = []
    rows: list[np.ndarray] = []
    fresh = 0

    def block():
        row = np.concatenate(rows)
        for size, found in enumerate(_run_buckets(words, buckets, longest), 1):
            inside = row[:len(found)] == row[size - 1:]
            # The first words may repeat the end of the block before; runs that lie
            # within them were counted there.
            inside[:max(len(words) - fresh - size + 1, 0)] = False
            yield row[:len(found)][inside], found[inside], np.full(int(inside.sum()), size == 1)

    for i, text in enumerate(texts):
        if not text.is_valid:
            continue
        own = text.as_py().encode("utf-8", "replace").translate(_WORD_BYTES).split()
        for at in range(0, len(own), BLOCK_WORDS):
            part = own[at:at + BLOCK_WORDS]
            words += part
            rows.append(np.full(len(part), i))
            fresh += len(part)
            if fresh >= BLOCK_WORDS:
                yield from block()
                words, fresh = words[-(longest - 1):] if longest > 1 else [], 0
                rows = [np.concatenate(rows)[len(np.concatenate(rows)) - len(words):]]
    if fresh:
        yield from block()


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS,
                  longest: int = LONGEST_RUN) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found, _ in bucket_batches(batch.column(0), buckets, longest):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    # One row for each bucket reaches the driver, however many texts there are.
    for row in (docs.select(text).mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's share in the target and in
    the corpus, one run added to every bucket of either."""
    width = len(corpus)
    s, t = float(corpus.sum() + width), float(target.sum() + width)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weights(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text",
            longest: int = LONGEST_RUN) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row. Null texts and texts without
    words have no features and weight 0."""
    def weigh(batches):
        for batch in batches:
            sums = np.zeros((3, len(batch)), np.int64)
            for row, found, single in bucket_batches(batch.column(1), len(gains), longest):
                # Sums of whole numbers below 2^53 are exact in doubles.
                for total, value in zip(sums, (single, None, gains[found])):
                    total += np.bincount(row, value, len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a draw from the Gumbel distribution, fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs`` (doc_id, text).

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred are drawn to
    resemble ``target`` (text); they have a rank from 1, the others null. Ties go to the
    smaller id. Rows that repeat an id count one by one, and an empty target favours
    rare wording.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = materialize(weights(docs, gains).withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "weights")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    placed = row_numbers(scored, [F.when(able, 0).otherwise(1), F.desc("score"), F.asc("doc_id")])
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))


def document_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``resample`` of all documents towards the ``benchmark`` texts."""
    target = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return resample(read_documents(spark, tables_dir, "doc_id", "text"), target)
