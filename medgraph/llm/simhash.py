"""SimHash near-duplicates: 64-bit fingerprints that differ in few bits.

Copies with one fingerprint count once. Two fingerprints within three bits agree
in at least two of five bit ranges, so each is filed under its ten pairs of
ranges, and only fingerprints filed together are compared. A file that is too
large for one task is cut into blocks and every two blocks meet in a task of
their own. The comparison is bit-sliced, and each task reports the links of a
spanning forest, never all pairs of a group.
"""

from __future__ import annotations

from itertools import combinations, groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.llm.common import read_documents
from medgraph.operators.algorithms import star_components
from medgraph.session import materialize

SEED = 42
WORDS = 3
MAX_BITS = 3
BLOCK = 4096
# First bit and width of the five ranges that a fingerprint is cut into.
RANGES = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


def fingerprint(text: Column | str, shingle: int = WORDS) -> Column:
    """The SimHash of a text as a signed long. A bit is set if more than half of
    the word shingles' hashes have it. Null and blank texts give 0."""
    def one(doc: str | None) -> int:
        words = doc.encode("utf-8", "replace").lower().split() if doc else []
        if not words:
            return 0
        size = min(shingle, len(words))
        parts = map(b" ".join, zip(*(words[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64,
                             len(words) - size + 1)
        votes = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
            votes += bits.reshape(-1, 64).sum(0, dtype=np.int64)
        return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([one(t.as_py()) for t in texts], pa.int64())

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, "long")(text)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(64, words) array: row b packs bit b of all values, 64 values per word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int = MAX_BITS) -> np.ndarray:
    """(queries, words) bit masks of the values at most ``radius`` (0 to 3) bits away.

    Adds the differing bits of 64 values at a time with carry-save counters of
    two bits and a mark for overflow, and drops a block of values once all of
    them are out of reach of every query.
    """
    out = np.zeros((len(queries), planes.shape[1]), np.uint64)
    open_ = np.arange(planes.shape[1])
    ones, twos, over = (np.zeros(out.shape, np.uint64) for _ in range(3))
    flip = np.uint64(0) - ((queries[None, :] >> np.arange(64, dtype=np.uint64)[:, None])
                           & np.uint64(1))
    for bit in range(64):
        differs = planes[bit, open_][None, :] ^ flip[bit][:, None]
        carry = ones & differs
        ones ^= differs
        over |= twos & carry
        twos ^= carry
        if bit % 8 == 7:
            alive = (over != np.uint64(0xFFFFFFFFFFFFFFFF)).any(0)
            if not alive.all():
                open_, ones, twos, over = open_[alive], ones[:, alive], twos[:, alive], over[:, alive]
                if not len(open_):
                    return out
    near = ~over
    if radius < 3:
        near &= ~(ones & twos)
    if radius < 2:
        near &= ~twos
    if radius < 1:
        near &= ~ones
    out[:, open_] = near
    return out


def forest(values: np.ndarray, radius: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links (root, value) that join exactly the values connected through steps
    of at most ``radius`` bits. ``values`` are distinct."""
    planes, links = bit_planes(values), []
    unseen = np.zeros(planes.shape[1] * 64, bool)
    unseen[:len(values)] = True
    for root in range(len(values)):
        if not unseen[root]:
            continue
        unseen[root] = False
        front = np.array([root])
        while len(front):
            reached = np.zeros(planes.shape[1], np.uint64)
            for at in range(0, len(front), 64):
                reached |= np.bitwise_or.reduce(
                    within_radius(values[front[at:at + 64]], planes, radius), axis=0)
            hit = np.unpackbits(reached.view(np.uint8), bitorder="little").astype(bool) & unseen
            front = np.flatnonzero(hit)
            unseen[front] = False
            links.extend((int(values[root]), int(values[i])) for i in front)
    return links


def near_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """(a, b): links between the distinct fingerprints ``fp`` whose components
    are those of all pairs at most ``radius`` bits apart."""
    def key(i: int, j: int, band: int) -> Column:
        parts = [F.shiftrightunsigned("fp", at).bitwiseAND((1 << width) - 1)
                 for at, width in (RANGES[i], RANGES[j])]
        return F.lit(band << 26) + parts[0] * (1 << 13) + parts[1]

    keys = [key(i, j, band) for band, (i, j) in enumerate(combinations(range(5), 2))]
    filed = prints.select("fp", F.explode(F.array(*keys)).alias("file"))
    blocks = (filed.groupBy("file").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .select("file", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    cells = (filed.join(blocks, "file").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("fp", "file", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))

    def compare(batches):
        def rows():
            for batch in batches:
                yield from zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns))

        links: list[tuple[int, int]] = []

        def flush():
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                              ["a", "b"])

        for _, cell in groupby(rows(), key=lambda r: r[1:]):
            values = np.array([r[0] for r in cell], np.int64).view(np.uint64)
            if len(values) == 2:
                if int(values[0] ^ values[1]).bit_count() <= radius:
                    links.append((int(values[0]), int(values[1])))
            else:
                links.extend(forest(values, radius))
            if len(links) > 50_000:
                yield flush()
                links.clear()
        yield flush()

    return (cells.repartition("file", "low", "high").sortWithinPartitions("file", "low", "high")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = WORDS, radius: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row: its fingerprint and the smallest
    id that it reaches over links of at most ``radius`` bits, itself included.

    Blank and null texts share fingerprint 0 and link like any other. Rows that
    repeat an id stay; a null id is never the smallest unless all are null.
    """
    prints = materialize(docs.select(F.col(doc_id).alias("doc_id"),
                                     fingerprint(text, shingle).alias("fp")), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    roots = star_components(near_links(distinct, radius))
    grouped = distinct.join(roots.withColumnRenamed("node", "fp"), "fp").select("fp", "root", "first")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("least"))
    linked = grouped.join(smallest, "root").select("fp", "least")
    final = distinct.join(linked, "fp", "left").select(
        "fp", F.coalesce("least", "first").alias("component_id"))
    return prints.join(final, "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document; the fingerprint is
    written as 16 hexadecimal digits."""
    groups = near_duplicates(read_documents(spark, tables_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate group, that with the smallest id.
    Rows that repeat an id are one document; rows without an id all stay."""
    groups = near_duplicates(docs)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(F.col("doc_id").isNull()))
