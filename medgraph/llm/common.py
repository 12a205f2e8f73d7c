"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are the runs between these characters.
WHITESPACE = r"[\x20\x09-\x0D]+"

_BLOCK = 256


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The named columns of the ``documents`` table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select(*columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITESPACE, -1), lambda w: w != "")


def free_name(frame: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``frame`` doesn't have yet."""
    taken = {c.lower() for c in frame.columns}
    while base.lower() in taken:
        base += "_"
    return base


def running_totals(lengths: Column) -> Column:
    """For each element of an array of longs, the sum of the elements before it.

    Sums whole blocks first, so that a text with very many matches costs far
    less than the square of their number.
    """
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def within(a: Column) -> Column:
        last = F.floor((F.size(a) - 1) / _BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last),
                             lambda b: total(F.slice(a, b * _BLOCK + 1, F.lit(_BLOCK))))
        return let(blocks, lambda sums: F.transform(a, lambda _, i: (
            total(F.slice(sums, F.lit(1), F.floor(i / _BLOCK).cast("int")))
            + total(F.slice(a, (F.floor(i / _BLOCK) * _BLOCK + 1).cast("int"), i % _BLOCK)))))

    return let(lengths, lambda a: F.when(F.size(a) > 0, within(a))
               .otherwise(F.array().cast("array<bigint>")))


SPANS = "array<struct<start:bigint,end:bigint,match:string,before:string,after:string>>"


def find_spans(text: Column, pattern: str, context: int = 0) -> Column:
    """Array of (start, end, match, before, after) of the leftmost non-overlapping
    matches of a pattern that never matches the empty string. Positions are code
    points, the end is exclusive; ``before`` and ``after`` hold up to ``context``
    characters on either side, not beyond the neighbouring matches."""
    def located(found: Column, gaps: Column) -> Column:
        lengths = F.transform(found, lambda m, i: (F.length(gaps[i]) + F.length(m)).cast("long"))
        return let(running_totals(lengths), lambda starts: F.transform(found, lambda m, i: F.struct(
            (starts[i] + F.length(gaps[i])).alias("start"),
            (starts[i] + F.length(gaps[i]) + F.length(m)).alias("end"), m.alias("match"),
            F.right(gaps[i], F.lit(context)).alias("before"),
            F.left(gaps[i + 1], F.lit(context)).alias("after"))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: located(found, gaps)))
        .otherwise(F.array().cast(SPANS)))


def replace_matches(text: Column, pattern: str, context: int,
                    replacement: Callable[[Column], Column]) -> Column:
    """The text with every match replaced by ``replacement(span)``, a string."""
    def rebuilt(spans: Column, gaps: Column) -> Column:
        parts = F.transform(spans, lambda s, i: F.concat(gaps[i], replacement(s)))
        return F.concat(F.array_join(parts, ""), gaps[F.size(spans)])

    return let(text, lambda t: let(find_spans(t, pattern, context), lambda spans: F.when(
        F.size(spans) > 0, let(F.split(t, pattern, -1), lambda gaps: rebuilt(spans, gaps)))
        .otherwise(t)))


def sample_rows(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of ``key`` so that reruns agree; all
    rows of a smaller frame. Tables of any size give that many."""
    total = frame.count()
    if total <= rows:
        return frame
    # Hashes are spread evenly over all signed 64-bit numbers.
    return frame.where(F.xxhash64(key, F.lit("sample")) < (rows << 64) // total - (1 << 63))
