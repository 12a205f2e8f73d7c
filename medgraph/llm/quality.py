"""Text quality: plain rules first, then likeness to trusted documents.

The second part compares two multinomial models of hashed one- and two-token
grams, one of trusted documents and one of the whole corpus. A document's score is
the mean log ratio of its grams, so length doesn't matter, and documents below one
fixed threshold go. The threshold is a low quantile of the trusted documents' own
scores. Everything runs as column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.llm.common import let, read_documents, words
from medgraph.session import materialize

BUCKETS = 1 << 14
SMOOTHING = 1.0
TRUSTED_DOCS = 20_000
TRUSTED_LOSS = 0.002
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 20  # per cent of the words
SYMBOLS = "#*$%&|<>"


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the list holds twice
    or more; the first occurrence counts as well.

    Sorts the hashes of the runs with their places, so that equal runs become
    neighbours, and sums the stretches that they cover. Only lists with a
    repeated run are sorted.
    """
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(p: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.coalesce(F.get(p, i)["h"] == F.get(p, j)["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(
                F.transform(p, lambda s, i: F.struct(s["i"].alias("i"), (
                    same(i, i - 1) | same(i, i + 1)).alias("twice"))),
                lambda s: s["twice"]), lambda s: s["i"]))

        # Each run adds the words up to the next repeated run, the last all of its own.
        return let(let(placed, places), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(
                F.get(at, i + 1) - x, F.lit(window)))), F.lit(0), lambda acc, n: acc + n))

    def runs(t: Column) -> Column:
        # Each word is hashed once, not once for every run that holds it.
        return let(F.transform(t, lambda w: F.xxhash64(w)), lambda h: F.transform(
            F.sequence(F.lit(0), F.size(t) - window), lambda i: F.xxhash64(*(h[i + k] for k in range(window)))))

    return let(tokens, lambda t: F.when(F.size(t) <= window, F.lit(0)).otherwise(
        let(runs(t), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
            .otherwise(covered(h))))).cast("long")


def rule_counts(text: Column) -> list[Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; all
    are 0 for null and blank texts."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    tokens = words(text)
    return [F.size(tokens).cast("long").alias("n_words"),
            F.length(F.translate(body, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
            (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
            .alias("n_dup_lines"),
            repeated_words(tokens).alias("n_repeat_words")]


def breaks_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a text is too short or repeats itself too much."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED * n_words)


def grams(text: Column, buckets: int = BUCKETS) -> Column:
    """Buckets of a text's tokens and pairs of neighbouring tokens. Tokens are
    runs of letters and runs of other visible characters."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"([^\p{L}\s]+)", " $1 ")
    return let(F.transform(words(spaced), lambda w: F.hash(w)), lambda h: F.transform(
        F.concat(h, F.zip_with(h, F.slice(h, F.lit(2), F.size(h)), lambda a, b: F.hash(a, b))),
        lambda x: F.pmod(x, buckets)))


@dataclass(frozen=True)
class Likeness:
    """Log ratio of every gram bucket and the lowest score that is kept."""

    ratios: tuple[float, ...]
    threshold: float

    def score(self, text: Column) -> Column:
        """Mean log ratio of a text's grams; null for texts without any."""
        table = F.split(F.lit(",".join(f"{r:.3f}" for r in self.ratios)), ",").cast("array<double>")
        return let(table, lambda ratio: let(grams(text, len(self.ratios)), lambda found: F.aggregate(
            found, F.lit(0.0), lambda acc, b: acc + ratio[b]) / F.nullif(F.size(found), F.lit(0))))

    def accepts(self, text: Column) -> Column:
        return F.coalesce(self.score(text) >= self.threshold, F.lit(False))


def learn_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS,
                 trusted_docs: int = TRUSTED_DOCS) -> Likeness:
    """Log ratios of ``docs`` (doc_id, text), all of which count for the corpus, and the
    ids in ``trusted`` (doc_id), of which at most ``trusted_docs`` serve to learn them.
    The threshold keeps every document."""
    # At most trusted_docs ids of eight bytes, so they may go to every executor.
    chosen = F.broadcast(trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
                         .limit(trusted_docs).withColumn("target", F.lit(1)))
    counts = (docs.join(chosen, "doc_id", "left")
              .select("target", F.explode(grams(F.col("text"), buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count("target").alias("target"))
              .collect())
    raw, good = [SMOOTHING] * buckets, [SMOOTHING] * buckets
    for r in counts:
        raw[r["bucket"]] += r["corpus"]
        good[r["bucket"]] += r["target"]
    gap = math.log(sum(raw)) - math.log(sum(good))
    return Likeness(tuple(math.log(g) - math.log(r) + gap for g, r in zip(good, raw)), -math.inf)


def trusted_threshold(scores: DataFrame, trusted: DataFrame, loss: float = TRUSTED_LOSS) -> float:
    """The score that all but the share ``loss`` of the trusted documents in ``scores``
    (doc_id, score) reach. Documents without a score don't count."""
    # Counted in steps of a thousandth: the result doesn't depend on the order of merging,
    # and few rows reach the driver.
    steps = (scores.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi")
             .select(F.floor(F.col("score") * 1000).alias("step")).groupBy("step").count().collect())
    return lowest_kept([(r["step"], r["count"]) for r in steps if r["step"] is not None], loss) / 1000


def fit(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS,
        trusted_docs: int = TRUSTED_DOCS, loss: float = TRUSTED_LOSS) -> Likeness:
    """``learn_ratios`` with the ``trusted_threshold`` of the trusted documents."""
    model = learn_ratios(docs, trusted, buckets, trusted_docs)
    scores = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return replace(model, threshold=trusted_threshold(scores, trusted, loss))


def lowest_kept(steps: list[tuple[int, int]], loss: float) -> float:
    """The highest of the (step, count) below which lies at most the share ``loss`` of all
    counts; minus infinity without any."""
    allowed, best = loss * sum(count for _, count in steps), -math.inf
    for step, count in sorted(steps):
        best, allowed = step, allowed - count
        if allowed < 0:
            break
    return best


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, score) for every document. Documents labelled as good are the trusted ones."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    trusted = labels.where("quality = 1")
    model = learn_ratios(docs, trusted)
    # Written, so that each text is scored once for the threshold and the verdict.
    scored = materialize(docs.select("doc_id", *rule_counts(F.col("text")), model.score(F.col("text")).alias("score")),
                         "quality")
    threshold = trusted_threshold(scored, trusted)
    failed = breaks_rules(F.col("n_words"), F.col("n_repeat_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.coalesce(F.col("score") >= threshold, F.lit(False))).alias("kept"), "score")
