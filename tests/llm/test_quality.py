import math
import re
from collections import Counter

from pyspark.sql import functions as F

from medgraph.llm import quality
from medgraph.llm.common import sample_rows
from tests.llm.rows import odd_documents, written


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


def test_rule_counts_equal_plain_counting(spark, sf01):
    made = ["a b c d e f a b c d e", "x " * 9, "x " * 5, "a\nb\n\na\n \n \na\x0b", "é\U0001f600 #$ | <> &amp;",
            "a b c d e a b c d e a b c d e", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made)], "doc_id long, text string")
    docs = docs.union(spark.read.parquet(f"{sf01}/documents.parquet").selectExpr("doc_id + 100", "text"))
    for r in docs.select("text", F.struct(*quality.rule_counts(F.col("text"))).alias("n")).collect():
        assert tuple(r["n"]) == plain_counts(r["text"]), r["text"][:80]


def test_good_documents_stay_and_junk_goes(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    found = quality.document_quality(spark, sf01).join(labels, "doc_id").where("not base_failed")
    kept = {r["quality"]: r["kept"] for r in found.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.3


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark)
    folder = written(docs, scratch)
    spark.createDataFrame([(4, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).collect()
    assert len(rows) == docs.count()
    assert not any(r["kept"] for r in rows if r["base_failed"])


def test_threshold_counts_every_trusted_document():
    steps = [(5, 10), (-3, 1), (0, 1), (2, 988)]
    assert quality.lowest_kept(steps, 0.0) == -3
    assert quality.lowest_kept(steps, 0.001) == 0
    assert quality.lowest_kept(steps, 0.002) == 2
    assert quality.lowest_kept([], 0.002) == -math.inf


def test_sample_of_a_huge_table_is_not_empty(spark):
    class Huge:
        """Stands for a table with very many more rows than it holds."""
        def count(self):
            return 10**15

        def where(self, condition):
            return spark.range(10).where(condition.isNotNull())

    assert sample_rows(Huge(), "id", 20_000).count() == 10
    got = sample_rows(spark.range(100_000), "id", 2_000).count()
    assert 1_800 < got < 2_200


def test_fitted_model_agrees_with_the_verdicts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    trusted = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1")
    model = quality.fit(docs, trusted)
    accepted = {r["doc_id"] for r in docs.where(model.accepts(F.col("text"))).select("doc_id").collect()}
    rows = quality.document_quality(spark, sf001).where("not base_failed").collect()
    assert rows and all(r["kept"] == (r["doc_id"] in accepted) for r in rows)
