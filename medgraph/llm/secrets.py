"""Secrets in texts: a wide search, then a random forest against false alarms.

Every long run of key characters is a finding at first. The forest judges each by
its length, its changes between letters, digits and signs, how much of it is made
of the corpus's common words, whether it looks like a path, and the words beside
it. It learns from labelled findings. Everything runs as column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.llm.common import find_spans, let, read_documents, sample_rows, words
from medgraph.llm.trees import ensemble_sum
from medgraph.session import materialize

TRAIN_DOCS = 20_000
TREES = 20
DICTIONARY_WORDS = 200
CONTEXT = 24
# An equals sign may pad a value or follow a name; a name that is given a value is not
# a finding, so that it stays in view of the value.
CANDIDATES = (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
              r"(?:={1,2}+(?![\"']?[A-Za-z0-9+/_-])|(?!\x20{0,3}=(?!=)))")
ASSIGNED = r"(?i)(?:token|secret|passwo?r?d|credential|api.?key|access.?key)\W{0,3}[=:]\W{0,3}$"
NEIGHBOURS = r"(?i)token|secret|passw|credential|key|auth|bearer"
FEATURES = ("length", "transitions", "digits", "distinct", "dictionary", "path", "neighbour")


def common_words(docs: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three or more ASCII letters, in lower case."""
    word = F.explode(words(F.lower("text"))).alias("word")
    rows = (docs.select(word).where(F.col("word").rlike("^[a-z]{3,}$")).groupBy("word").count()
            .orderBy(F.desc("count"), "word").limit(count).collect())
    return [r["word"] for r in rows]


def _features(span: Column, dictionary: list[str]) -> list[Column]:
    match = span["match"]
    size = F.length(match)

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(match, pattern, "")) / size

    shape = F.regexp_replace(F.regexp_replace(match, "[A-Za-z]+", "a"), "[0-9]+", "0")
    values = (size, F.length(shape) / size, share("[0-9]"),
              F.size(F.array_distinct(F.split(match, ""))),
              share("(?i)" + "|".join(sorted(dictionary, key=len, reverse=True))) if dictionary else F.lit(0),
              F.contains(match, F.lit("/")).cast("int"), span["before"].rlike(NEIGHBOURS).cast("int"))
    return [v.cast("double") for v in values]


@dataclass(frozen=True)
class FindingModel:
    """A forest that votes on findings, and the dictionary it was trained with."""

    forest: object | None
    dictionary: list[str]

    def is_secret(self, span: Column) -> Column:
        """Whether more than half of the trees take a finding for a secret. Where there was
        nothing to learn from, the place of a finding decides."""
        if self.forest is None:
            return assigned(span)
        return let(F.array(*_features(span, self.dictionary)), lambda f: ensemble_sum(
            self.forest, [f[i] for i in range(len(FEATURES))]) > self.forest.getNumTrees / 2)


def fit(findings: DataFrame, dictionary: list[str]) -> FindingModel:
    """Learn from labelled findings (span, label): label 1 marks a secret."""
    rows = materialize(findings.select(F.array(*_features(F.col("span"), dictionary)).alias("f"), "label")
                       .select(*(F.col("f")[i].alias(n) for i, n in enumerate(FEATURES)),
                               F.col("label").cast("double").alias("label")).repartition(4), "findings")
    if rows.select("label").distinct().count() < 2:
        return FindingModel(None, dictionary)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=5)
    return FindingModel(forest.fit(vectors.transform(rows)), dictionary)


def assigned(span: Column) -> Column:
    """Whether a finding has a digit and is assigned to a credential's name."""
    return span["before"].rlike(ASSIGNED) & span["match"].rlike("[0-9]")


def assigned_findings(docs: DataFrame) -> DataFrame:
    """Findings (span, label), labelled as secrets by their place."""
    spans = find_spans(F.coalesce("text", F.lit("")), CANDIDATES, CONTEXT)
    return docs.select(F.explode(spans).alias("span")).withColumn(
        "label", assigned(F.col("span")).cast("int"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_findings, n_secrets, spans) for every document; ``spans`` lists the
    start and end of each secret in code points. Null texts have none."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    sample = sample_rows(docs, "doc_id", TRAIN_DOCS)
    model = fit(assigned_findings(sample), common_words(docs))
    found = docs.select("doc_id", find_spans(F.coalesce("text", F.lit("")), CANDIDATES, CONTEXT).alias("found"))
    judged = found.select("doc_id", F.size("found").cast("long").alias("n_findings"),
                          F.filter("found", model.is_secret).alias("secrets"))
    return judged.select("doc_id", "n_findings", F.size("secrets").cast("long").alias("n_secrets"),
                         F.array_join(F.transform("secrets", lambda s: F.concat_ws(
                             ":", s["start"].cast("string"), s["end"].cast("string"))), ",").alias("spans"))
