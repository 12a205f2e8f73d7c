"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit one binary classifier over
hashed byte trigrams tells the languages whose bit is set from the others; its
weights are log ratios of the trigram frequencies of the two sides, counted by
Spark over every training document. A text is given to the language whose
codeword has the smallest weighted loss against all bits, so single wrong bits
are outvoted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.llm.common import free_name, read_documents

UNKNOWN = "und"
BUCKETS = 1 << 15
CHUNK = 1 << 20
RESULT = "struct<lang:string,score:double,ambiguous:boolean>"

# ASCII letters count in lower case, other ASCII characters as blanks; the
# bytes of all further characters stay as they are.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32
              for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords in -1/+1, the trigram weights of every bit's
    classifier and how far each language's codeword bits can be trusted."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def _trigrams(text: str):
    """Hash buckets of all byte trigrams of a text, in bounded chunks."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(_FOLD) + b" ", np.uint8)
    for at in range(0, len(data) - 2, CHUNK):
        part = data[at:at + CHUNK + 2].astype(np.uint32)
        key = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        key = key[key != 0x202020]
        yield (key * np.uint32(2654435761)) >> np.uint32(17)


def codewords(n: int) -> np.ndarray:
    """n distinct codewords in -1/+1. All distinct splits of up to five
    languages; for more, the best separated of a fixed series of random codes
    with ten bits per doubling of n."""
    if n < 2:
        return np.zeros((n, 0), np.int8)
    if n <= 5:
        splits = [[1 if s >> i & 1 else -1 for i in range(n)] for s in range(1, 1 << (n - 1))]
        return np.array(splits, dtype=np.int8).reshape(-1, n).T
    rng, best, apart = np.random.default_rng(7), None, -1
    for _ in range(100):
        code = rng.choice(np.array([-1, 1], np.int8), (n, int(np.ceil(10 * np.log2(n)))))
        code = code[:, np.abs(code.sum(0)) < n]
        agree = code.astype(np.int32) @ code.T - 2 * code.shape[1] * np.eye(n, dtype=np.int32)
        if (distance := int((code.shape[1] - agree.max()) // 2)) > apart:
            best, apart = code, distance
    return best


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language."""
    def histograms(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for doc, name in zip(batch.column(0), batch.column(1)):
                own = counts.setdefault(name.as_py(), np.zeros(BUCKETS, np.int64))
                for grams in _trigrams(doc.as_py()):
                    own += np.bincount(grams, minlength=BUCKETS)
        for name, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int64()),
                 pa.array(own[seen])], ["lang", "bucket", "n"])

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    rows = (labelled.mapInArrow(histograms, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(rows["lang"].unique()))
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["lang"]) if len(rows) else [],
           rows["bucket"].to_numpy(np.int64)] = rows["n"]
    # A tenth of every language's weight is spread evenly, so that languages with
    # little text don't win on trigrams that neither side has seen.
    share = 0.9 * counts / np.maximum(counts.sum(1, keepdims=True), 1) + 0.1 / BUCKETS
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS, code.shape[1]), np.float32)
    for bit, side in enumerate(code.T):
        weights[:, bit] = np.log(share[side > 0].mean(0)) - np.log(share[side < 0].mean(0))
    trust = np.maximum(code * (share @ weights), 1e-6)
    return LanguageModel(languages, code, weights, trust / np.maximum(trust.sum(1, keepdims=True), 1e-6))


def identify(model: LanguageModel, text: Column | str) -> Column:
    """Struct (lang, score, ambiguous) of a text column.

    ``score`` runs from 0 to 1; a text is ambiguous when another language comes
    close. Null texts, texts without a letter and models without languages give
    ``und`` with score 0, marked ambiguous.
    """
    def one(doc: str | None) -> tuple[str, float, bool]:
        if doc is None or not model.languages or not any(map(str.isalpha, doc)):
            return UNKNOWN, 0.0, True
        if len(model.languages) == 1:
            return model.languages[0], 1.0, False
        total, n = np.zeros(model.weights.shape[1]), 0
        for grams in _trigrams(doc):
            total += model.weights[grams].sum(0, dtype=np.float64)
            n += len(grams)
        margin = total / np.sqrt(max(n, 1))
        loss = (model.trust * np.logaddexp(0, -model.codewords * margin)).sum(1)
        likely = np.exp(-2 * (loss - loss.min()))
        score = float(likely.max() / likely.sum())
        return model.languages[int(loss.argmin())], score, score < 0.5

    def batch(texts: pa.Array) -> pa.Array:
        found = [one(t.as_py()) for t in texts]
        langs, scores, unsure = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
             pa.array(unsure, pa.bool_())], ["lang", "score", "ambiguous"])

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, RESULT)(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that never train a model. A row
    without an id is held out as well."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, ambiguous) for every document, from
    a model learned on the documents that aren't held out."""
    docs = read_documents(spark, tables_dir, "doc_id", "text", "lang")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        identify(model, "text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                    "found.ambiguous"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is told clearly, with their columns as they are."""
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    found = free_name(docs, "language")
    return (docs.withColumn(found, identify(model, "text"))
            .where(~F.col(f"{found}.ambiguous")).drop(found))
