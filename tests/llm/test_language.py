import numpy as np
from pyspark.sql import functions as F

from medgraph.llm import language
from tests.llm.rows import odd_documents, written


def test_codewords_are_distinct_and_split_languages():
    for n in (0, 1, 2, 4, 5, 9, 40):
        code = language.codewords(n)
        assert len(code) == n
        if n > 1:
            assert len(np.unique(code, axis=0)) == n
            assert (np.abs(code.sum(0, dtype=int)) < n).all()


def test_held_out_documents_get_their_language(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf01).join(docs, "doc_id").where("held_out")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark)
    model = language.fit(docs)
    got = {r["doc_id"]: r["f"] for r in docs.select("doc_id", language.identify(model, "text").alias("f")).collect()}
    assert [got[i]["lang"] for i in (1, 2, 3)] == ["und"] * 3
    assert got[4]["lang"] == "en" and 0 <= got[4]["score"] <= 1
    assert language.keep_identified(docs).columns == docs.columns
    empty = language.fit(docs.limit(0))
    assert docs.select(language.identify(empty, "text")["lang"]).distinct().first()[0] == "und"
    folder = written(docs.limit(0), scratch)
    assert language.document_languages(spark, folder).count() == 0
