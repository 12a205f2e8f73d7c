import re

from pyspark.sql import functions as F

from medgraph.llm import common, secrets
from tests.llm.rows import odd_documents, written


def test_assigned_keys_are_found_and_words_are_not(spark, sf01):
    docs = {r["doc_id"]: r["text"] or "" for r in
            spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    found = {r["doc_id"]: r for r in secrets.document_secrets(spark, sf01).collect()}
    assert found.keys() == docs.keys()
    planted = caught = extra = 0
    for i, text in docs.items():
        want = {f"{m.start(1)}:{m.end(1)}" for m in re.finditer(r'token = "([0-9a-f]{40})"', text)}
        got = set(filter(None, found[i]["spans"].split(",")))
        assert len(got) == found[i]["n_secrets"] <= found[i]["n_findings"]
        planted, caught, extra = planted + len(want), caught + len(want & got), extra + len(got - want)
    assert planted and caught == planted and extra <= 0.05 * planted


def test_values_after_an_equals_sign_are_found_and_their_names_are_not(spark, sf01, scratch):
    # The credentials are made up for the test.
    key = "9f3a61c07be24d58a1f09c3e7d52b84f6a10ce93"
    forms = ["API_KEY={}", "AWS_SECRET_ACCESS_KEY={}", "see https://host.example/a?token={}&page=2",
             'AWS_SECRET_ACCESS_KEY="{}"', "AWS_SECRET_ACCESS_KEY = '{}'", "export DEPLOYMENT_ACCESS_TOKEN={}\nX=1"]
    rows = [(10**9 + i, form.format(key)) for i, form in enumerate(forms)]
    padded = [("token=QWxhZGRpbjpvcGVuIHNlc2FtZQ==", "QWxhZGRpbjpvcGVuIHNlc2FtZQ=="),
              ('token = "QWxhZGRpbjpvcGVuIHNlc2FtZQ==";', "QWxhZGRpbjpvcGVuIHNlc2FtZQ==")]
    rows += [(10**9 + 100 + i, text) for i, (text, _) in enumerate(padded)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = made.select("doc_id", F.explode(common.find_spans(F.col("text"), secrets.CANDIDATES)).alias("s"))
    want = [key] * len(forms) + [value for _, value in padded]
    assert [r["s"]["match"] for r in found.orderBy("doc_id", "s.start").collect()] == want
    assert {r["label"] for r in secrets.assigned_findings(made.where(f"doc_id < {10**9 + 100}")).collect()} == {1}
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").unionByName(made)
    spans = {r["doc_id"]: r["spans"] for r in
             secrets.document_secrets(spark, written(docs, scratch)).where(f"doc_id >= {10**9}").collect()}
    for i, text in rows[:len(forms)]:
        assert spans[i] == f"{text.index(key)}:{text.index(key) + len(key)}"


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark)
    assert secrets.document_secrets(spark, written(docs, scratch)).count() == docs.count()
    assert secrets.fit(secrets.assigned_findings(docs.limit(0)), []).forest is None
    assert secrets.common_words(docs.select(F.lit(None).cast("string").alias("text"))) == []


def test_without_secrets_to_learn_from_nothing_harmless_is_found(spark, scratch):
    # A made-up path and phrase, and one made-up credential in the second table.
    harmless = "see src/main/resources/templates/index and well-known-long-phrase-here"
    for name, text, planted in (("a", harmless, 0), ("b", "password = 'a1b2c3d4e5f6g7h8'", 1)):
        docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
        got = {r["doc_id"]: r["n_secrets"] for r in secrets.document_secrets(spark, written(docs, f"{scratch}/{name}")).collect()}
        assert got == {1: planted, 2: 0}
