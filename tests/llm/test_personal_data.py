import hashlib
import re

from pyspark.sql import functions as F

from medgraph.llm import common, personal_data
from tests.llm.rows import odd_documents, written

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits),
                    "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), k, m.end(), kind))
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(out)]


# Addresses and numbers are made up for the test.
TEXTS = ["a.b@c.d_e@f.gh x@y z@w.", "ééé\U0001f600 me@site.org, 1.2.3.4.5.6.7.8 and 256.1.1.1 or 010.0.0.255",
         "4111 1111 1111 1111 4111-1111-1111-1112 79927398713 ", "+1 (017) 555-7713. +49 30 1234567) +1+2 345 678 9012",
         "x@y.z@a.b.c", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5", "", "@", "+", "a" * 50_000 + "@b.co",
         "me@here.org 10.0.0.1 " * 300]


def test_checked_spans_equal_plain_matching(spark, scratch):
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in
           personal_data.document_personal_data(spark, written(docs, scratch)).collect()}
    for i, text in [*enumerate(TEXTS), (99, "")]:
        want = plain_spans(text)
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest(), text[:80]
        assert set(want) <= set(got[i]["spans"].split(",")) or not want
        for kind in PLAIN:
            assert got[i][f"n_{kind}"] == sum(w.startswith(kind) for w in want)


def test_learned_variants_and_redaction(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = personal_data.fit(docs)
    # Made-up contact data in forms that the plain patterns don't know.
    rows = [(1, "write to anna.72 [at] mail3.example.com today"), (2, "Plain words, 12 of them in 2024."),
            (3, "ask me@mail3.example.com or +1 (017) 555-7713 from 10.1.2.3")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    text = {r["doc_id"]: r["text"] for r in personal_data.redact(made, model).collect()}
    assert text[2] == rows[1][1]
    assert text[3] == "ask [EMAIL] or [PHONE] from [IP]"
    assert "anna.72" not in text[1] or model.trees is None
    odd = odd_documents(spark)
    assert personal_data.redact_documents(odd).columns == odd.columns
    assert personal_data.redact_documents(odd.limit(0)).count() == 0


def test_phone_numbers_without_a_plus_sign(spark, sf01, scratch):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    # Phone numbers are made up for the test.
    texts = {"call (017) 555-7713 now": "call [PHONE] now", "ring 1 (017) 555-7713.": "ring [PHONE].",
             "on 2024-01-02 12 people, 01/02/2024 1000": None, "in 1990 2000 2010": None,
             "at +1 (017) 555-7713 only": "at [PHONE] only", "+1 234    567 8901 22": "[PHONE]"}
    rows = [(10**9 + i, text) for i, text in enumerate(texts)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    redacted = personal_data.redact(made, personal_data.fit(docs)).orderBy("doc_id").collect()
    assert [r["text"] for r in redacted] == [want or text for text, want in texts.items()]
    found = personal_data.document_personal_data(spark, written(docs.unionByName(made), scratch))
    added = found.where(f"doc_id >= {10**9}").orderBy("doc_id").collect()
    # Numbers with a plus sign are in the checked spans already.
    assert [r["n_added"] for r in added] == [1, 1, 0, 0, 0, 0]
    assert added[0]["spans"] == "phone:5:19"


def test_plans_have_no_python(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    plan = docs.select(personal_data.checked_spans(F.col("text")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_running_totals(spark):
    frame = spark.sql("select transform(sequence(1, 1000), x -> cast(x as bigint)) as a")
    got = frame.select(common.running_totals(F.col("a"))).first()[0]
    assert got == [i * (i + 1) // 2 for i in range(1000)]
