"""Personal data in texts: exact formats first, boosted trees for their variants.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual
form are found by pattern and checked by rule; these spans always count. Wider
patterns then propose further spans, such as addresses with a written-out "at"
or phone numbers without a plus sign. Gradient-boosted trees score the proposals
by format and context. They learn from the corpus itself: proposals that overlap a
checked span are the positive cases. A score threshold calibrated on unseen
proposals decides which are added. Everything runs as column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.llm.common import find_spans, let, read_documents, replace_matches, sample_rows
from medgraph.llm.trees import ensemble_sum, threshold_for
from medgraph.session import materialize

TRAIN_DOCS = 20_000
PRECISION = 0.98
CONTEXT = 16
KINDS = ("email", "ip", "card", "phone")

# The look-behinds and possessive repeats only save time: they match the same
# spans as the plain patterns and stay linear on texts of any length.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

HANDLES = (r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+\x20?(?:@|[\[(](?:at|AT)[\])])\x20?"
           r"[\p{L}0-9-]++(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[\p{L}0-9-]++)++")
# Dates and lists of years have as many digits as a phone number.
_DATE = (r"(?:(?:19|20)[0-9]{2}[\x20./-]"
         r"|[0-9]{1,2}[\x20./-][0-9]{1,2}[\x20./-](?:19|20)[0-9]{2}(?![0-9]))")
NUMBERS = rf"(?<![\p{{L}}0-9@.-])(?<![0-9]/)(?!{_DATE})" r"\(?[0-9](?:[\x20()./-]{0,3}[0-9]){6,}+"
HINTS = r"(?i)mail|phone|tel|call|fax|contact|card|visa|addr|host"
FEATURES = ("length", "digits", "letters", "blanks", "groups", "dots", "brackets", "handle",
            "joined_before", "joined_after", "hint")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    return {"email": F.lit(True),
            "ip": match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
            "card": n.between(14, 19) & F.call_function("luhn_check", _digits(match)),
            "phone": n.between(10, 15)}[kind]


def _tagged(spans: Column, kind: Column | str) -> Column:
    kind = F.lit(KINDS.index(kind)) if isinstance(kind, str) else kind
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), kind.alias("kind"),
                                                 s["end"].alias("end")))


def checked_spans(text: Column) -> Column:
    """Array of (start, kind number, end) of the personal data in its usual form."""
    def of(kind: str) -> Column:
        # Texts without the mark that a kind needs aren't searched for it.
        marks = {"email": "@", "phone": "+"}
        body = F.when(F.contains(text, F.lit(marks[kind])), text) if kind in marks else text
        return _tagged(F.filter(find_spans(body, PATTERNS[kind]),
                                lambda s: _valid(kind, s["match"])), kind)

    return F.array_sort(F.concat(*map(of, KINDS)))


def _features(span: Column) -> list[Column]:
    # Written-out signs count like the signs themselves.
    match = F.regexp_replace(span["match"], r"\x20?[\[(](?i:at)[\])]\x20?", "@")
    match = F.regexp_replace(match, r"\x20?[\[(](?i:dot)[\])]\x20?", ".")

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(match, f"[^{pattern}]", ""))

    joined = r"[\p{L}0-9]"
    values = (F.length(match), count("0-9"), count(r"\p{L}"), count(r"\x20"),
              F.size(F.split(match, "[^0-9]+[0-9]", -1)), count("."), count("()"),
              F.contains(match, F.lit("@")).cast("int"),
              span["before"].rlike(joined + "$").cast("int"),
              span["after"].rlike("^" + joined).cast("int"),
              span["before"].rlike(HINTS).cast("int"))
    return [v.cast("double") for v in values]


def _overlaps(span: Column, known: Column) -> Column:
    """Whether a proposed span shares characters with one of the checked spans."""
    return F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))


def _like_phone(match: Column) -> Column:
    """Whether a number is grouped like a phone number. Without a plus sign it may be one
    or not, so it is no example of either."""
    return _valid("phone", match) & match.rlike(r"^[^@]*[0-9]{3}[\x20)-]{1,3}[0-9]{3}[^@]*$")


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees for proposed spans and the score from which on they count.
    ``trees`` is None where the corpus had nothing to learn from."""

    trees: object | None
    threshold: float

    def accepts(self, span: Column) -> Column:
        if self.trees is None or self.threshold == float("inf"):
            return F.lit(False)
        values = F.array(*_features(span))
        return let(values, lambda f: ensemble_sum(
            self.trees, [f[i] for i in range(len(FEATURES))]) >= self.threshold - 1e-9)


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", train_docs: int = TRAIN_DOCS,
        precision: float = PRECISION) -> SpanModel:
    """Learn from the proposals in about ``train_docs`` documents, half of them
    for the trees and half for the threshold."""
    body = F.coalesce(F.col("text"), F.lit(""))
    sample = sample_rows(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                         "doc_id", train_docs)
    # Features and labels are made inside the row, before it is taken apart.
    def labelled(pattern: str, known: Column) -> Column:
        return F.transform(find_spans(body, pattern, CONTEXT), lambda s: F.struct(
            F.array(*_features(s)).alias("f"), s["start"].alias("start"),
            F.when(_overlaps(s, known), 1.0).when(~_like_phone(s["match"]), 0.0).alias("label")))

    # A number inside an address is no example of a phone or card number.
    email = KINDS.index("email")
    spans = let(checked_spans(body), lambda known: F.concat(
        labelled(HANDLES, F.filter(known, lambda k: k["kind"] == email)),
        labelled(NUMBERS, F.filter(known, lambda k: k["kind"] != email))))
    # The arrays are written before they are taken apart: Spark would filter on them, and
    # so compute them a second time.
    found = materialize(sample.select("doc_id", spans.alias("spans")), "proposals-by-row")
    rows = materialize(
        found.select("doc_id", F.explode("spans").alias("s")).where("s.label is not null")
        .select(*(F.col("s.f")[i].alias(name) for i, name in enumerate(FEATURES)), "s.label",
                (F.pmod(F.xxhash64("doc_id", "s.start"), 2) == 0).alias("train")).repartition(4),
        "proposals")
    sides = {(r["train"], r["label"]) for r in rows.select("train", "label").distinct().collect()}
    if len(sides) < 4:
        return SpanModel(None, float("inf"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=11).fit(vectors.transform(rows.where("train")))
    score = ensemble_sum(trees, [F.col(name) for name in FEATURES])
    # A few distinct scores per tree leaf, so their counts stay few.
    scored = rows.where("not train").groupBy(score.alias("score"), "label").count().collect()
    return SpanModel(trees, threshold_for(
        [(r["score"], r["label"]) for r in scored for _ in range(r["count"])], precision))


def added_spans(text: Column, known: Column, model: SpanModel) -> Column:
    """Array of (start, kind number, end) of the accepted proposals that don't overlap
    the checked spans ``known``."""
    def accepted(pattern: str, kind) -> Column:
        found = F.filter(find_spans(text, pattern, CONTEXT),
                         lambda s: ~_overlaps(s, known) & model.accepts(s))
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), kind(s["match"]).alias("kind"), s["end"].alias("end")))

    return F.concat(accepted(HANDLES, lambda m: F.lit(0)), accepted(NUMBERS, _number_kind))


def _number_kind(match: Column) -> Column:
    return (F.when(match.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), 1)
            .when(F.length(_digits(match)) >= 14, 2).otherwise(3))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added) for every
    document. Counts and digest cover the checked spans, ``spans`` lists all."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    model = fit(docs)
    body = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", let(checked_spans(body), lambda known: F.struct(
        known.alias("known"), added_spans(body, known, model).alias("added"))).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found.known", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listed(F.col("found.known")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("found.known", "found.added")).alias("spans"),
        F.size("found.added").cast("long").alias("n_added"))


def redact(docs: DataFrame, model: SpanModel, column: str = "text") -> DataFrame:
    """The rows with personal data in ``column`` replaced by ``[EMAIL]``, ``[IP]``,
    ``[CARD]`` or ``[PHONE]``; a null text stays null."""
    def checked(kind: str):
        return lambda s: F.when(_valid(kind, s["match"]), f"[{kind.upper()}]").otherwise(s["match"])

    def learned(tag):
        return lambda s: F.when(model.accepts(s), tag(s["match"])).otherwise(s["match"])

    tags = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    steps = [(PATTERNS[kind], checked(kind)) for kind in ("email", "ip", "phone", "card")]
    steps += [(HANDLES, learned(lambda m: tags[0])), (NUMBERS, learned(lambda m: tags[_number_kind(m)]))]
    for pattern, replacement in steps:
        docs = docs.withColumn(column, replace_matches(F.col(column), pattern, CONTEXT, replacement))
    return docs


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data redacted and ``n_chars`` counted anew."""
    return redact(docs, fit(docs)).withColumn("n_chars", F.length("text").cast("long"))
