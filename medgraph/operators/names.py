"""Names that are probably the same one, written differently."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 8


def folded(name: Column) -> Column:
    """The name without outer spaces and with A to Z in lower case."""
    return F.translate(F.trim(name), ascii_uppercase, ascii_lowercase)


def without_one(name: str) -> Column:
    """Hashes of the text in column ``name`` and of all texts that lack one of its characters.

    Two texts that are one edit apart always share one: an inserted character is the
    one to leave out, a replaced one is left out of both, and so is one of two swapped.
    """
    cut = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.xxhash64(F.concat(
        F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.length(name)))))
    return F.array_distinct(F.array_append(cut, F.xxhash64(name)))


def one_edit_apart(a: str, b: str) -> Column:
    """Whether two different texts differ by one character inserted, deleted or replaced,
    or by two neighbouring ones swapped."""
    left, right = F.col(a), F.col(b)
    swapped = F.exists(F.sequence(F.lit(1), F.length(left) - 1), lambda i: F.concat(
        F.substring(left, F.lit(1), i - 1), F.substring(left, i + 1, F.lit(1)), F.substring(left, i, F.lit(1)),
        F.substring(left, i + 2, F.length(left))) == right)
    return (F.levenshtein(left, right, 1) == 1) | ((F.length(left) == F.length(right)) & swapped)


def near_names(nodes: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(kind, name_a, name_b, edits, ids_a, ids_b): different names of one kind in ``nodes``
    (id, name, kind) that are equal once folded, or one edit apart.

    Folded names meet by the hashes of ``without_one``, so only names that are
    alike are compared. Ids are gathered for the names found, not for all.
    """
    named = nodes.where(F.col("name").isNotNull())
    names = named.select("kind", "name", folded(F.col("name")).alias("plain")).where(
        F.length("plain") >= min_length).distinct()
    keys = names.select("kind", "plain").distinct().select(
        "kind", "plain", F.explode(without_one("plain")).alias("key"))
    alike = (keys.withColumnRenamed("plain", "one").join(keys.withColumnRenamed("plain", "two"), ["kind", "key"])
             .where(F.col("one") < F.col("two")).select("kind", "one", "two").distinct()
             .where(one_edit_apart("one", "two")))

    def written(plain: str, name: str) -> DataFrame:
        return names.select("kind", F.col("plain").alias(plain), F.col("name").alias(name))

    typos = alike.join(written("one", "x"), ["kind", "one"]).join(written("two", "y"), ["kind", "two"]).select(
        "kind", F.least("x", "y").alias("name_a"), F.greatest("x", "y").alias("name_b"), F.lit(1).alias("edits"))
    same = (written("plain", "name_a").join(written("plain", "name_b"), ["kind", "plain"])
            .where(F.col("name_a") < F.col("name_b")).select("kind", "name_a", "name_b", F.lit(0).alias("edits")))
    pairs = typos.unionByName(same)
    found = pairs.select("kind", F.explode(F.array("name_a", "name_b")).alias("name")).distinct()
    ids = (named.join(found, ["kind", "name"], "left_semi").groupBy("kind", "name")
           .agg(F.array_sort(F.collect_list("id")).alias("ids")))

    def holders(side: str) -> DataFrame:
        return ids.select("kind", F.col("name").alias(f"name_{side}"), F.col("ids").alias(f"ids_{side}"))

    return pairs.join(holders("a"), ["kind", "name_a"]).join(holders("b"), ["kind", "name_b"]).select(
        "kind", "name_a", "name_b", "edits", "ids_a", "ids_b")
