"""Column expressions for names and edge codes (all JVM-side, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode Cased property: lowercase, uppercase or
# titlecase letters.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def normalize_edge_type(metaedge: Column | str) -> Column:
    """The relationship type of an edge code: the code with every '>' removed."""
    return F.translate(F.col(metaedge) if isinstance(metaedge, str) else metaedge, ">", "")


def title_case(text: Column | str) -> Column:
    """Title case as users see it in reports.

    Every cased character that starts the text or follows an uncased character
    takes its full titlecase mapping; every other cased character its full
    lowercase mapping; uncased characters stay. So 'A1BG' becomes 'A1Bg' and
    "crohn's disease" becomes "Crohn'S Disease" - unlike plain ``initcap``,
    which only restarts after white space.

    Built from three generated-code expressions: a space is inserted after
    every uncased character, so that ``initcap`` starts a word exactly where a
    cased run starts, and then exactly those inserted spaces are removed (each
    uncased character is followed by its own inserted space, so the
    left-to-right removal always pairs them up). Null stays null.
    """
    col = F.col(text) if isinstance(text, str) else text
    spaced = F.regexp_replace(col, f"([^{_CASED}])", "$1 ")
    return F.regexp_replace(F.initcap(spaced), f"([^{_CASED}]) ", "$1")


def title_case_list(values: Column | str) -> Column:
    """Title-case each element, sort by code point and join with ', '.

    An empty or null list gives 'None'.
    """
    col = F.col(values) if isinstance(values, str) else values
    joined = F.array_join(F.array_sort(F.transform(col, lambda v: title_case(v))), ", ")
    return F.when(F.coalesce(F.size(col), F.lit(0)) > 0, joined).otherwise(F.lit("None"))


def name_or_unknown(name: Column | str) -> Column:
    """The title-cased name, or 'Unknown' when it is null or empty."""
    col = F.col(name) if isinstance(name, str) else name
    return F.when(F.coalesce(F.length(col), F.lit(0)) > 0, title_case(col)).otherwise(
        F.lit("Unknown"))


def strip_lower(text: Column | str) -> Column:
    """White space removed at both ends, then lower-cased (for near matches)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
