"""Text expressions: title patterns, tag normalization, external ids, id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as Python's str.split() understands it.
_WS = r"(?U)\s"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def contains_pattern(term: str, literal: bool = False) -> str:
    """LIKE pattern matching titles that contain ``term``.

    '%' and '_' in the term stay wildcards unless ``literal`` is set; every
    other character matches itself.  Backslash is the LIKE escape character,
    so it is always escaped.
    """
    escaped = term.replace("\\", "\\\\")
    if literal:
        escaped = escaped.replace("%", "\\%").replace("_", "\\_")
    return f"%{escaped}%"


def contains_pattern_col(term: str | Column, literal: bool = False) -> Column:
    """Column form of :func:`contains_pattern` for terms held in a table."""
    t = F.replace(_c(term), F.lit("\\"), F.lit("\\\\"))
    if literal:
        t = F.replace(F.replace(t, F.lit("%"), F.lit("\\%")), F.lit("_"), F.lit("\\_"))
    return F.concat(F.lit("%"), t, F.lit("%"))


def trim_ws(text: str | Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(_c(text), f"^{_WS}+|{_WS}+$", "")


def normalize_tag(tag: str | Column) -> Column:
    """Trim, collapse inner white-space runs to one space, lower-case; '' becomes null."""
    t = F.lower(F.regexp_replace(trim_ws(tag), f"{_WS}+", " "))
    return F.when(t != "", t)


def clean_external_id(value: str | Column) -> Column:
    """External id as clean text: surrounding white space removed, '' -> null.

    The value stays text, so leading zeros survive and it never becomes a
    float rendering such as '862.0' or 'nan'.  Applying it twice is a no-op.
    """
    t = trim_ws(_c(value).cast("string"))
    return F.when(t != "", t)


def join_ids(ids: str | Column) -> Column:
    """Array of integer ids as the space-joined exchange text."""
    return F.array_join(F.transform(_c(ids), lambda x: x.cast("string")), " ")


def parse_id_set(text: str | Column) -> Column:
    """Space-joined id text -> sorted array of distinct bigint ids (null text -> null)."""
    parts = F.filter(F.split(_c(text), " "), lambda s: s != "")
    return F.array_sort(F.array_distinct(F.transform(parts, lambda s: s.cast("bigint"))))
