"""Erases everything stored about given users, whichever table it is in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import trim_ws

#: The tables that hold something about users.
TABLES = ("ratings", "tags", "rec_requests", "user_factors", "rating_lines")


def line_owner(line: str | Column = "line") -> Column:
    """The user named before the first comma of a raw export line, readable or not."""
    first = trim_ws(F.split_part(F.col(line) if isinstance(line, str) else line, F.lit(","), F.lit(1)))
    return F.when(first.rlike("^[0-9]+$"), F.regexp_replace(first, "^0+(?=[0-9])", ""))


def owner(table: str) -> Column:
    """The user that a row of the table belongs to, as the digits of the id; null for nobody."""
    return line_owner() if table == "rating_lines" else F.col("user_id").cast("string")


@dataclass
class Erased:
    """The rows that stay, by table, and (table_name, removed, kept) counts."""
    kept: dict[str, DataFrame]
    counts: DataFrame


def erase_users(tables: dict[str, DataFrame], users: DataFrame) -> Erased:
    """``tables`` by their names in ``TABLES`` without the rows of the given ``user_id`` values.

    Rows of nobody stay, and so do all repeated rows.  ``users`` may be as long as need be: it is
    joined, not listed.
    """
    erased = users.select(F.col("user_id").cast("string").alias("_erased")).where("_erased is not null").distinct()
    kept = {name: rows.join(erased, owner(name) == F.col("_erased"), "left_anti") for name, rows in tables.items()}
    marked = [rows.select(owner(name).alias("_owner")).join(erased, F.col("_owner") == F.col("_erased"), "left").agg(
        F.count_if(F.col("_erased").isNotNull()).alias("removed"), F.count_if(F.col("_erased").isNull()).alias("kept")).select(
        F.lit(name).alias("table_name"), "removed", "kept") for name, rows in tables.items()]
    counts = marked[0]
    for one in marked[1:]:
        counts = counts.unionByName(one)
    return Erased(kept, counts)
