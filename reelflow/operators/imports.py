"""Imports raw rating exports into the rating feed, one current rating a user and movie."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.ratings import is_valid_rating, rating_problem
from reelflow.functions.text import trim_ws
from reelflow.operators.quality import tag_rating_lines
from reelflow.sources.outputs import staged

LAST_SECOND = 253402300799  # the end of the year 9999


@dataclass
class Imported:
    """Merged ratings, rejected lines with a reason, and (source_file, accepted, header, quarantined)."""
    ratings: DataFrame
    quarantined: DataFrame
    counts: DataFrame


def import_exports(lines: DataFrame, ratings: DataFrame, movies: DataFrame) -> Imported:
    """The feed's valid ratings and those of the exports; the latest of a user and movie stays.

    Of equally late ones the highest stays, so neither the order of lines nor importing a file twice
    matters.  Rejected lines are ``unreadable``, have a rating problem, name an ``unknown_movie`` or
    lack a ``bad_timestamp``'s whole seconds since 1970.
    """
    known = movies.select(F.col("movie_id").alias("_known")).distinct()
    seconds = F.when(trim_ws("_f4").rlike("^[0-9]+$"), trim_ws("_f4").try_cast("bigint"))
    read = tag_rating_lines(lines).withColumns({
        "user_id": F.col("_f1").try_cast("bigint"), "movie_id": F.col("_f2").try_cast("bigint"),
        "rating": F.col("_f3").try_cast("double"), "_seconds": seconds}).join(known, F.col("movie_id") == F.col("_known"), "left")
    problem = (F.when(F.col("_status") == "quarantined", "unreadable").otherwise(F.coalesce(
        rating_problem("rating"), F.when(F.col("_known").isNull(), "unknown_movie"),
        F.when(~F.coalesce(F.col("_seconds").between(0, LAST_SECOND), F.lit(False)), "bad_timestamp"))))
    checked = staged(read.select("source_file", "line_no", "line", "user_id", "movie_id", "rating",
                                 F.when(F.col("_status") == "header", "header").otherwise(problem).alias("reason"),
                                 F.when(problem.isNull(), F.timestamp_seconds("_seconds")).alias("rated_at")), "checked-lines")
    accepted, header = F.col("reason").isNull(), F.coalesce(F.col("reason") == "header", F.lit(False))
    feed = ratings.where(is_valid_rating("rating")).join(known, F.col("movie_id") == F.col("_known"), "left_semi")
    columns = ("user_id", "movie_id", "rating", "rated_at")
    merged = feed.select(*columns).unionByName(checked.where(accepted).select(*columns)).groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("_last")).select("user_id", "movie_id", "_last.rating", "_last.rated_at")
    return Imported(merged, checked.where(~accepted & ~header).select("source_file", "line_no", "line", "reason"),
                    checked.groupBy("source_file").agg(F.count_if(accepted).alias("accepted"), F.count_if(header).alias("header"),
                                                       F.count_if(~accepted & ~header).alias("quarantined")))
