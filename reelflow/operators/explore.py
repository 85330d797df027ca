"""Exploratory analytics: popularity, activity, tags, genres, daily and trending activity.

These are the tables behind the usual charts of a ratings data set.  All of
them reduce the rating feed first with partial (map-side) aggregation --
per movie, per user or per (user, movie) -- and only then join or band the
much smaller results, so the hot movie that holds a large share of all rows
costs one partial row per task, not one task's worth of rows.

Fixed label tables (bands, buckets) are tiny literal tables joined to the
aggregates so that empty bands still appear with zero counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.ratings import is_number, is_valid_rating, utc_day
from reelflow.functions.text import normalize_tag, trim_ws
from reelflow.session import dealt

POPULARITY_BANDS = (("0-50", 0, 50), ("50-100", 50, 100), ("100-200", 100, 200),
                    ("200+", 200, None))
TAG_BANDS = (("0", 0, 1), ("1-9", 1, 10), ("10-49", 10, 50), ("50-199", 50, 200),
             ("200+", 200, None))
MOVIE_PARTS = 16  # tasks that share one movie's ratings where each rating needs its movie's genres
ACTIVITY_BANDS = (("1-9", 1, 10), ("10-49", 10, 50), ("50-199", 50, 200),
                  ("200-999", 200, 1000), ("1000+", 1000, None))


def band_of(value: str | Column, bands) -> Column:
    """Label of the half-open band [lo, hi) holding ``value`` (None hi = no upper edge)."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for label, lo, hi in bands:
        cond = v >= lo if hi is None else (v >= lo) & (v < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _labels(spark: SparkSession, labels, name: str) -> DataFrame:
    return spark.createDataFrame([(label, i) for i, label in enumerate(labels)],
                                 f"{name} string, _order int")


def pearson(x: str, y: str) -> Column:
    """Pearson correlation; null for fewer than two pairs or a constant measure.

    Built from population moments with a guarded division, because the
    built-in ``corr`` raises on a constant column under ANSI mode.
    """
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    ok = (F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0)
    return F.when(ok, F.try_divide(F.covar_pop(x, y), sx * sy))


# --------------------------------------------------------------------------
# Popularity of movies
# --------------------------------------------------------------------------

def rated_movie_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated catalogue movies: rating_count (all rows) and rating_avg in stars.

    rating_avg averages the non-null, non-NaN ratings as stored; it is null
    when a movie has none.
    """
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg(F.when(is_number("rating"), F.col("rating"))).alias("rating_avg"))
    return movies.select("movie_id").join(per_movie, "movie_id", "inner")


def popularity_buckets(spark: SparkSession, stats: DataFrame) -> DataFrame:
    """Rated movies per rating-count band; all four bands, zero when empty."""
    counts = stats.groupBy(band_of("rating_count", POPULARITY_BANDS).alias("band")).count()
    labels = _labels(spark, [b[0] for b in POPULARITY_BANDS], "band")
    # one row per band label (four): a bounded broadcast
    return (labels.join(F.broadcast(counts), "band", "left").orderBy("_order")
            .select("band", F.coalesce("count", F.lit(0)).cast("bigint").alias("movies")))


def popularity_distribution(stats: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Five-number summary of rating_count over rated movies and the high outliers.

    Quantiles are exact with linear interpolation; Spark's percentile keeps a
    count per distinct value, so memory follows the number of distinct counts,
    not the number of movies.  The outlier cut-off is q3 + whisker * IQR.
    """
    q = F.percentile("rating_count", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    summary = stats.agg(
        F.count(F.lit(1)).alias("movies"),
        F.min("rating_count").alias("min"),
        q.alias("_q"),
        F.max("rating_count").alias("max")).first()
    if summary["movies"] == 0:
        return stats.sparkSession.createDataFrame(
            [(0, None, None, None, None, None, None, 0)], _DIST_SCHEMA)
    q1, median, q3 = (float(v) for v in summary["_q"])
    cutoff = q3 + whisker * (q3 - q1)
    outliers = stats.where(F.col("rating_count") > cutoff).count()
    return stats.sparkSession.createDataFrame(
        [(summary["movies"], summary["min"], q1, median, q3, summary["max"], cutoff, outliers)],
        _DIST_SCHEMA)


_DIST_SCHEMA = ("movies bigint, min bigint, q1 double, median double, q3 double, max bigint, "
                "cutoff double, outliers bigint")


def _banded_relation(spark: SparkSession, stats: DataFrame, measure: str, bands) -> DataFrame:
    """Per band and overall ('all'): movies, mean of rating_avg, Pearson(measure, rating_avg)."""
    banded = stats.withColumn("band", band_of(measure, bands))
    with_avg = F.col("rating_avg").isNotNull()
    measured = F.when(with_avg, F.col(measure).cast("double"))
    agg = (banded.withColumn("_x", measured).withColumn("_y", F.col("rating_avg"))
           .rollup("band")
           .agg(F.count(F.lit(1)).alias("movies"),
                F.avg("rating_avg").alias("mean_rating_avg"),
                pearson("_x", "_y").alias("_corr"),
                F.count("_y").alias("_pairs"),
                F.grouping("band").alias("_total")))
    agg = agg.select(F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("band")).alias("band"),
                     "movies", "mean_rating_avg",
                     F.when(F.col("_pairs") >= 2, F.col("_corr")).alias("correlation"))
    labels = _labels(spark, [b[0] for b in bands] + ["all"], "band")
    # one row per band label plus the total: a bounded broadcast
    return (labels.join(F.broadcast(agg), "band", "left").orderBy("_order")
            .select("band", F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies"),
                    "mean_rating_avg", "correlation"))


def rating_vs_popularity(spark: SparkSession, stats: DataFrame) -> DataFrame:
    """Mean rating against rating count, per popularity band and overall."""
    return _banded_relation(spark, stats, "rating_count", POPULARITY_BANDS)


def tags_per_movie(tags: DataFrame, outlier_at: int = 200) -> DataFrame:
    """Per movie_id in tags: rows with a non-blank tag, and whether that is unusually many."""
    nonblank = F.col("tag").isNotNull() & (trim_ws("tag") != "")
    return (tags.groupBy("movie_id").agg(F.count_if(nonblank).alias("tag_count"))
            .withColumn("outlier", F.col("tag_count") >= outlier_at))


def rating_vs_tags(spark: SparkSession, stats: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Mean rating against tag count per tag band and overall."""
    joined = (stats.join(tag_counts.select("movie_id", "tag_count"), "movie_id", "left")
              .withColumn("tag_count", F.coalesce("tag_count", F.lit(0))))
    return _banded_relation(spark, joined, "tag_count", TAG_BANDS)


# --------------------------------------------------------------------------
# Users
# --------------------------------------------------------------------------

def user_activity_distribution(ratings: DataFrame) -> DataFrame:
    """Users by rating-count band and half-star bin of their mean rating."""
    per_user = (ratings.where(is_number("rating")).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("count_rat"), F.avg("rating").alias("avg_rat")))
    return (per_user.groupBy(band_of("count_rat", ACTIVITY_BANDS).alias("count_band"),
                             (F.floor(F.col("avg_rat") * 2) / 2).cast("double").alias("avg_bin"))
            .agg(F.count(F.lit(1)).alias("users")))


# --------------------------------------------------------------------------
# Genres
# --------------------------------------------------------------------------

def _valid_per_movie(ratings: DataFrame) -> DataFrame:
    return (ratings.where(is_valid_rating("rating")).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")))


def genre_stats(genres: DataFrame, movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: catalogue movies, valid rating rows on them and their mean.

    Ratings are reduced to one (count, sum) row per movie before meeting the
    (movie, genre) pairs; a movie with several genres counts for each.
    """
    per_movie = _valid_per_movie(ratings)
    per_genre = (movie_genres.join(per_movie, "movie_id", "left")
                 .groupBy("genre_id")
                 .agg(F.count(F.lit(1)).alias("movies"),
                      F.coalesce(F.sum("_n"), F.lit(0)).alias("ratings"),
                      F.try_divide(F.sum("_s"), F.sum("_n")).alias("avg_rating")))
    return (genres.select("genre_id", "name").join(per_genre, "genre_id", "left")
            .select("genre_id", "name",
                    F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies"),
                    F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
                    "avg_rating"))


def genre_trends(genres: DataFrame, movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per UTC year of rated_at and genre: valid ratings, their mean and share of the year.

    ``share`` divides by every valid rating of the year (movies outside the
    catalogue or without a genre included); a movie with several genres
    counts for each, so a year's shares can add up to more than one.

    The feed is read once and reduced to one (count, sum) row per (movie,
    year).  Each such row is exploded over the movie's genre ids plus one
    null entry standing for "any movie", so one partial aggregation per
    (year, genre) yields the genre figures and the year totals together; the
    per-year window then only sees those aggregated rows.
    """
    per_movie_year = (ratings.where(is_valid_rating("rating") & F.col("rated_at").isNotNull())
                      .groupBy("movie_id", F.year(utc_day("rated_at")).alias("year"))
                      .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")))
    genre_sets = (movie_genres.groupBy("movie_id")
                  .agg(F.collect_set(F.col("genre_id").cast("bigint")).alias("_g")))
    any_movie = F.array(F.lit(None).cast("bigint"))
    spread = (per_movie_year.join(genre_sets, "movie_id", "left")
              .select("year", "_n", "_s",
                      F.explode(F.concat(any_movie, F.coalesce("_g", F.array().cast("array<bigint>"))))
                      .alias("genre_id")))
    per_genre = spread.groupBy("year", "genre_id").agg(F.sum("_n").alias("ratings"),
                                                       F.sum("_s").alias("_s"))
    year_total = F.max(F.when(F.col("genre_id").isNull(), F.col("ratings"))).over(Window.partitionBy("year"))
    names = genres.select(F.col("genre_id").cast("bigint").alias("genre_id"), "name")
    return (per_genre.withColumn("_total", year_total).where(F.col("genre_id").isNotNull())
            .join(names, "genre_id", "inner")
            .select("year", "genre_id", "name", "ratings",
                    (F.col("_s") / F.col("ratings")).alias("avg_rating"),
                    (F.col("ratings") / F.col("_total")).alias("share")))


def user_genre_affinity(movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (user, genre): valid ratings on movies of the genre and their mean.

    Ratings meet their movie's genres in one row and are unfolded only after they
    were dealt out by user.  Each movie's ratings are spread over ``MOVIE_PARTS``
    tasks, so none holds all ratings of a hot movie.
    """
    part = F.pmod(F.xxhash64("user_id"), F.lit(MOVIE_PARTS))
    rated = dealt(ratings.where(is_valid_rating("rating")).select("user_id", "movie_id", "rating", part.alias("_part")),
                  "movie_id", "_part")
    listed = movie_genres.groupBy("movie_id").agg(F.collect_list("genre_id").alias("_genres")).select(
        "movie_id", "_genres", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(MOVIE_PARTS - 1).cast("long"))).alias("_part"))
    return (dealt(rated.join(listed, ["movie_id", "_part"]).select("user_id", "rating", "_genres"), "user_id")
            .select("user_id", "rating", F.explode("_genres").alias("genre_id"))
            .groupBy("user_id", "genre_id")
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")))


def user_genre_breadth(movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user: how widely their valid ratings spread over genres.

    From the (user, genre) counts of :func:`user_genre_affinity`: ``genres``
    rated, ``genre_ratings`` (a movie counts once per genre), the Shannon
    ``entropy`` in bits of the genre distribution, and the ``top_genre_id``
    with its ``top_share`` (ties to the smaller genre id).  Entropy is
    ``log2 T - sum(c * log2 c) / T``, so it is one partial aggregation per
    user, like the other figures.
    """
    counts = user_genre_affinity(movie_genres, ratings).select(
        "user_id", F.col("genre_id").cast("bigint").alias("genre_id"), F.col("ratings").alias("c"))
    per_user = counts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("genres"),
        F.sum("c").alias("genre_ratings"),
        F.sum(F.col("c") * F.log2("c")).alias("_clogc"),
        F.max(F.struct(F.col("c"), (-F.col("genre_id")).alias("_neg"))).alias("_top"))
    total = F.col("genre_ratings")
    return per_user.select(
        "user_id", "genres", "genre_ratings",
        F.greatest(F.log2(total) - F.col("_clogc") / total, F.lit(0.0)).alias("entropy"),
        (-F.col("_top._neg")).alias("top_genre_id"),
        (F.col("_top.c") / total).alias("top_share"))


# --------------------------------------------------------------------------
# Tags
# --------------------------------------------------------------------------

def top_tags_per_movie(tags: DataFrame, k: int = 3) -> DataFrame:
    """The k normalized tags most distinct users gave each movie.

    Tags are trimmed, inner white space collapsed and lower-cased, so case
    and spacing variants are one tag.  Ties go to the smaller tag.  The
    per-movie top-k is a ranked window that Spark limits per task before
    the final sort.
    """
    per_tag = (tags.select("movie_id", "user_id", normalize_tag("tag").alias("tag"))
               .where(F.col("tag").isNotNull())
               .groupBy("movie_id", "tag").agg(F.count_distinct("user_id").alias("users")))
    w = Window.partitionBy("movie_id").orderBy(F.desc("users"), F.asc("tag"))
    return (per_tag.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("movie_id", "rank", "tag", "users"))


def tag_relevance(tags: DataFrame) -> DataFrame:
    """Per (movie, normalized tag): the share of the movie's taggers who used the tag.

    ``taggers`` counts distinct users who gave the tag to the movie,
    ``movie_taggers`` distinct users who gave the movie any non-empty tag, and
    ``relevance`` is their ratio (in (0, 1]).

    The tags are read once.  One shuffle by (movie, user) gathers each user's
    tag set for a movie (bounded by that user's vocabulary); each set is then
    exploded with one extra null entry that stands for "tagged the movie at
    all", so a single partial count per (movie, tag) yields both numbers and a
    movie tagged by a large share of users still spreads over many tasks.  The
    null-tag rows (one per movie) then meet the tag rows in an equi-join on
    movie_id, which AQE broadcasts or skew-splits, so a movie with very many
    distinct tags is not sorted in one task; both sides reuse one shuffle.
    """
    per_user = (tags.select("movie_id", "user_id", normalize_tag("tag").alias("tag"))
                .where(F.col("tag").isNotNull() & F.col("movie_id").isNotNull()
                       & F.col("user_id").isNotNull())
                .groupBy("movie_id", "user_id").agg(F.collect_set("tag").alias("_tags")))
    any_tag = F.array(F.lit(None).cast("string"))
    counts = (per_user.select("movie_id", F.explode(F.concat(any_tag, "_tags")).alias("tag"))
              .groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("taggers")))
    totals = counts.where(F.col("tag").isNull()).select("movie_id", F.col("taggers").alias("movie_taggers"))
    return (counts.where(F.col("tag").isNotNull()).join(totals, "movie_id", "inner")
            .select("movie_id", "tag", "taggers", "movie_taggers",
                    (F.col("taggers") / F.col("movie_taggers")).alias("relevance")))


# --------------------------------------------------------------------------
# Activity over time
# --------------------------------------------------------------------------

def daily_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC day of rated_at: rows, distinct users and movies, mean valid rating."""
    valid = F.when(is_valid_rating("rating"), F.col("rating"))
    return (ratings.groupBy(utc_day("rated_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("ratings"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct("movie_id").alias("movies"),
                 F.avg(valid).alias("avg_rating")))


def trending_movies(ratings: DataFrame, week_end: dt.datetime, k: int = 20) -> DataFrame:
    """The k movies with most valid ratings in the week before ``week_end``.

    ``previous`` counts the week before that.  Only the two weeks are read
    (the time range is pushed to the Parquet scan); ties go to the smaller
    movie_id; the final top-k is a bounded ordered take.
    """
    end = week_end if week_end.tzinfo else week_end.replace(tzinfo=dt.timezone.utc)
    mid = end - dt.timedelta(days=7)
    start = mid - dt.timedelta(days=7)
    ts = F.col("rated_at")
    window = ratings.where((ts >= F.lit(start)) & (ts < F.lit(end)) & is_valid_rating("rating"))
    counts = (window.groupBy("movie_id")
              .agg(F.count_if(ts >= F.lit(mid)).alias("recent"),
                   F.count_if(ts < F.lit(mid)).alias("previous"))
              .where(F.col("recent") >= 1))
    top = counts.orderBy(F.desc("recent"), F.asc("movie_id")).limit(k)
    w = Window.orderBy(F.desc("recent"), F.asc("movie_id"))
    return top.select(F.row_number().over(w).alias("rank"), "movie_id", "recent", "previous")


def _month_index(day: Column) -> Column:
    """Months since January of year 0 for a date, so month gaps are differences."""
    return F.year(day) * 12 + F.month(day) - 1


def user_retention(ratings: DataFrame) -> DataFrame:
    """Cohort retention: per month of first valid rating, the share active in each later month.

    Every user belongs to the cohort of the UTC month of their first valid
    rating.  For each cohort and each ``months_after`` from 0 up to the last
    month of the feed, ``users`` counts cohort members with a valid rating in
    that month, ``cohort_users`` the cohort's size and ``share`` their ratio;
    months with no returning user appear with 0.

    One shuffle by user carries each user's set of active months (a bounded
    array: at most the months the feed spans, built partially on the map
    side, so a very active user is not one large group); the rest is
    calendar-sized (cohorts x months) and is checkpointed before the last
    month is read, so the feed is scanned once.
    """
    month = _month_index(F.trunc(utc_day("rated_at"), "month"))
    per_user = (ratings.where(is_valid_rating("rating") & F.col("rated_at").isNotNull()
                              & F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.collect_set(month).alias("_months")))
    counts = (per_user.select(F.array_min("_months").alias("_first"), F.explode("_months").alias("_m"))
              .groupBy("_first", (F.col("_m") - F.col("_first")).alias("months_after"))
              .agg(F.count(F.lit(1)).alias("users"))
              .checkpoint(eager=True))
    last = counts.agg(F.max(F.col("_first") + F.col("months_after"))).first()[0]
    if last is None:
        return counts.select(F.lit(None).cast("date").alias("cohort_month"),
                             F.col("months_after").cast("int"), "users",
                             F.col("users").alias("cohort_users"),
                             F.lit(None).cast("double").alias("share")).limit(0)
    cohorts = counts.where(F.col("months_after") == 0).select("_first", F.col("users").alias("cohort_users"))
    months = F.sequence(F.lit(0), F.lit(last) - F.col("_first"))
    grid = cohorts.select("_first", "cohort_users", F.explode(months).alias("months_after"))
    first_day = F.make_date((F.col("_first") / 12).cast("int"), F.col("_first") % 12 + 1, F.lit(1))
    return (grid.join(counts, ["_first", "months_after"], "left")
            .select(first_day.alias("cohort_month"), F.col("months_after").cast("int"),
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    F.col("cohort_users").cast("bigint"),
                    (F.coalesce("users", F.lit(0)) / F.col("cohort_users")).alias("share")))
