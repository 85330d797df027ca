"""Approximate popularity statistics for feeds too large for exact answers.

All three reduce the feed with mergeable per-task summaries: HLL sketches
for distinct raters, per-movie counts for quantiles and heavy
hitters (a movie count is one partial row per task, whatever the skew), and
Greenwald-Khanna summaries for quantiles over the per-movie counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def approx_distinct_raters(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct user_id per movie_id, from mergeable HLL sketches.

    Spark's DataSketches HLL aggregate keeps small sets as exact coupon lists
    and switches to a fixed-size register array (2^lg_config_k registers,
    relative standard error about 0.8% at the default) only for movies with
    many raters, so the long tail costs little and the hot movies cost one
    bounded sketch per task.
    """
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("raters"))


def approx_popularity_quantiles(spark: SparkSession, ratings: DataFrame,
                                probabilities=(0.5, 0.9, 0.99),
                                accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the number of rating rows per movie.

    The rank error of ``percentile_approx`` is at most 1/accuracy of the
    number of movies.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
    values = counts.agg(F.percentile_approx("c", list(probabilities), accuracy)).first()[0]
    rows = [(float(p), int(v) if v is not None else None)
            for p, v in zip(probabilities, values or [None] * len(probabilities))]
    return spark.createDataFrame(rows, "p double, value bigint")


def heavy_hitter_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all rating rows, with their row counts.

    Counts are exact per-movie partial aggregates (one row per movie and
    task), so the reported estimate has no error and the hot movies that
    make the feed skewed cost nothing extra.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = ratings.count()  # reads no column
    return counts.where(F.col("est_rows") >= F.lit(share * total))
