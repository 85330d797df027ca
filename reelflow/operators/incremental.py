"""Per-movie rating statistics kept as state and updated batch by batch.

The state is a table keyed by movie_id holding mergeable sums -- valid
rating count, rating sum and latest rated_at -- so merging a batch is one
aggregation of the batch plus one full outer join on movie_id, and the
result equals the statistics computed once over all batches.

Every merge writes a new state version under the state folder and records
the batch id in an applied-batch log; a batch id that is already in the log
is skipped, so applying the same batch twice changes nothing, and the table
being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.sources.outputs import read_if_written
from reelflow.functions.ratings import is_valid_rating

STATE_SCHEMA = "movie_id bigint, ratings bigint, rating_sum double, last_rated_at timestamp"


def batch_movie_stats(batch: DataFrame) -> DataFrame:
    """Mergeable per-movie sums of one batch's valid ratings."""
    return (batch.where(is_valid_rating("rating")).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"),
                 F.max("rated_at").alias("last_rated_at")))


def merge_movie_stats(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge per-movie sums by movie_id (full outer join, then add)."""
    s, d = state.alias("s"), delta.alias("d")
    return (s.join(d, F.col("s.movie_id") == F.col("d.movie_id"), "full_outer")
            .select(F.coalesce("s.movie_id", "d.movie_id").alias("movie_id"),
                    (F.coalesce("s.ratings", F.lit(0)) + F.coalesce("d.ratings", F.lit(0)))
                    .alias("ratings"),
                    (F.coalesce("s.rating_sum", F.lit(0.0)) + F.coalesce("d.rating_sum", F.lit(0.0)))
                    .alias("rating_sum"),
                    F.greatest("s.last_rated_at", "d.last_rated_at").alias("last_rated_at")))


def finish_movie_stats(state: DataFrame) -> DataFrame:
    """Public view of the state: ratings, avg_rating and last_rated_at per movie."""
    return state.select("movie_id", "ratings", (F.col("rating_sum") / F.col("ratings")).alias("avg_rating"),
                        "last_rated_at")


class MovieStatsStore:
    """Versioned per-movie statistics under one folder.

    ``{folder}/v{k}`` holds state version k; ``{folder}/log`` lists applied
    batch ids with the version they produced.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _log(self) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.folder}/log", "batch_id string, version int")

    def version(self) -> int:
        log = self._log()
        if log is None:
            return 0
        return int(log.agg(F.max("version")).first()[0] or 0)

    def state(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.parquet(f"{self.folder}/v{v}")

    def applied(self, batch_id: str) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def apply(self, batch_id: str, batch: DataFrame) -> bool:
        """Merge one batch; returns False (and changes nothing) if it was applied before."""
        if self.applied(batch_id):
            return False
        v = self.version()
        merged = merge_movie_stats(self.state(), batch_movie_stats(batch))
        merged.write.mode("overwrite").parquet(f"{self.folder}/v{v + 1}")
        (self.spark.createDataFrame([(batch_id, v + 1)], "batch_id string, version int")
         .write.mode("append").parquet(f"{self.folder}/log"))
        return True

    def result(self) -> DataFrame:
        return finish_movie_stats(self.state())
