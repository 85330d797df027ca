"""Streaming ingest of the rating feed, running movie statistics and late-arrival counts.

All three jobs consume the feed as a Structured Streaming source and keep
their progress in a checkpoint folder; a stopped job resumes where it left
off.

* :class:`RatingIngest` validates each micro-batch, quarantines failing
  rows with a reason, and appends each *new* delivery -- a distinct
  (user_id, movie_id, rated_at, rating) -- to the clean table with its
  earliest arrival time.  Earlier deliveries are looked up only in the day
  partitions the batch touches.  Optionally the new deliveries are merged
  into per-movie statistics kept as a keyed state table.
* :func:`late_rating_counts` is a stateful streaming aggregation: per UTC
  day of rated_at, rows that arrived on time and late (more than 48 hours
  after the event); state is one row per day.  Late rows also go to a side
  table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelflow.functions.ratings import rating_problem, utc_day
from reelflow.operators.incremental import MovieStatsStore
from reelflow.sources.keyed import KeyedTable
from reelflow.streaming.store import BatchTable, batch_days, period_start

DELIVERY_KEY = ["user_id", "movie_id", "rated_at", "rating"]

CLEAN_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("rated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType())])

DAILY_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("ratings", T.LongType()),
    T.StructField("rating_sum", T.DoubleType())])

QUARANTINE_SCHEMA = T.StructType(list(CLEAN_SCHEMA.fields) + [T.StructField("reason", T.StringType())])


class RatingIngest:
    """foreachBatch processor: validate, quarantine, keep new deliveries, update stats."""

    def __init__(self, spark: SparkSession, movies: DataFrame | None, folder: str,
                 with_stats: bool = False, period: str = "day", with_daily: bool = False):
        """``movies`` is the catalogue rows must belong to (None accepts any movie id);
        ``period`` is the partition grain of the clean and quarantine tables;
        ``with_stats`` keeps per-movie statistics and ``with_daily`` per (movie, day)
        counts of the new deliveries up to date."""
        self.spark = spark
        self.period = period
        self.known = (None if movies is None
                      else movies.select("movie_id", F.lit(True).alias("_known")).distinct())
        self.folder = folder.rstrip("/")
        self.clean = BatchTable(spark, f"{self.folder}/clean", CLEAN_SCHEMA, "rated_period")
        self.quarantine = BatchTable(spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA, "rated_period")
        self.stats = MovieStatsStore(spark, f"{self.folder}/movie_stats") if with_stats else None
        self.daily = (BatchTable(spark, f"{self.folder}/daily_movie_counts", DAILY_SCHEMA, "day")
                      if with_daily else None)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.known is None:
            batch = batch.withColumn("_known", F.lit(True))
        else:
            batch = batch.join(self.known, "movie_id", "left")
        tagged = (batch
                  .withColumn("reason", F.coalesce(rating_problem("rating"),
                                                   F.when(F.col("_known").isNull(),
                                                          F.lit("unknown_movie"))))
                  .withColumn("rated_period", period_start("rated_at", self.period))
                  .drop("_known")
                  .persist())
        try:
            self.quarantine.write(tagged.where(F.col("reason").isNotNull()), batch_id)
            deliveries = (tagged.where(F.col("reason").isNull())
                          .groupBy(*DELIVERY_KEY, "rated_period")
                          .agg(F.min("ingested_at").alias("ingested_at")))
            days = batch_days(deliveries, "rated_period")
            earlier = self.clean.earlier(batch_id, days).select(*DELIVERY_KEY)
            new = deliveries.join(earlier, DELIVERY_KEY, "left_anti")
            self.clean.write(new, batch_id)
        finally:
            tagged.unpersist()
        if self.stats is not None or self.daily is not None:
            written = self.clean.read().where(F.col("batch") == batch_id)
            if self.stats is not None:
                self.stats.apply(f"batch-{batch_id}", written)
            if self.daily is not None:
                self.daily.write(written.groupBy("movie_id", utc_day("rated_at").alias("day")).agg(
                    F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")), batch_id)

    def start(self, feed: DataFrame, checkpoint: str) -> StreamingQuery:
        """Run over everything available now, in as many micro-batches as the source makes."""
        return (feed.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def result(self) -> DataFrame:
        return self.clean.read().select(*[f.name for f in CLEAN_SCHEMA.fields])

    def daily_movie_counts(self) -> DataFrame:
        """(movie_id, day, ratings, avg_rating) of all deliveries so far, from each batch's sums."""
        return self.daily.read().groupBy("movie_id", "day").agg(
            F.sum("ratings").alias("ratings"), (F.sum("rating_sum") / F.sum("ratings")).alias("avg_rating"))


LATE_AFTER_SECONDS = 48 * 3600


def is_late(max_delay_seconds: int = LATE_AFTER_SECONDS):
    return (F.unix_micros("ingested_at") - F.unix_micros("rated_at")) > max_delay_seconds * 1_000_000


def late_rating_counts(spark: SparkSession, feed: DataFrame, folder: str, checkpoint: str,
                       max_delay_seconds: int = LATE_AFTER_SECONDS,
                       period: str = "day") -> StreamingQuery:
    """Start the day-count aggregation; returns the running query.

    Counts per UTC day of rated_at are a streaming aggregation in update
    mode; each micro-batch upserts the days it changed into a keyed table
    (``{folder}/daily``, replay-safe because an upsert by day is idempotent)
    and appends its late rows to ``{folder}/late`` (one folder per batch).
    """
    folder = folder.rstrip("/")
    daily = KeyedTable(spark, f"{folder}/daily", "day")
    late_rows = BatchTable(spark, f"{folder}/late", CLEAN_SCHEMA, "rated_period")
    flagged = (feed.withColumn("_late", is_late(max_delay_seconds))
               .withColumn("day", utc_day("rated_at")))
    counts = flagged.groupBy("day").agg(F.count_if(~F.col("_late")).alias("on_time"),
                                        F.count_if(F.col("_late")).alias("late"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        daily.upsert(batch.select("day", "on_time", "late"))

    def side(batch: DataFrame, batch_id: int) -> None:
        late_rows.write(batch.where(F.col("_late"))
                        .withColumn("rated_period", period_start("rated_at", period)), batch_id)

    side_query = (flagged.writeStream.foreachBatch(side)
                  .option("checkpointLocation", f"{checkpoint.rstrip('/')}/late")
                  .trigger(availableNow=True).start())
    count_query = (counts.writeStream.outputMode("update").foreachBatch(upsert)
                   .option("checkpointLocation", f"{checkpoint.rstrip('/')}/daily")
                   .trigger(availableNow=True).start())
    side_query.awaitTermination()
    return count_query


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    table = KeyedTable(spark, f"{folder.rstrip('/')}/daily", "day")
    return table.read("day date, on_time bigint, late bigint")
