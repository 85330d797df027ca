"""Streaming jobs: resume after a stop, replayed batches, and results independent of batch cuts."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F
from reelflow.streaming.ratings import RatingIngest, daily_counts, late_rating_counts

SCHEMA = ("user_id bigint, movie_id bigint, rating double, rated_at timestamp, "
          "ingested_at timestamp")
T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def feed_rows():
    """A made-up feed: re-deliveries seconds apart, a re-rating, bad ratings, a late row."""
    s = dt.timedelta(seconds=1)
    day = dt.timedelta(days=1)
    return [
        [(1, 10, 4.0, T0, T0 + s), (1, 10, 4.0, T0, T0 + 3 * s), (2, 10, 2.5, T0, T0 + s),
         (3, 11, None, T0, T0 + s)],
        [(1, 10, 4.0, T0, T0 + 9 * s), (1, 10, 3.0, T0 + day, T0 + day), (4, 12, 7.0, T0, T0 + day),
         (5, 99, 3.0, T0, T0 + day)],
        [(6, 11, 1.5, T0 - 5 * day, T0 + 2 * day), (2, 10, 2.5, T0, T0 + 3 * day)],
    ]


def write_arrival(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_ingest_resumes_without_loss_or_double_counting(spark, tmp_path):
    movies = spark.createDataFrame([(10,), (11,), (12,)], "movie_id bigint")
    arrivals, checkpoint = str(tmp_path / "in"), str(tmp_path / "cp")
    batches = feed_rows()
    for rows in batches[:2]:
        write_arrival(spark, arrivals, rows)
    ingest = RatingIngest(spark, movies, str(tmp_path / "out"), with_stats=True)
    ingest.start(stream(spark, arrivals), checkpoint).awaitTermination()
    assert ingest.result().count() == 3
    write_arrival(spark, arrivals, batches[2])
    again = RatingIngest(spark, movies, str(tmp_path / "out"), with_stats=True)
    again.start(stream(spark, arrivals), checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in again.result().collect())
    first = T0 + dt.timedelta(seconds=1)
    assert got == sorted([
        (1, 10, 4.0, T0.replace(tzinfo=None), first.replace(tzinfo=None)),
        (2, 10, 2.5, T0.replace(tzinfo=None), first.replace(tzinfo=None)),
        (1, 10, 3.0, (T0 + dt.timedelta(days=1)).replace(tzinfo=None),
         (T0 + dt.timedelta(days=1)).replace(tzinfo=None)),
        (6, 11, 1.5, (T0 - dt.timedelta(days=5)).replace(tzinfo=None),
         (T0 + dt.timedelta(days=2)).replace(tzinfo=None)),
    ])
    reasons = sorted(r.reason for r in again.quarantine.read().collect())
    assert reasons == ["missing_rating", "rating_out_of_range", "unknown_movie"]
    stats = {r.movie_id: (r.ratings, r.avg_rating) for r in again.stats.result().collect()}
    assert stats == {10: (3, (4.0 + 2.5 + 3.0) / 3), 11: (1, 1.5)}


def test_replayed_batch_changes_nothing(spark, tmp_path):
    movies = spark.createDataFrame([(10,), (11,), (12,)], "movie_id bigint")
    ingest = RatingIngest(spark, movies, str(tmp_path / "out"), with_stats=True)
    batches = [spark.createDataFrame(rows, SCHEMA) for rows in feed_rows()]
    ingest.process(batches[0], 0)
    ingest.process(batches[1], 1)
    ingest.process(batches[1], 1)
    ingest.process(batches[2], 2)
    assert ingest.result().count() == 4
    assert {r.movie_id: r.ratings for r in ingest.stats.result().collect()} == {10: 3, 11: 1}


def test_result_does_not_depend_on_batch_cuts(spark, tmp_path):
    movies = spark.createDataFrame([(10,), (11,), (12,)], "movie_id bigint")
    whole = RatingIngest(spark, movies, str(tmp_path / "whole"))
    whole.process(spark.createDataFrame([r for rows in feed_rows() for r in rows], SCHEMA), 0)
    cut = RatingIngest(spark, movies, str(tmp_path / "cut"))
    for i, rows in enumerate(feed_rows()):
        cut.process(spark.createDataFrame(rows, SCHEMA), i)
    assert sorted(whole.result().collect()) == sorted(cut.result().collect())


def test_late_counts_and_side_table(spark, tmp_path):
    arrivals = str(tmp_path / "in")
    for rows in feed_rows():
        write_arrival(spark, arrivals, rows)
    folder = str(tmp_path / "late")
    query = late_rating_counts(spark, stream(spark, arrivals), folder, str(tmp_path / "cp"))
    query.awaitTermination()
    counts = {r.day: (r.on_time, r.late) for r in daily_counts(spark, folder).collect()}
    assert counts == {dt.date(2024, 3, 1): (7, 1), dt.date(2024, 3, 2): (1, 0),
                      dt.date(2024, 2, 25): (0, 1)}
    late = spark.read.parquet(f"{folder}/late").where(F.col("user_id").isNotNull())
    assert sorted((r.user_id, r.movie_id) for r in late.collect()) == [(2, 10), (6, 11)]


def test_daily_counts_add_up_over_batches(spark, tmp_path):
    movies = spark.createDataFrame([(10,), (11,), (12,)], "movie_id bigint")
    whole = RatingIngest(spark, movies, str(tmp_path / "whole"), with_daily=True)
    whole.process(spark.createDataFrame([r for rows in feed_rows() for r in rows], SCHEMA), 0)
    cut = RatingIngest(spark, movies, str(tmp_path / "cut"), with_daily=True)
    batches = [spark.createDataFrame(rows, SCHEMA) for rows in feed_rows()]
    for i, b in enumerate(batches):
        cut.process(b, i)
    cut.process(batches[1], 1)  # a replayed batch changes nothing
    got = sorted(tuple(r) for r in cut.daily_movie_counts().collect())
    assert got == sorted(tuple(r) for r in whole.daily_movie_counts().collect())
    day0, day1 = T0.date(), (T0 + dt.timedelta(days=1)).date()
    assert got == [(10, day0, 2, 3.25), (10, day1, 1, 3.0), (11, day0 - dt.timedelta(days=5), 1, 1.5)]
