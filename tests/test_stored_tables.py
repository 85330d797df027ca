"""Stored tables survive crashes and failed reads; jobs write their reports; parameters reach jobs."""

import os

import pytest
from pyspark.sql import functions as F

from reelflow.__main__ import jobs, parameters
from reelflow.operators.incremental import MovieStatsStore
from reelflow.operators.prepare import rated_movies, unrated_movies
from reelflow.plans import analytics, feed, modeling, preparation, serving
from reelflow.session import fresh_path
from reelflow.sources.keyed import KeyedTable
from reelflow.streaming.ratings import is_late
from tests.conftest import data_root


def test_a_publish_that_died_does_not_block_the_next(spark, monkeypatch):
    table = KeyedTable(spark, fresh_path(spark, "keyed"), "id")
    table.upsert(spark.createDataFrame([(1, "a")], "id int, v string"))
    make = type(spark).createDataFrame
    with monkeypatch.context() as m:  # dies between writing the data and noting it as current
        m.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(OSError("lost")))
        batch = make(spark, [(1, "b"), (2, "c")], "id int, v string")
        with pytest.raises(OSError):
            table.upsert(batch)
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    assert sorted(tuple(r) for r in table.upsert(batch).collect()) == [(1, "b"), (2, "c")]


def test_an_unreadable_log_is_no_empty_table(spark, scratch_dir):
    for store, log in ((MovieStatsStore, "log"), (lambda s, f: KeyedTable(s, f, "id"), "_current")):
        folder = os.path.join(scratch_dir, f"broken-{log}")
        os.makedirs(f"{folder}/{log}")
        with open(f"{folder}/{log}/part-0.parquet", "w") as file:
            file.write("not a Parquet file")
        with pytest.raises(Exception, match="(?i)parquet|footer|file"):
            store(spark, folder).version()


def test_reports_are_written_beside_results(spark):
    root = data_root("odd")
    for job, names in ((feed.validate_ratings, ("passed", "quarantined", "counts")),
                       (feed.parse_rating_lines, ("rows", "quarantined", "counts")),
                       (analytics.encode_genres, ("pairs", "unmatched")),
                       (preparation.standardize_ratings, ("ratings", "moments")),
                       (modeling.answer_requests, ("answers", "quarantined"))):
        out = fresh_path(spark, "reports")
        result = job(spark, root, out=out)
        counts = {name: spark.read.parquet(f"{out}/{name}").count() for name in names}
        assert counts[names[0]] == result.count() and all(counts.values()), (job.__name__, counts)


def test_lateness_counts_microseconds(spark):
    rows = spark.sql("select timestamp'2024-01-01 00:00:00' rated_at, timestamp'2024-01-03 00:00:00.5' ingested_at "
                     "union all select timestamp'2024-01-01', timestamp'2024-01-03'")
    assert [r[0] for r in rows.orderBy(F.desc("ingested_at")).select(is_late()).collect()] == [True, False]


def test_catalogue_membership_reduces_ratings_before_the_shuffle(spark):
    movies, ratings = (spark.read.parquet(f"{data_root('sf0.001')}/{t}.parquet") for t in ("movies", "ratings"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for joined in (rated_movies(movies, ratings), unrated_movies(movies, ratings)):
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "HashAggregate" in plan.split("ratings.parquet")[0].rsplit("Exchange", 1)[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_trained_model_is_served_by_its_path(spark):
    root = data_root("sf0.001")
    path = modeling.train_and_save(spark, root).first()["path"]
    lists = serving.recommend_for_users(spark, root, n=3, model=path)
    assert 0 < lists.groupBy("user_id").count().agg(F.max("count")).first()[0] <= 3


def test_command_line_parameters():
    registry = jobs()
    assert parameters(registry["recommend_from_title"], ["term=harbor", "n=5"]) == {"term": "harbor", "n": 5}
    with pytest.raises(SystemExit):
        parameters(registry["title_search"], ["size=3"])


def test_jobs_take_the_callers_own_values(spark):
    root = data_root("sf0.001")
    known = [r["user_id"] for r in spark.read.parquet(f"{root}/user_factors.parquet").limit(2).collect()]
    lists = serving.recommend_for_users(spark, root, n=4, users=f"{known[0]},{known[1]},999999999")
    assert {r["user_id"]: len(r["recommendations"]) for r in lists.collect()} == dict.fromkeys(known, 4)
    few, many = (preparation.prepare_dataset(spark, root, threshold=t).count() for t in (100, 5))
    assert 0 < few < many
    path = fresh_path(spark, "own-model")
    fitted = modeling.train_and_save(spark, root, rank=3, max_iter=2, reg_param=0.2, model=path).first()
    assert (fitted["path"], fitted["rank"], fitted["max_iter"], fitted["reg_param"]) == (path, 3, 2, 0.2)
    assert modeling.recommend_from_favourites(spark, root, terms="Harbor", n=3).count() == 3
