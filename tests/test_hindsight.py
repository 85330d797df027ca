"""Features as of a moment, uptake, segments, pages, backtests and refreshed lists."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from reelflow.operators.segments import taste_segments
from reelflow.plans import modeling, serving
from reelflow.session import fresh_path
from reelflow.sources.tables import Tables

from .conftest import data_root


def test_segments_of_few_or_no_users(spark):
    t = Tables(spark, data_root("sf0.001"))
    alike = spark.createDataFrame([(i, [1.0, float(i % 2)]) for i in range(6)], "user_id long, features array<float>")
    items = spark.createDataFrame([(5, [1.0, 2.0])], "movie_id long, features array<float>")
    placed = {r["user_id"]: r["segment"] for r in taste_segments(alike, items).users.collect()}
    assert len({placed[i] for i in (0, 2, 4)}) == len({placed[i] for i in (1, 3, 5)}) == 1 and placed[0] != placed[1]
    assert taste_segments(t.user_factors.limit(0), t.item_factors).users.isEmpty()


def test_refreshed_lists_come_from_the_saved_model(spark):
    root, model, out = data_root("sf0.001"), fresh_path(spark, "model"), fresh_path(spark, "out")
    got = modeling.refresh_recommendations(spark, root, n=4, model=model, out=out).collect()
    lists = {}
    for r in sorted(got, key=lambda r: (r["user_id"], r["rank"])):
        lists.setdefault(r["user_id"], []).append((r["movie_id"], r["score"]))
    assert lists and all(len({m for m, _ in found}) == 4 and found == sorted(found, key=lambda x: -x[1]) for found in lists.values())
    served = serving.recommend_for_users(spark, root, n=4, model=model).collect()
    assert {r["user_id"]: [tuple(x) for x in r["recommendations"]] for r in served} == lists
    clean = spark.read.parquet(f"{out}/clean_ratings")
    assert clean.where("rating is null").isEmpty() and not clean.isEmpty()
