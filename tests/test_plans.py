"""Physical plans: Python only where linear algebra needs it, partitioned windows, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reelflow.sources.tables import Tables
from reelflow.operators import genres, prepare
from reelflow.plans import analytics as A
from reelflow.plans import feed as FD
from reelflow.plans import serving as S

from .conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")

# jobs whose whole work is built-in expressions, joins, aggregations and windows
# The jobs of these operators write their results, which would hide the plans.
def encoded_genres(spark, root):
    t = Tables(spark, root)
    return genres.encode_genres(t.movies, t.genres).pairs


def standardized_ratings(spark, root):
    return prepare.standardize_ratings(Tables(spark, root).ratings).ratings


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first part is an ordering or frame, i.e. with no partition columns."""
    firsts = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    return [f for f in firsts if "NULLS" in f or f.startswith("specifiedwindowframe")]


def test_trending_ranks_only_the_top_rows(spark):
    plan = plan_of(A.trending_movies(spark, data_root("sf0.001")))
    # the one window without partition columns numbers the 20 rows a bounded ordered take kept
    assert len(unpartitioned_windows(plan)) == 1
    assert "TakeOrderedAndProject" in plan


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(A.genre_stats(spark, data_root("sf0.001")))
    assert "struct<movie_id:bigint,rating:double>" in _read_schemas(plan)
    plan = plan_of(FD.dedupe_ratings(spark, data_root("sf0.001")))
    assert all("tag" not in s for s in _read_schemas(plan))


def test_time_range_reaches_the_scan(spark):
    plan = plan_of(A.trending_movies(spark, data_root("sf0.001")))
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", plan)
    assert any("GreaterThanOrEqual(rated_at" in p and "LessThan(rated_at" in p for p in pushed)
