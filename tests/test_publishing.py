"""Keyed publishing, lookups and CSV exchange against SQL, plus upsert and round-trip laws."""

from __future__ import annotations

import pytest

from reelflow.operators import erasure, imports
from reelflow.plans import publishing as PL
from reelflow.session import fresh_path
from reelflow.sources import exchange as X
from reelflow.sources.keyed import DuplicateKeyError, KeyedTable
from reelflow.sources.tables import Tables

from .conftest import assert_same_rows, data_root

CASES = [
    (PL.publish_genres, PL.PUBLISH_GENRES_SQL),
    (PL.publish_movies, PL.PUBLISH_MOVIES_SQL),
    (PL.publish_users, PL.PUBLISH_USERS_SQL),
    (PL.publish_ratings, PL.PUBLISH_RATINGS_SQL),
    (PL.movie_lookup, PL.MOVIE_LOOKUP_SQL),
    (PL.preview, PL.PREVIEW_SQL),
    (PL.export_clean_csv, PL.EXPORT_CLEAN_CSV_SQL),
    (PL.external_id_text, PL.EXTERNAL_ID_TEXT_SQL),
    (PL.movie_rater_sets, PL.MOVIE_RATER_SETS_SQL),
    (PL.erase_users, PL.ERASE_USERS_SQL),
    (PL.import_exports, PL.IMPORT_EXPORTS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), root, sql)


def test_upsert_replaces_adds_and_keeps(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id")
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string"))
    table.upsert(spark.createDataFrame([(2, "B"), (3, "c")], "id bigint, v string"))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "B"), (3, "c")]
    before = sorted(tuple(r) for r in table.read().collect())
    table.upsert(spark.createDataFrame([(2, "B"), (3, "c")], "id bigint, v string"))
    assert sorted(tuple(r) for r in table.read().collect()) == before
    with pytest.raises(DuplicateKeyError):
        table.upsert(spark.createDataFrame([(4, "x"), (4, "y")], "id bigint, v string"))
    assert sorted(tuple(r) for r in table.read().collect()) == before
    assert [tuple(r) for r in table.lookup([3, 99]).collect()] == [(3, "c")]
    assert [r.id for r in table.preview(2).collect()] == [1, 2]


def test_readers_of_the_old_table_are_not_disturbed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "facts"), "id")
    before = table.upsert(spark.range(200).selectExpr("id", "'old' as v"))
    after = table.upsert(spark.createDataFrame([(7, "new"), (900, "new")], "id bigint, v string"))
    assert not set(before.inputFiles()) & set(after.inputFiles())
    assert before.count() == 200 and before.where("v = 'new'").isEmpty()
    assert after.count() == 201 and sorted(r["id"] for r in after.where("v = 'new'").collect()) == [7, 900]


def test_an_empty_publish_keeps_the_columns(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "empty"), "id")
    assert table.upsert(spark.createDataFrame([], "id bigint, v string")).columns == ["id", "v"]
    assert table.is_empty() and table.version() == 1
    assert table.upsert(spark.createDataFrame([(1, "a")], "id bigint, v string")).count() == 1


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # made-up titles with quotes, commas, padding, line breaks and non-ASCII text
    rows = [(1, 'Steel Hawk "Two", The (2010)', None, ""),
            (2, "  padded  title ", "0101", " 12"),
            (3, "line\nbreak, and ‘quotes’ — Ωμέγα 東京", "x", None)]
    df = spark.createDataFrame(rows, "id bigint, title string, code string, other string")
    path = X.write_csv(df, str(tmp_path / "out"))
    back = X.read_csv_typed(spark, path, "id bigint, title string, code string, other string")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    X.write_csv(df.limit(1), path)
    assert X.read_csv_typed(spark, path, "id bigint, title string, code string, other string").count() == 1


def test_erased_users_are_gone_everywhere(spark):
    root, out, again = data_root("odd"), fresh_path(spark, "erased"), fresh_path(spark, "erased")
    assert PL.erase_users(spark, root, out=out).agg({"removed": "sum"}).first()[0] > 0
    erased = {1, 2, 3}
    users, movies, ratings = (KeyedTable(spark, f"{out}/published/{name}", "id").read() for name in ("users", "movies", "ratings"))
    assert not erased & {r["id"] for r in users.select("id").collect()}
    assert not erased & {r["id_user"] for r in ratings.select("id_user").distinct().collect()}
    assert not erased & {u for r in movies.select("user_ids").collect() for u in r["user_ids"]}
    for name in ("ratings", "tags", "rec_requests", "user_factors"):
        assert spark.read.parquet(f"{out}/{name}.parquet").where("user_id in (1, 2, 3)").isEmpty()
    kept = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in erasure.TABLES}
    second = erasure.erase_users(kept, spark.createDataFrame([(1,), (2,), (3,), (None,)], "user_id long"))
    assert {r["removed"] for r in second.counts.collect()} == {0}
    assert {name: rows.count() for name, rows in second.kept.items()} == {name: rows.count() for name, rows in kept.items()}


def test_owners_of_raw_lines(spark):
    lines = {"1,5,3.0": "1", " 007 ,x": "7", "12": "12", "0\r": "0", "userId,movieId": None, "": None, "1 2,3": None, "-1,2": None, "1.0,2": None}
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r["line"]: r["owner"] for r in frame.withColumn("owner", erasure.line_owner()).collect()} == lines


def test_importing_again_changes_nothing(spark):
    root, out = data_root("odd"), fresh_path(spark, "imported")
    t = Tables(spark, root)
    once = PL.import_exports(spark, root, out)
    twice = imports.import_exports(t.rating_lines, once, t.movies).ratings
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    counts = spark.read.parquet(f"{out}/counts").selectExpr("sum(accepted + header + quarantined)").first()[0]
    assert counts == t.rating_lines.count()
    reasons = {r["reason"] for r in spark.read.parquet(f"{out}/quarantined").select("reason").distinct().collect()}
    assert {"unreadable", "bad_timestamp"} <= reasons and None not in reasons
