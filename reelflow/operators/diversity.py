"""Genre-diverse recommendations: top-N lists in which no genre fills more than a set share.

The list is built greedily down the user's exact ranking (score descending,
ties to the smaller movie_id): a movie is taken unless the list is full or
one of its genres already holds ``cap`` movies.  A movie counts for each of
its genres; a movie without a known genre is never held back.

Each decision depends only on the movies ranked above it, so running the
greedy pass over the first ``d`` movies of the ranking gives the exact answer
whenever it fills the list within them.  Users are therefore scored to a
depth of a few times N with the blocked top-N kernel; only users whose list
is still short are scored again to a depth ``growth`` times larger, until
every list is full or the whole catalogue has been walked.  No candidate
limit cuts a list short.

The greedy pass is a Spark higher-order ``aggregate`` over each user's
candidate array (at most ``d`` entries), so it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.operators.recommend import recommend_ranked

_PICK = "array<struct<movie_id:bigint,score:float>>"


def genre_cap(n: int, max_share: float) -> int:
    """Most movies one genre may hold in a list of n (at least one)."""
    return max(1, int(n * max_share))


def _greedy(candidates: Column, n: int, cap: int) -> Column:
    """Fold the rank-sorted candidates into (picks, genres of the picks)."""
    start = F.struct(F.array().cast(_PICK).alias("picks"), F.array().cast("array<bigint>").alias("held"))

    def step(acc: Column, c: Column) -> Column:
        room = F.forall(c["genres"], lambda g: F.size(F.filter(acc["held"], lambda h: h == g)) < cap)
        fits = (F.size(acc["picks"]) < n) & room
        taken = F.struct(
            F.concat(acc["picks"], F.array(F.struct(c["movie_id"].alias("movie_id"),
                                                    c["score"].alias("score")))).alias("picks"),
            F.concat(acc["held"], c["genres"]).alias("held"))
        return F.when(fits, taken).otherwise(acc)

    return F.aggregate(candidates, start, step)["picks"]


def recommend_diverse(user_factors: DataFrame, item_factors: DataFrame, movie_genres: DataFrame,
                      users: DataFrame | None = None, n: int = 15, max_share: float = 0.5,
                      first_depth: int | None = None, growth: int = 4) -> DataFrame:
    """(user_id, rank, movie_id, score float): genre-capped top-n per user with factors.

    ``movie_genres`` holds (movie_id, genre_id) pairs; ``users`` optionally
    restricts the users.  A genre holds at most ``floor(n * max_share)``
    movies of a list (at least one).  Seen movies are not excluded.  A list
    is shorter than n only when the whole catalogue cannot fill it.
    Each widening round is checkpointed, so a lost executor recomputes at
    most the current round.
    """
    cap = genre_cap(n, max_share)
    genre_sets = (movie_genres.select("movie_id", F.col("genre_id").cast("bigint"))
                  .groupBy("movie_id").agg(F.array_sort(F.collect_set("genre_id")).alias("_g")))
    pending = user_factors
    if users is not None:
        pending = pending.join(users.select("user_id").distinct(), "user_id", "left_semi")
    n_items = item_factors.count()
    depth = max(n, first_depth or 4 * n)
    finished = []
    while True:
        d = min(depth, n_items)
        exhaustive = d >= n_items
        ranked = recommend_ranked(pending, item_factors, d).join(genre_sets, "movie_id", "left")
        entry = F.struct("rank", "movie_id", "score",
                         F.coalesce("_g", F.array().cast("array<bigint>")).alias("genres"))
        lists = ranked.groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("_c"))
        picked = (lists.select("user_id", _greedy(F.col("_c"), n, cap).alias("_p"),
                               F.size("_c").alias("_k"))
                  .withColumn("_done", (F.size("_p") >= n) | (F.col("_k") < d) | F.lit(exhaustive))
                  .checkpoint(eager=True))
        finished.append(picked.where(F.col("_done")).select("user_id", "_p"))
        short = picked.where(~F.col("_done")).select("user_id")
        if exhaustive or short.isEmpty():
            break
        pending = pending.join(short, "user_id", "left_semi")
        depth *= growth
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return (result.select("user_id", F.posexplode("_p").alias("_pos", "_e"))
            .select("user_id", (F.col("_pos") + 1).cast("int").alias("rank"),
                    F.col("_e.movie_id").alias("movie_id"), F.col("_e.score").alias("score")))
