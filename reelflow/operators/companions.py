"""People who liked this movie also liked: exact co-occurrence counts from the ratings alone.

A movie's companions are all the movies on the lists of the users who like it.
Movies are dealt into groups, and a user's list goes once to each group that
holds some of their movies.  A group therefore sees everything about its movies:
it counts each one's companions by sorting, and only the best leave the task.
Groups are cut by the number of pairs they have to count, so they stay equally
large however many ratings there are.  Where a single movie has more pairs than
a group should, its users are shared out among several, and the counts are added
up afterwards.  Users of a single movie cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators.ordering import global_rank
from reelflow.operators.quality import dedupe_ratings
from reelflow.sources.outputs import staged

PAIRS_PER_GROUP = 8_000_000
LIKED = 4.0


def liked_movies(ratings: DataFrame, least: float = LIKED) -> DataFrame:
    """(user_id, movie_id) of every user's movies whose latest valid rating is ``least`` or more."""
    return dedupe_ratings(ratings).where(F.col("rating") >= least).select("user_id", "movie_id")


def _best(movie: np.ndarray, other: np.ndarray, similarity: np.ndarray, n: int) -> np.ndarray:
    """Places of each movie's ``n`` most similar others, ties to the smaller; ``movie`` is ascending."""
    starts = np.flatnonzero(np.r_[True, movie[1:] != movie[:-1]])
    keep = np.ones(len(movie), bool)
    for start, end in zip(starts, np.r_[starts[1:], len(movie)]):
        if end - start > n:
            part = similarity[start:end]
            keep[start:end] = part >= np.partition(part, end - start - n)[end - start - n]
    at = np.flatnonzero(keep)
    at = at[np.lexsort((other[at], -similarity[at], movie[at]))]
    return at[np.arange(len(at)) - np.searchsorted(movie[at], movie[at]) < n]


def _companions(rows: pa.Table, n: int, at_once: int) -> Iterator[pa.RecordBatch]:
    """Companions of a group's movies (``own``) on its users' lists: all of them if ``shared``, else the best."""
    own, ids, totals = (rows[name].combine_chunks() for name in ("own", "ids", "totals"))
    shared = rows["shared"][0].as_py()
    lengths = ids.value_lengths().to_numpy()
    begins = np.cumsum(lengths, dtype=np.int64) - lengths
    ids, totals = ids.flatten().to_numpy(), totals.flatten().to_numpy()
    likers_of = np.zeros(int(ids.max()) + 1, np.int64)
    likers_of[ids] = totals
    movie, row = own.flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(lengths)), own.value_lengths().to_numpy())
    order = np.argsort(movie, kind="stable")
    movie, row = movie[order], row[order]
    done = np.r_[0, np.cumsum(lengths[row], dtype=np.int64)]
    cuts = np.r_[np.flatnonzero(np.r_[True, movie[1:] != movie[:-1]]), len(movie)]  # where another movie begins
    at = 0
    while at < len(cuts) - 1:
        until = max(at + 1, int(np.searchsorted(done[cuts], done[cuts[at]] + at_once, side="right")) - 1)
        start, end, at = cuts[at], cuts[until], until
        sizes = lengths[row[start:end]]
        place = np.repeat(begins[row[start:end]] - done[start:end], sizes) + np.arange(done[start], done[end])
        pairs = np.repeat(movie[start:end] << 32, sizes) | ids[place]
        pairs.sort()
        first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
        likers = np.diff(np.r_[first, len(pairs)])
        one, other = pairs[first] >> 32, pairs[first] & 0xFFFFFFFF
        found = np.flatnonzero(one != other)
        one, other, likers = one[found], other[found], likers[found]
        both = likers_of[one] + likers_of[other]
        if not shared and len(one):
            best = _best(one, other, likers / (both - likers), n)
            one, other, likers, both = one[best], other[best], likers[best], both[best]
        yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)) for a in (one, other, likers, both)],
                                         names=["n1", "n2", "likers", "both"])


def _group_counter(n: int, at_once: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies :func:`_companions` to each run of rows of one group."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting = None, []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = 2 * batch["g"].to_numpy().astype(np.int64) + batch["shared"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            for start, end in zip(starts, np.r_[starts[1:], len(keys)]):
                if keys[start] != group and waiting:
                    yield from _companions(pa.Table.from_batches(waiting), n, at_once)
                    waiting = []
                group = keys[start]
                waiting.append(batch.slice(start, end - start))
        if waiting:
            yield from _companions(pa.Table.from_batches(waiting), n, at_once)

    return count


def also_liked_movies(ratings: DataFrame, movies: DataFrame, n: int = config.N_SIMILAR, block: int = PAIRS_PER_GROUP) -> DataFrame:
    """(movie_id, rank, also_id, likers, similarity): the ``n`` best companions of every movie.

    Similarity is the share of users who like both among those who like either; ties go to the
    smaller id.  Only catalogue movies take part, and every user does.  ``block`` is the number of
    pairs of likes that a task counts at a time.
    """
    likes = staged(liked_movies(ratings).join(movies.select("movie_id"), "movie_id", "left_semi"), "likes")
    listed = likes.join(likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("_k")), "user_id")
    per_movie = listed.groupBy("movie_id").agg(F.count(F.lit(1)).cast("int").alias("total"), F.sum("_k").alias("_pairs"))
    numbered = staged(global_rank(per_movie, [F.asc("movie_id")], "n"), "numbered-movies")
    groups = math.ceil((numbered.agg(F.sum("_pairs")).first()[0] or 0) / block) or 1

    shares = F.ceil(F.col("_pairs") / block)
    group = F.pmod(F.xxhash64("n", F.pmod(F.xxhash64("user_id"), shares)), F.lit(groups)).cast("int")
    placed = likes.join(numbered, "movie_id").select("user_id", "n", "total", group.alias("g"), (shares > 1).alias("shared"))
    lists = placed.groupBy("user_id").agg(F.collect_list(F.struct("n", "total")).alias("l")).where(F.size("l") > 1)
    own = placed.groupBy("user_id", "g", "shared").agg(F.collect_list("n").alias("own"))
    parts = int(likes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = own.join(lists, "user_id").select("g", "shared", "own", F.col("l.n").alias("ids"), F.col("l.total").alias("totals"))
    counts = (dealt.repartitionById(parts, F.pmod("g", F.lit(parts))).sortWithinPartitions("g", "shared")
              .mapInArrow(_group_counter(n, block), "n1 long, n2 long, likers long, both long")
              .groupBy("n1", "n2", "both").agg(F.sum("likers").alias("likers")))

    first, second = (numbered.select(F.col("n").alias(f"n{i}"), F.col("movie_id").alias(name))
                     for i, name in ((1, "movie_id"), (2, "also_id")))
    scored = counts.withColumn("similarity", F.col("likers") / (F.col("both") - F.col("likers")))
    best = Window.partitionBy("n1").orderBy(F.desc("similarity"), F.asc("n2"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).join(first, "n1").join(
        second, "n2").select("movie_id", "rank", "also_id", "likers", "similarity")
