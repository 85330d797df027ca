"""Scoring with factor models: exact top-N by dot product or cosine, blocked.

A factor model gives every user and every movie a short vector; a user's
predicted rating of a movie is the dot product of the two.  Top-N serving
has to score every query (a user, or a movie for similarity) against every
candidate, which is inherent to exact answers; what must not happen is
storing those pairs as rows.

Layout.  Candidates are hashed into item blocks of bounded size and queries
into query blocks of bounded size.  Each (query block, item block) pair is
one co-group: a query block is replicated once per item block and an item
block once per query block, so the shuffle carries ``queries x item_blocks
+ items x query_blocks`` rows -- never ``queries x items``.  Inside a group
an Arrow-batched pandas function multiplies the two small matrices with
BLAS, tile by tile, and keeps, per query, the N best candidates (ties to the
smaller id); only those N rows leave the task.  With several item blocks the per-block
winners (N per block) are merged by a per-query ranked window.

Exclusions (seen movies, favourites) travel as per-(query, item block) id
lists, bounded by the block size, and are masked before ranking.  Where whole
classes of items are excluded (all titles matching a term), queries and items
carry labels instead, and no list of pairs is ever made.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

SCORE_CELLS = 8_000_000  # scores held at once inside a task (64 MB of float64)
QUERIES_AT_ONCE, ITEMS_AT_ONCE = 512, 4096  # a tile of scores, small enough for a core's cache
MIN_QUERIES_PER_BLOCK = 1024
MAX_QUERIES_PER_BLOCK = 262_144

_OUT_SCHEMA = "qid bigint, iid bigint, score double, rank int, _n int"


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two float arrays as a JVM expression (float arithmetic)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("float"),
                       lambda acc, x: acc + x)


def _matrix(values) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in values])


def _excluded_cells(excluded: list, iids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """``row * items + place`` of every excluded item of the block, ascending; ``iids`` is sorted."""
    lists = [np.asarray([] if ids is None else ids, dtype=np.int64) for ids in excluded]
    rows, ids = np.repeat(np.arange(len(lists)), [len(ids) for ids in lists]), np.concatenate(lists)
    at = np.minimum(np.searchsorted(iids, ids), len(iids) - 1)
    hit = iids[at] == ids
    return np.unique(rows[hit] * len(iids) + place[at[hit]])


class SharedLabels:
    """Which items share a label with a query; items are known by their places, from 0."""

    def __init__(self, queries: Sequence, items: Sequence):
        def flat(lists: Sequence) -> tuple[np.ndarray, np.ndarray]:
            lists = [np.zeros(0, np.int64) if labels is None else np.asarray(labels, np.int64) for labels in lists]
            return np.repeat(np.arange(len(lists)), [len(labels) for labels in lists]), np.concatenate([np.zeros(0, np.int64), *lists])

        place, label = flat(items)
        self.n_items = len(items)
        known, label = np.unique(label, return_inverse=True)
        self.cells = np.sort(label * self.n_items + place)
        row, wanted = flat(queries)
        at = np.searchsorted(known, wanted)
        found = at < len(known)
        found[found] = known[at[found]] == wanted[found]
        row, at = row[found], at[found]
        # one line a query with its labels' numbers, filled up with -1
        column = np.arange(len(row)) - np.searchsorted(row, row)
        self.labels = np.full((len(queries), int(column.max()) + 1 if len(row) else 0), -1, np.int64)
        self.labels[row, column] = at

    def places(self, row: int, end: int) -> np.ndarray:
        """Ascending places before ``end`` of the items that share a label with the query."""
        labels = self.labels[row]
        begins = labels[labels >= 0] * self.n_items
        shared = np.zeros(end, bool)
        for begin, first, last in zip(begins, np.searchsorted(self.cells, begins), np.searchsorted(self.cells, begins + end)):
            shared[self.cells[first:last] - begin] = True
        return np.flatnonzero(shared)

    def holds(self, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether each query shares a label with the item at the place beside it."""
        shared = np.zeros(len(rows), bool)
        for labels in self.labels.T if len(self.cells) else ():
            cell = labels[rows] * self.n_items + places
            shared |= (labels[rows] >= 0) & (self.cells[np.minimum(np.searchsorted(self.cells, cell), len(self.cells) - 1)] == cell)
        return shared


def top_n_block(qids: np.ndarray, q: np.ndarray, ns: np.ndarray, iids: np.ndarray,
                v: np.ndarray, excluded: list | None = None, cosine: bool = False,
                exclude_self: bool = False, qden: np.ndarray | None = None,
                labels: tuple[Sequence, Sequence] | None = None) -> pd.DataFrame:
    """Per query row, the ``ns[row]`` best items of one block.

    Scores are dot products in float64 (exact for factors on a binary grid),
    or cosines when ``cosine`` is set (rows must be non-zero), or the ratio
    ``(q @ v.T) / (qden @ v.T)`` when ``qden`` is given (items with a zero
    denominator are skipped) -- a weighted mean over the item's features.
    Ranking is by score descending, then item id ascending.
    ``excluded[row]`` lists item ids that row may not return;
    ``exclude_self`` drops the item whose id equals the query id.  ``labels``
    holds the labels of each query and of each item: a query may not return
    items that share one of its own.

    Items are met in tiles, longest vectors first.  The best of the first
    tile set a bar for each query; later tiles are scored in float32 and only
    what may reach the bar, rounding included, is scored again in float64.  A
    query is done once no remaining vector is long enough to reach its bar.
    """
    none = pd.DataFrame({"qid": np.zeros(0, np.int64), "iid": np.zeros(0, np.int64), "score": np.zeros(0),
                         "rank": np.zeros(0, np.int32), "_n": np.zeros(0, np.int32)})
    n_items = len(iids)
    if n_items == 0 or len(qids) == 0:
        return none
    by_id = np.argsort(iids, kind="stable")
    iids, v = iids[by_id], v[by_id]
    if cosine:
        q = q / np.linalg.norm(q, axis=1, keepdims=True)
        v = v / np.linalg.norm(v, axis=1, keepdims=True)
    lengths = np.linalg.norm(v, axis=1)
    at = np.arange(n_items) if cosine or qden is not None else np.argsort(-lengths, kind="stable")
    place = np.empty(n_items, np.int64)  # of the items by id among those by length
    place[at] = np.arange(n_items)
    v, lengths = v[at], lengths[at]
    shared = None if labels is None else SharedLabels(labels[0], [labels[1][i] for i in by_id[at]])
    coarse = np.float64 if qden is not None else np.float32
    vc, rounding = v.astype(coarse), 4 * (v.shape[1] + 4) * float(np.finfo(coarse).eps)

    def rough(rows: np.ndarray, start: int, end: int) -> np.ndarray:
        s = q[rows].astype(coarse) @ vc[start:end].T
        if qden is not None:
            den = qden[rows] @ vc[start:end].T
            s = np.where(den > 0, s / np.where(den > 0, den, 1.0), -np.inf)
        return s

    def exact(rows: np.ndarray, items: np.ndarray) -> np.ndarray:
        s = np.einsum("ij,ij->i", q[rows], v[items])
        return s if qden is None else s / np.einsum("ij,ij->i", qden[rows], v[items])

    frames = []
    by_n = np.argsort(ns, kind="stable")  # a query that wants very many items costs the others nothing
    by_n = by_n[ns[by_n] > 0]
    while len(by_n):
        # as many queries as have room for all they may return
        size = min(QUERIES_AT_ONCE, len(by_n))
        while size > 1 and size * min(int(ns[by_n[size - 1]]), n_items) > SCORE_CELLS // 8:
            size //= 2
        rows, by_n = by_n[:size], by_n[size:]
        wanted = np.minimum(ns[rows], n_items)
        most = int(wanted.max())
        reach = np.linalg.norm(q[rows], axis=1)
        banned = _excluded_cells([excluded[row] for row in rows], iids, place) if excluded is not None else np.zeros(0, np.int64)
        bar = np.full(size, -np.inf)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        waiting, start = 0, 0
        while start < n_items:
            end = min(n_items, start + max(ITEMS_AT_ONCE, 2 * most if start == 0 else 0))
            slack = rounding * (np.abs(bar) if qden is not None else reach * lengths[start])
            slack[~np.isfinite(slack)] = 0
            live = np.arange(size) if cosine or qden is not None else np.flatnonzero(reach * lengths[start] + slack >= bar)
            if len(live) == 0:
                break
            s = rough(rows[live], start, end)
            if start == 0:
                cells = banned[banned % n_items < end]
                s[cells // n_items, cells % n_items] = -np.inf
                if shared is not None:
                    for i, row in enumerate(rows):
                        s[i, shared.places(row, end)] = -np.inf
                if exclude_self:
                    s[qids[rows][:, None] == iids[at[:end]][None, :]] = -np.inf
                least = np.partition(s, end - most, axis=1)[:, end - most] if most < end else np.full(size, -np.inf)
                margin = rounding * np.abs(least) if qden is not None else slack
                hits = np.flatnonzero(s >= (least - 2 * margin).astype(coarse)[:, None])
                hits = hits[np.isfinite(s.ravel()[hits])]
            else:
                hits = np.flatnonzero(s >= (bar - slack)[live].astype(coarse)[:, None])
            r, c = live[hits // (end - start)], start + hits % (end - start)
            keep = np.isfinite(s.ravel()[hits])
            if len(banned):
                cell = r * n_items + c
                keep &= banned[np.minimum(np.searchsorted(banned, cell), len(banned) - 1)] != cell
            if shared is not None and start > 0:
                keep[keep] = ~shared.holds(rows[r[keep]], c[keep])
            if exclude_self:
                keep &= qids[rows[r]] != iids[at[c]]
            r, c = r[keep], c[keep]
            found.append((r, c, exact(rows[r], c)))
            waiting += len(r)
            start = end
            if waiting > 2 * size or start == n_items:
                r, c, sc = (np.concatenate(parts) for parts in zip(*found))
                o = np.lexsort((at[c], -sc, r))
                r, c, sc = r[o], c[o], sc[o]
                rank = np.arange(len(r)) - np.searchsorted(r, np.arange(size))[r]
                last = rank == wanted[r] - 1
                bar[r[last]] = sc[last]
                keep = rank < wanted[r]
                found, waiting = [(r[keep], c[keep], sc[keep])], 0
        r, c, sc = (np.concatenate(parts) for parts in zip(*found))
        o = np.lexsort((at[c], -sc, r))
        r, c, sc = r[o], c[o], sc[o]
        rank = np.arange(len(r)) - np.searchsorted(r, np.arange(size))[r]
        keep = rank < wanted[r]
        r, c, sc, rank = r[keep], c[keep], sc[keep], rank[keep]
        frames.append(pd.DataFrame({
            "qid": qids[rows[r]], "iid": iids[at[c]], "score": sc,
            "rank": (rank + 1).astype(np.int32), "_n": ns[rows[r]].astype(np.int32)}))
    return pd.concat(frames, ignore_index=True) if frames else none


def _block_scorer(cosine: bool, exclude_self: bool, with_exclusions: bool, ratio: bool,
                  carry: str | None = None, apart: bool = False):
    def score(qdf: pd.DataFrame, idf: pd.DataFrame) -> pd.DataFrame:
        if len(qdf) == 0 or len(idf) == 0:
            none = top_n_block(np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0, np.int64),
                               np.zeros(0, np.int64), np.zeros((0, 0)))
            return none.assign(**{carry: pd.Series([], dtype=object)}) if carry else none
        excluded = list(qdf["_ex"]) if with_exclusions else None
        qden = _matrix(qdf["qden"]) if ratio else None
        best = top_n_block(qdf["qid"].to_numpy(np.int64), _matrix(qdf["qvec"]),
                           qdf["_n"].to_numpy(np.int64), idf["iid"].to_numpy(np.int64),
                           _matrix(idf["ivec"]), excluded, cosine, exclude_self, qden,
                           (list(qdf["labels"]), list(idf["labels"])) if apart else None)
        return best.assign(**{carry: best["qid"].map(dict(zip(qdf["qid"], qdf[carry])))}) if carry else best
    return score


def _block(col: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(parts)).cast("int")


def _spread(queries: DataFrame, items: DataFrame, qb: int, ib: int) -> tuple[DataFrame, DataFrame]:
    """Queries once for each of ``ib`` item blocks, and items once for each of ``qb`` query blocks.

    Block ids are computed from the data (never constants), so the partitioning of :func:`_paired` is
    on the very column the co-group is keyed by and Spark adds no second shuffle.
    """
    def replicate(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    return (queries.withColumn("_qb", _block("qid", qb)).withColumn("_ib", replicate(ib)),
            items.withColumn("_ib", _block("iid", ib)).withColumn("_qb", replicate(qb)))


def _paired(queries: DataFrame, items: DataFrame, qb: int, ib: int, grouped: bool = False) -> PandasCogroupedOps:
    """Each query block with each item block of its group (``_grp``), as one co-group.

    An explicit partition count keeps AQE from folding the CPU-heavy block pairs into a few tasks;
    several block pairs share a partition once there are more of them than a few per core.
    """
    cap = 4 * spark_parallelism(queries)
    parts = cap if grouped else min(qb * ib, cap)

    def placed(df: DataFrame) -> GroupedData:
        df = df.withColumn("_blk", (F.col("_grp") * qb + F.col("_qb")) * ib + F.col("_ib"))
        # block pairs are numbered from 0, so their numbers deal them out evenly; group
        # ids may be any numbers and are hashed
        return (df.repartition(parts, "_blk") if grouped else df.repartitionById(parts, F.col("_blk"))).groupBy("_blk")

    return placed(queries).cogroup(placed(items))


def labelled_sums(queries: DataFrame, items: DataFrame, n_queries: int, target: float,
                  items_per_block: int = 1_048_576) -> DataFrame:
    """(key, sums) of the least-squares equations of each query over the items that share a label with it.

    ``queries``: (qid, labels); ``items``: (iid, ivec, labels).  ``target`` is the value that every
    such item should score.  A query without such items has no rows; with several item blocks it has
    one for each (see :func:`reelflow.operators.leastsquares.solve_sums`).
    """
    ib = max(1, math.ceil(items.count() / items_per_block))
    qb = max(1, min(math.ceil(2 * spark_parallelism(queries) / ib), math.ceil(n_queries / MIN_QUERIES_PER_BLOCK)),
             math.ceil(n_queries / MAX_QUERIES_PER_BLOCK))

    def add_up(qdf: pd.DataFrame, idf: pd.DataFrame) -> pd.DataFrame:
        keys, sums = [], []
        if len(qdf) and len(idf):
            idf = idf.sort_values("iid")
            y, shared = _matrix(idf["ivec"]), SharedLabels(list(qdf["labels"]), list(idf["labels"]))
            upper = np.triu_indices(y.shape[1])
            done: dict[bytes, np.ndarray] = {}  # many people look for the same
            for row, key in enumerate(qdf["qid"]):
                wanted = np.sort(shared.labels[row]).tobytes()
                if wanted not in done:
                    places, total, squares = shared.places(row, len(y)), 0.0, 0.0
                    for start in range(0, len(places), ITEMS_AT_ONCE):
                        rated = y[places[start:start + ITEMS_AT_ONCE]]
                        total, squares = total + rated.sum(axis=0), squares + rated.T @ rated
                    done[wanted] = np.r_[len(places), target * total, squares[upper]] if len(places) else np.zeros(0)
                if len(done[wanted]):
                    keys.append(key)
                    sums.append(done[wanted])
        return pd.DataFrame({"key": np.array(keys, np.int64), "sums": sums})

    zero = F.lit(0).alias("_grp")
    q, it = _spread(queries.select("qid", "labels", zero), items.select("iid", "ivec", "labels", zero), qb, ib)
    return _paired(q, it, qb, ib).applyInPandas(add_up, "key bigint, sums array<double>")


def top_n(queries: DataFrame, items: DataFrame, n: int | str | Column,
          exclude: DataFrame | None = None, cosine: bool = False, exclude_self: bool = False,
          ratio: bool = False, grouped: bool = False, items_per_block: int = 1_048_576,
          queries_per_block: int | None = None, n_queries: int | None = None,
          carry: str | None = None, apart: bool = False) -> DataFrame:
    """Exact top-N items per query by dot product (or cosine).

    ``queries``: (qid bigint, qvec array<float|double>); ``items``: (iid
    bigint, ivec array<float|double>).  ``n`` is a number or a column of
    ``queries`` giving each query's own N.  ``exclude``: optional (qid, iid)
    pairs that may not be returned.  With ``ratio`` the queries also carry
    ``qden`` and the score is ``qvec.ivec / qden.ivec``.  With ``grouped``
    both sides carry a ``_grp`` column and a query only meets the items of
    its own groups (a query may sit in several groups; an item should sit
    in one).  Returns (qid, rank, iid, score double), rank from 1, score
    descending, ties to the smaller iid; ``carry`` names a column of
    ``queries`` to return with each row.  With ``apart`` both sides carry
    ``labels array<bigint>`` (or null), and a query does not get the items that
    share a label with it.

    Block sizing.  Items are cut into blocks of at most ``items_per_block``;
    queries into enough blocks to give every core about two block pairs, but
    never fewer than 1,024 or more than 262,144 queries per block (or exactly
    ``queries_per_block`` when given).  Each item is shuffled once per query
    block and each query once per item block, so larger query blocks cut the
    item replication while the core count keeps the work spread.  Block
    counts come from the sizes of the largest groups (whole-table counts when
    ungrouped); callers whose queries are expensive to compute pass an upper
    bound ``n_queries`` so they are not evaluated just to be counted.
    """
    n_col = F.lit(int(n)) if isinstance(n, int) else (F.col(n) if isinstance(n, str) else n)
    extra = (["qden"] if ratio else []) + ([carry] if carry else []) + (["labels"] if apart else [])
    # a fresh expression per side keeps the two sides' group columns distinct
    # even when both descend from one table
    grp = [(F.col("_grp") + F.lit(0)).alias("_grp")] if grouped else [F.lit(0).alias("_grp")]
    queries = queries.select("qid", "qvec", *extra, *grp,
                             F.coalesce(n_col.cast("int"), F.lit(0)).alias("_n"))
    items = items.select("iid", "ivec", *(["labels"] if apart else []), *grp)
    if grouped:
        n_items = items.groupBy("_grp").count().agg(F.max("count")).first()[0] or 0
        n_queries = queries.groupBy("_grp").count().agg(F.max("count")).first()[0] or 0
    else:
        n_items = items.count()
        n_queries = queries.count() if n_queries is None else n_queries
    ib = max(1, math.ceil(n_items / items_per_block))
    if queries_per_block:
        qb = max(1, math.ceil(n_queries / queries_per_block))
    else:
        wanted = math.ceil(2 * spark_parallelism(queries) / ib)
        qb = max(1, math.ceil(n_queries / MAX_QUERIES_PER_BLOCK),
                 min(wanted, math.ceil(n_queries / MIN_QUERIES_PER_BLOCK)))

    q, it = _spread(queries, items, qb, ib)
    with_ex = exclude is not None
    if with_ex:
        ex = (exclude.select("qid", "iid").withColumn("_ib", _block("iid", ib))
              .groupBy("qid", "_ib").agg(F.collect_list("iid").alias("_ex")))
        q = q.join(ex, ["qid", "_ib"], "left")
    schema = f"{_OUT_SCHEMA}, {carry} {queries.schema[carry].dataType.simpleString()}" if carry else _OUT_SCHEMA
    scored = _paired(q, it, qb, ib, grouped).applyInPandas(
        _block_scorer(cosine, exclude_self, with_ex, ratio, carry, apart), schema)
    if ib > 1 or grouped:
        w = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("iid"))
        scored = (scored.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= F.col("_n")))
    return scored.select("qid", "rank", "iid", "score", *([carry] if carry else []))


def spark_parallelism(df: DataFrame) -> int:
    """The session's default parallelism (at least 1)."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def nest(ranked: DataFrame, key: str, member: str, score_type: str = "float") -> DataFrame:
    """(key, rank, member, score) rows -> one row per key with the ranked list."""
    item = F.struct(F.col(member), F.col("score").cast(score_type).alias("score"))
    entry = F.struct(F.col("rank").alias("r"), item.alias("e"))
    return (ranked.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("_l"))
            .select(key, F.transform("_l", lambda e: e["e"]).alias("recommendations")))


def flatten(nested: DataFrame, key: str, member: str) -> DataFrame:
    """One row per list element: key, rank (from 1), member, score."""
    return nested.select(key, F.posexplode("recommendations").alias("_pos", "_e")).select(
        key, (F.col("_pos") + 1).cast("int").alias("rank"), F.col(f"_e.{member}").alias(member),
        F.col("_e.score").alias("score"))
