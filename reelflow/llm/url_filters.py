"""Judges URLs by lists of hosts and paths with a cascade of Bloom filters instead of a join.

A Bloom filter errs on some keys that are not listed.  All keys that will ever be asked for are
known here: they are those of the corpus.  So a second filter holds the first one's errors, a third
one the second one's, and so on until none is left, and every answer is exact.  The cascade takes
a few bits per listed key and travels to the tasks, so the pages are judged where they are read.
A long list is cut into parts by the keys' hashes; each part has a cascade and a pass of its own, so
no task ever holds more than one part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from reelflow.llm import bloom
from reelflow.llm.common import let
from reelflow.sources.outputs import staged

BITS_PER_KEY = 12
MOST_LISTED = bloom.MOST_BITS // BITS_PER_KEY


@dataclass(frozen=True)
class FilterCascade:
    """Filters that hold listed keys and errors by turns, for one of ``parts`` parts of the keys."""

    levels: tuple[np.ndarray, ...]
    part: int = 0
    parts: int = 1

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes are listed in this part; exact for every key the cascade was built over."""
        open_ = np.flatnonzero(hashes.view(np.int64) % self.parts == self.part)
        listed = np.zeros(len(hashes), bool)
        listed[open_] = len(self.levels) % 2 == 1
        for depth, member in enumerate(self.levels):
            passed = bloom.maybe(member, _mixed(hashes[open_], depth))
            listed[open_[~passed]] = depth % 2 == 1
            open_ = open_[passed]
        return listed


def _mixed(hashes: np.ndarray, depth: int) -> np.ndarray:
    """Hashes that differ from level to level, as ``_level_hash`` makes them."""
    return hashes if depth == 0 else hashes ^ (hashes << np.uint64(depth)) ^ (hashes >> np.uint64(7 + depth))


def _level_hash(depth: int) -> Column:
    key = F.col("key")
    return key if depth == 0 else key.bitwiseXOR(F.shiftleft(key, depth)).bitwiseXOR(
        F.shiftrightunsigned(key, 7 + depth))


def build_cascades(universe: DataFrame, listed: DataFrame, most: int = MOST_LISTED) -> Iterator[FilterCascade]:
    """Cascades that tell the ``listed`` hashes from the rest of the ``universe`` (column ``key``).

    There is one for about every ``most`` listed keys that occur.
    """
    inside = staged(universe.join(listed.select("key").distinct(), "key", "left_semi"), "listed-keys")
    outside = universe.join(listed, "key", "left_anti")
    parts = math.ceil(inside.count() / most) | 1  # odd, so that parts do not follow the bits that filters use
    if parts > 1:
        outside = staged(outside, "unlisted-keys")
    for part in range(parts):
        ours = F.pmod("key", F.lit(parts)) == part
        yield FilterCascade(_levels(inside.where(ours), outside.where(ours)), part, parts)


def _levels(inside: DataFrame, outside: DataFrame) -> tuple[np.ndarray, ...]:
    levels = []
    while not inside.isEmpty():
        member = bloom.build(inside.select(_level_hash(len(levels)).alias("hash")), BITS_PER_KEY)
        levels.append(member)
        errors = staged(_passing(outside, member, len(levels) - 1), "cascade-errors")
        inside, outside = errors, inside
    return tuple(levels)


def _passing(keys: DataFrame, member: np.ndarray, depth: int) -> DataFrame:
    @F.pandas_udf(BooleanType())
    def passes(values: pd.Series) -> pd.Series:
        return pd.Series(bloom.maybe(member, _mixed(values.to_numpy(np.int64).view(np.uint64), depth)))

    return keys.filter(passes("key"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of a URL; both empty without ``://``."""
    found = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(found[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), found[1]


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """What a list may name to cover a URL, longest first: its host and every parent domain, each
    alone and with the path's beginnings of the given lengths."""
    def tails(labels: Column) -> Column:
        return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))

    starts = F.filter(F.array(F.lit(0), *map(F.lit, lengths)), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(let(F.split(host, r"\."), tails), lambda tail: F.transform(
        starts, lambda n: F.concat(tail, F.substring(path, F.lit(1), n)))))
    return F.transform(F.reverse(F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("k"))))),
                       lambda s: s["k"])


def _contains(filters: FilterCascade) -> Column:
    """For each of a row's ``keys``, whether the cascade lists it."""
    @F.pandas_udf(ArrayType(BooleanType()))
    def contains(keys: pd.Series) -> pd.Series:
        sizes = keys.map(len)
        flat = np.concatenate(keys.to_list()).astype(np.int64) if len(keys) else np.zeros(0, np.int64)
        return pd.Series(np.split(filters.contains(flat.view(np.uint64)), np.cumsum(sizes)[:-1]))

    return contains(F.transform("keys", lambda key: F.xxhash64(key)))


def _mark(rows: DataFrame, name: str, universe: DataFrame, listed: DataFrame, most: int) -> DataFrame:
    """The rows with an array ``name`` that tells which of their ``keys`` are listed."""
    hashes = listed.select(F.xxhash64("name").alias("key"))
    for filters in build_cascades(universe, hashes, most):
        found = _contains(filters)
        if filters.part:
            found = F.zip_with(name, found, lambda a, b: a | b)
        rows = rows.withColumn(name, found)
        if filters.parts > 1:
            rows = staged(rows, "judged-urls")
    return rows


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], blocked_hosts: list[str] | DataFrame,
               most: int = MOST_LISTED) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``allow`` and ``block`` hold rules ``host/path``: one covers the host and its subdomains where
    the URL's path starts with the rule's.  The longest rule decides.  Without one, a URL is blocked
    if its host or a parent domain is in ``blocked_hosts``, a list or a table of any length with a
    column ``name``.  A null or malformed URL has an empty host and path and is allowed.  Repeated
    rows are judged alike.  ``most`` bounds the listed keys that a task holds at a time.
    """
    spark = pages.sparkSession
    lengths = sorted({len(rule) - rule.index("/") for rule in [*allow, *block]})
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "keys", _keys(F.col("host"), F.col("path"), lengths))
    universe = staged(parsed.select(F.explode("keys").alias("k")).select(F.xxhash64("k").alias("key")).distinct(),
                      "url-keys")

    def names(listed: list[str] | DataFrame) -> DataFrame:
        if isinstance(listed, DataFrame):
            return listed.select("name").where("name is not null")
        return spark.createDataFrame([(name,) for name in listed], "name string")

    judged = _mark(parsed, "allowed", universe, names(allow), most)
    judged = _mark(judged, "blocked", universe, names(block).union(names(blocked_hosts)), most)
    marked = F.arrays_zip(F.col("keys").alias("key"), F.col("allowed").alias("allow"), F.col("blocked").alias("block"))
    rules = F.filter(marked, lambda k: k["key"].contains("/") & (k["allow"] | k["block"]))
    rule = F.get(rules, F.lit(0))
    on_host = F.exists(marked, lambda k: k["block"] & ~k["key"].contains("/"))
    return judged.select("page_id", "host", "path", rule["key"].alias("rule"), F.when(
        F.coalesce(rule["block"], on_host), "block").otherwise("allow").alias("verdict"))
