"""Finds benchmark items in documents, even with other numbers, names or units filled in.

Windows of words that both sides share are found by a hash join.  For windows with other values,
both sides are turned into templates: numbers, names and units become typed placeholders.  What
stood in the placeholders must then agree in one way throughout: each value of the item stands for
one value of the document and back, as in a question asked again with new numbers.  A template of
more than half placeholders would fit too much, so such windows are only found word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm import bloom
from reelflow.llm.common import free_name, text_of
from reelflow.sources.outputs import staged

WINDOW = 8
SHORTEST = 4
MIN_SHARE = 0.5

UNITS = frozenset("""
    mm cm m km in ft yd mi mg g kg t oz lb ml l s min h kb mb gb tb w kw v hz k c f usd eur gbp percent
    meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards
    mile miles gram grams kilogram kilograms ounce ounces pound pounds liter liters litre litres gallon
    gallons second seconds minute minutes hour hours day days week weeks month months year years degree
    degrees dollar dollars cent cents euro euros""".split())

NUMBER, UNIT, NAME, STOP, BLANK = 1, 2, 4, 8, 16
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„‘’…¿¡"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MARKS = {kind: np.uint64(xxhash.xxh64_intdigest(f"placeholder {kind}")) for kind in (NUMBER, UNIT, NAME)}

#: Bits, per window of the items, of the filter that keeps other windows from the join.
FILTER_BITS = 64

#: ``slots`` is null where ``hash`` stands for the words themselves; ``loose`` tells that the window
#: has at most half placeholders.
WINDOWS = "key string, n_words int, size int, hash long, at int, loose boolean, slots array<long>"


class Lexicon(dict):
    """Numbers the distinct tokens and remembers each one's hash and what it may be."""

    MOST = 1 << 20

    def __init__(self) -> None:
        super().__init__()
        self.hashes, self.flags = np.zeros(1 << 12, np.uint64), np.zeros(1 << 12, np.uint8)

    def __missing__(self, token: str) -> int:
        at = len(self)
        if at == len(self.flags):
            self.hashes, self.flags = (np.concatenate([a, np.zeros_like(a)]) for a in (self.hashes, self.flags))
        core = token.strip(PUNCTUATION)
        folded = core.casefold()
        self.hashes[at] = xxhash.xxh64_intdigest(folded)
        self.flags[at] = (NUMBER * bool(re.fullmatch(r"\d[\d.,]*", core)) | UNIT * (folded in UNITS)
                          | NAME * (len(core) > 1 and core[0].isupper() and core[1:].islower())
                          | STOP * token.rstrip("\"')]}»”’").endswith((".", "!", "?", ":")) | BLANK * (not core))
        self[token] = at
        return at


def _rolled(values: np.ndarray, size: int, start: int) -> np.ndarray:
    """A hash of every ``size`` values in a row."""
    n = len(values) - size + 1
    hashes = np.full(n, start, np.uint64)
    for k in range(size):
        hashes = hashes * FACTOR + values[k:k + n]
    return hashes


def _windows(keys: list[str], texts: list[list[int]], lexicon: Lexicon, sizes: list[int],
             member: np.ndarray | None) -> pa.RecordBatch:
    """The windows of items; with ``member``, those of documents that its bits let through.

    Whether a word is a unit or a name depends on the word before it.  The first word of a document's
    window is therefore read in each way it allows, so that the window matches after any word.
    """
    lengths = [len(codes) for codes in texts]
    codes = np.fromiter((code for text in texts for code in text), np.int64, sum(lengths))
    owner = np.repeat(np.arange(len(texts)), lengths)
    full = lexicon.flags[codes] & BLANK == 0
    codes, owner = codes[full], owner[full]
    words, flags = lexicon.hashes[codes], lexicon.flags[codes]
    counts = np.bincount(owner, minlength=len(texts))
    begins = np.cumsum(counts) - counts
    same_text = np.append(False, owner[1:] == owner[:-1])[:len(owner)]
    before = np.append(np.uint8(0), flags[:-1])[:len(flags)]
    number = flags & NUMBER > 0
    unit = (flags & UNIT > 0) & same_text & (before & NUMBER > 0)
    name = (flags & NAME > 0) & same_text & (before & STOP == 0)
    slot = number | unit | name
    template = np.select([number, unit, name], [MARKS[NUMBER], MARKS[UNIT], MARKS[NAME]], words)
    slots_before = np.append(0, np.cumsum(slot))
    out: dict[str, list] = {name: [] for name in ("key", "n_words", "size", "hash", "at", "loose", "slots")}

    #: Readings of a window's first word: its template, whether that is a placeholder, and where it applies.
    readings = [(template, slot, np.ones(len(slot), bool))] if member is None else [
        (np.where(number, MARKS[NUMBER], words), number, np.ones(len(slot), bool)),
        *((np.full(len(slot), MARKS[kind]), np.ones(len(slot), bool), flags & kind > 0) for kind in (UNIT, NAME))]

    def add(size: int, hashes: np.ndarray, places: np.ndarray, loose: np.ndarray, first: np.ndarray | None) -> None:
        hashes = hashes[places]
        hashes ^= hashes >> np.uint64(31)
        if member is not None:
            through = bloom.maybe(member, hashes)
            hashes, places = hashes[through], places[through]
        for i, value in zip(places.tolist(), hashes.astype(np.int64).tolist()):
            text = owner[i]
            out["key"].append(keys[text])
            out["n_words"].append(int(counts[text]))
            out["size"].append(size)
            out["hash"].append(value)
            out["at"].append(int(i - begins[text]))
            out["loose"].append(bool(loose[i]))
            out["slots"].append(None if first is None else words[i:i + size][
                np.append(first[i], slot[i + 1:i + size])].astype(np.int64).tolist())

    for size in sizes:
        n = len(template) - size + 1
        if n <= 0:
            continue
        whole = owner[:n] == owner[size - 1:]
        if size < SHORTEST:  # a few words say nothing within a text, only as all of it
            add(size, _rolled(words, size, size), np.flatnonzero(whole & (counts[owner[:n]] == size)), np.ones(n, bool), None)
            continue
        n_later = slots_before[size:] - slots_before[1:n + 1]
        add(size, _rolled(words, size, size), np.flatnonzero(whole), 2 * (n_later + slot[:n]) <= size, None)
        rolled, weight = _rolled(template, size, WINDOW + size), np.uint64(pow(int(FACTOR), size - 1, 1 << 64))
        for value, first, applies in readings:
            n_slots = n_later + first[:n]
            loose = 2 * n_slots <= size
            add(size, rolled + (value[:n] - template[:n]) * weight,
                np.flatnonzero(whole & applies[:n] & loose & (n_slots > 0)), loose, first)
    return pa.RecordBatch.from_arrays(
        [pa.array(out["key"], pa.string()), *(pa.array(out[c], pa.int32()) for c in ("n_words", "size")),
         pa.array(out["hash"], pa.int64()), pa.array(out["at"], pa.int32()),
         pa.array(out["loose"], pa.bool_()), pa.array(out["slots"], pa.list_(pa.int64()))], list(out))


def text_windows(texts: DataFrame, sizes: list[int], member: np.ndarray | None = None) -> DataFrame:
    """Windows of every text (columns ``key``, ``text``), by their words and by their template."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, keys, waiting, n = Lexicon(), [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                codes = [lexicon[token] for token in text.as_py().split()]
                keys.append(key.as_py())
                waiting.append(codes)
                n += len(codes)
                if n >= 1 << 18:
                    yield _windows(keys, waiting, lexicon, sizes, member)
                    keys, waiting, n = [], [], 0
                    if len(lexicon) > Lexicon.MOST:
                        lexicon = Lexicon()
        yield _windows(keys, waiting, lexicon, sizes, member)

    return texts.select("key", "text").mapInArrow(find, WINDOWS)


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``key, item_id, share, reworded``: texts that hold at least ``min_share`` of an item's windows.

    The share is taken over all windows or over those of at most half placeholders, whichever is more.
    ``key`` is the MD5 of the document's text, so copies are found once.  ``reworded`` tells that
    some windows were only found with other values.  Windows with the item's own words always count;
    the others count along one alignment of document and item only if their values match one to one.  An item of fewer than 8 words is looked for
    as a whole; one of fewer than 4 words matches only texts that consist of it, word for word.  A null
    or empty text on either side matches nothing.
    """
    items = benchmark.select(F.col("item_id"), text_of().alias("text")).withColumn("key", F.md5("text"))
    of_items = staged(text_windows(items.select("key", "text").distinct(), list(range(1, WINDOW + 1)))
                      .filter(F.col("size") == F.least(F.lit(WINDOW), "n_words")), "benchmark-windows")
    totals = of_items.filter(F.col("slots").isNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_windows"), F.count_if("loose").alias("n_loose"))
    sizes = sorted(row["size"] for row in of_items.select("size").distinct().collect())
    found = text_windows(documents.select(text_of().alias("text")).withColumn("key", F.md5("text")),
                         sizes, bloom.build(of_items, FILTER_BITS)).drop("loose")
    wanted = of_items.select("hash", F.col("key").alias("item"), F.col("at").alias("item_at"), "loose",
                             F.col("slots").alias("item_slots"))
    met = found.join(wanted, "hash").withColumn("place", F.struct("item_at", "loose")).filter(
        F.col("slots").isNull() & F.col("item_slots").isNull()
        | (F.size("slots") == F.size("item_slots")) & (F.col("slots") != F.col("item_slots")))
    fills = F.transform(F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b")), lambda p: p)
    aligned = met.groupBy("key", "item", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.when(F.col("slots").isNull(), F.col("place"))).alias("same"),
        F.collect_set(F.when(F.col("slots").isNotNull(), F.col("place"))).alias("other"),
        F.array_distinct(F.flatten(F.collect_set(fills))).alias("fills"))
    one_to_one = ((F.size(F.array_distinct(F.transform("fills", lambda p: p["a"]))) == F.size("fills"))
                  & (F.size(F.array_distinct(F.transform("fills", lambda p: p["b"]))) == F.size("fills")))
    shares = aligned.groupBy("key", "item").agg(
        F.array_distinct(F.flatten(F.collect_set("same"))).alias("same"),
        F.flatten(F.collect_set(F.when(one_to_one, F.col("other")))).alias("other")).select(
        "key", "item", F.array_union("same", "other").alias("places"),
        (F.size(F.array_except("other", "same")) > 0).alias("reworded"))
    of_all = F.size("places") / F.col("n_windows")
    of_loose = F.try_divide(F.size(F.filter("places", lambda p: p["loose"])), "n_loose")
    leaked = shares.join(totals.withColumnRenamed("key", "item"), "item").withColumn(
        "share", F.greatest(of_all, of_loose)).filter(F.col("share") >= min_share)
    return leaked.join(items.select("item_id", F.col("key").alias("item")).distinct(), "item").select(
        "key", "item_id", "share", "reworded")


def leaked_documents(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``doc_id, item_id, share, reworded``: one row for each item that a document row holds."""
    leaks = staged(find_leaks(documents, benchmark, **options), "leaks")
    return documents.select("doc_id", F.md5(text_of()).alias("key")).join(leaks, "key").drop("key")


def drop_leaked(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    leaks = staged(find_leaks(documents, benchmark, **options).select("key").distinct(), "leaks")
    key = free_name(documents, "key")
    return documents.withColumn(key, F.md5(text_of())).join(
        leaks.withColumnRenamed("key", key), key, "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))
