"""Mixes sources to target weights: which documents a training run reads, and how often.

Sampling in proportion to size lets one large source drown the rest.  The weights here are the
sources' token shares raised to an exponent between 0 (all alike) and 1 (as they are).  The
exponent is found by bisection: the weights get as uneven as the target entropy allows, or as the
repetition limit on small sources demands.

A source's share of the token budget is then laid out as passes over its documents.  All but the
last pass are whole.  In the last one, blocks of documents are taken in the order of a keyed
permutation until the budget is used up, and the block that crosses it is cut at a document.  A
source of n documents has about sqrt(n) blocks of sqrt(n) documents, so no task sees more than that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.common import free_name, text_of, words
from reelflow.sources.outputs import staged

SEED = 17
ENTROPY_SHARE = 0.97
MAX_REPEATS = 4.0

#: Exponents tried at once; each round narrows the interval sixteenfold, as four bisections do.
STEPS, ROUNDS = 16, 6


def counted(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` as a struct, with the source, token count and place in the permutation."""
    return documents.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col("source").alias("of"),
        F.size(words(text_of())).cast("long").alias("n_tokens"),
        F.xxhash64(F.lit(SEED), "doc_id", "text").alias("place"))


def find_exponent(sources: DataFrame, repeats_at_share: float, entropy_share: float = ENTROPY_SHARE,
                  max_repeats: float = MAX_REPEATS) -> float:
    """The least exponent from 0 to 1 that meets the target entropy and the repetition limit.

    ``sources`` has each source's token ``share``, above zero; ``repeats_at_share`` is the token
    budget over all tokens.  Entropy and repetition both fall as the exponent grows.  Where even 1
    repeats too often, the result is 1.
    """
    n = sources.count()
    target = entropy_share * math.log(max(n, 1))
    low, high = 0.0, 1.0
    share = F.col("share")
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / STEPS for k in range(STEPS)]
        sums = sources.agg(*(column for k, a in enumerate(tried) for column in (
            F.sum(F.pow(share, F.lit(a))).alias(f"z{k}"),
            F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias(f"l{k}"),
            F.max(F.pow(share, F.lit(a - 1))).alias(f"m{k}")))).first()
        met = [a for k, a in enumerate(tried) if sums[f"z{k}"]
               and math.log(sums[f"z{k}"]) - a * sums[f"l{k}"] / sums[f"z{k}"] <= target + 1e-12
               and repeats_at_share * sums[f"m{k}"] / sums[f"z{k}"] <= max_repeats]
        high = min(met, default=high)
        if high == low:
            break
        low = max(a for a in tried if a < high)
    return high


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def _block(place: str | Column = "place") -> Column:
    return F.pmod(place, F.col("n_blocks"))


def _turn(block: Column) -> Column:
    """A block's place in the permutation of the last pass."""
    return F.struct(F.xxhash64(F.lit(SEED), F.col("n_passes"), block).alias("turn"), block.alias("block"))


def plan_mix(rows: DataFrame, budget: float | None = None, **targets: float) -> DataFrame:
    """One row per source: its weight, its whole passes, and where its last pass ends.

    ``rows`` has ``of`` (the source), ``n_tokens`` and ``place``.  The budget is in tokens and
    defaults to all there are.  A null source is a source; one without tokens gets weight zero.
    """
    totals = staged(rows.groupBy("of").agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("n")),
                    "mix-sources")
    all_tokens = totals.agg(F.sum("tokens")).first()[0] or 0
    budget = float(all_tokens if budget is None else budget)
    shares = totals.filter("tokens > 0").withColumn("share", F.col("tokens") / F.lit(float(max(all_tokens, 1))))
    exponent = F.lit(find_exponent(shares, budget / max(all_tokens, 1), **targets))
    mass = shares.agg(F.sum(F.pow("share", exponent))).first()[0] or 1.0
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / max(all_tokens, 1), exponent) / mass).otherwise(0.0)
    quota = F.round(F.col("weight") * budget).cast("long")
    sources = staged(totals.withColumn("weight", weight).withColumn("quota", quota).select(
        F.col("of").alias("source"), "weight",
        F.coalesce(F.try_divide(F.col("quota") - F.col("quota") % F.greatest("tokens", F.lit(1)), "tokens"), F.lit(0))
        .cast("long").alias("n_passes"),
        (F.col("quota") % F.greatest("tokens", F.lit(1))).alias("rest"),
        F.ceil(F.sqrt("n")).alias("n_blocks")), "mix-weights")

    blocks = rows.join(sources, _same("of", "source")).groupBy(
        "source", "n_passes", "n_blocks", "rest", _block().alias("block")).agg(F.sum("n_tokens").alias("tokens"))
    in_turn = Window.partitionBy("source").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    crossing = blocks.withColumn("turn", _turn(F.col("block"))).withColumn("upto", F.sum("tokens").over(in_turn)).filter(
        (F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("tokens") < F.col("rest"))).select(
        F.col("source").alias("cut_source"), "turn", "n_blocks", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left"))
    inside = rows.join(crossing, _same("of", "cut_source") & (_block() == F.col("turn.block")))
    in_block = Window.partitionBy("cut_source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    cuts = inside.withColumn("upto", F.sum("n_tokens").over(in_block)).filter(
        F.col("upto") - F.col("n_tokens") < F.col("left")).groupBy("cut_source", "turn").agg(
        F.max("place").alias("last_place"))
    return staged(sources.join(cuts, _same("source", "cut_source"), "left").select(
        F.col("source").alias("mix_source"), "weight", "n_passes", "n_blocks", F.col("turn").alias("last_turn"),
        "last_place"), "mix-plan")


def drawn(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the ``weight`` of the source and the number of ``copies`` in the mix."""
    turn = _turn(_block())
    in_last = (turn < F.col("last_turn")) | ((turn == F.col("last_turn")) & (F.col("place") <= F.col("last_place")))
    return rows.join(plan, _same("of", "mix_source")).select(
        "row", "of", "n_tokens", "place", "weight", "n_blocks",
        (F.col("n_passes") + F.coalesce(in_last, F.lit(False)).cast("long")).alias("copies"))


def mix_weights(documents: DataFrame, budget: float | None = None, **targets: float) -> DataFrame:
    """``doc_id, source, n_tokens, weight, copies`` for every document.

    ``copies`` is how often the mix reads the document; 0 leaves it out.  A null or empty text has
    no tokens and follows its neighbours in the permutation.  Identical rows share a place in it.
    """
    rows = staged(counted(documents, ["doc_id"]), "mix-rows")
    return drawn(rows, plan_mix(rows, budget, **targets)).select(
        "row.doc_id", F.col("of").alias("source"), "n_tokens", "weight", "copies")


def mixed_documents(documents: DataFrame, budget: float | None = None, **targets: float) -> DataFrame:
    """The documents of the mix, one row per copy, with their columns and ``epoch`` and ``turn``.

    Reading by ``epoch`` and then ``turn`` gives each pass its own order of blocks.  The two names
    are lengthened if the documents have such columns.
    """
    narrow = staged(counted(documents, []).drop("row"), "mix-rows")
    plan = plan_mix(narrow, budget, **targets)
    copies = drawn(counted(documents, documents.columns), plan).filter("copies > 0").withColumn(
        "mix_epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    turn = F.xxhash64(F.lit(SEED), "mix_epoch", _block())
    return copies.select("row.*", F.col("mix_epoch").alias(free_name(documents, "epoch")),
                         turn.alias(free_name(documents, "turn")))
