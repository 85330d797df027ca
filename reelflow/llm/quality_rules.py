"""Quality rules whose limits follow the corpus: thresholds from quantile sketches.

A fixed cutoff ("at most 10% symbols") fits one kind of text.  Here each language and source gets
its own limits: the quartiles of its documents, read from quantile sketches, plus a multiple of
the spread between them.  The sketches merge, so a source with few documents uses the sketch of
its whole language, and no document is read again for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import free_name, text_of
from reelflow.llm.textstats import text_statistics
from reelflow.sources.outputs import staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Measure -> least distance of its upper limit from the upper quartile.  The distance keeps a
#: source whose documents are all alike from rejecting one that hardly differs.
MEASURES = {"symbols_per_word": 0.1, "dup_line_share": 0.5, "repeat_share": 0.35, "chars_per_word": 2.0}


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0).cast("double")


def _measures(counts: Column) -> dict[str, Column]:
    return {
        "symbols_per_word": _ratio(counts["n_symbols"], counts["n_words"]),
        "dup_line_share": _ratio(counts["n_dup_lines"], counts["n_lines"]),
        "repeat_share": _ratio(counts["n_repeat_words"], counts["n_words"]),
        "chars_per_word": _ratio(counts["word_chars"], counts["n_words"]),
    }


def base_failed(counts: Column) -> Column:
    """Fixed floor under the adaptive limits: too few words, or over half of them repeated."""
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))


def adaptive_limits(measured: DataFrame, spread: float = 4.0, min_documents: int = 200) -> DataFrame:
    """One row per (lang, source) with the upper limit of each measure.

    ``measured`` has ``lang``, ``source`` and the measures.  A group of fewer than
    ``min_documents`` rows takes the limits of its language, from the merged sketches.
    """
    groups = staged(measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.kll_sketch_agg_double(name).alias(name) for name in MEASURES)), "quality-sketches")
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(
        *(F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in MEASURES))

    def limit(name: str, least: float) -> Column:
        sketch = F.when(F.col("n") >= min_documents, F.col(name)).otherwise(F.col(f"lang_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(F.lit(least), spread * (high - low))).alias(name)

    chosen = groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))
    return staged(chosen.select("lang", "source", *(limit(*m) for m in MEASURES.items())), "quality-limits")


def judge_quality(documents: DataFrame, keep: list[str], name: str = "quality", **limits) -> DataFrame:
    """The columns ``keep`` of every document and a struct ``name`` of counts and verdicts.

    The struct holds the counts of ``text_statistics``, ``base_failed`` and ``kept``: false for a
    document that fails the base rule or exceeds a limit of its language and source.  A null or
    empty text has no words and fails; null languages and sources are groups of their own;
    repeated rows are judged alike.  The limits come from all documents that pass the base rule.
    """
    source = documents.select(*(F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(keep)),
                              F.col("lang"), F.col("source"), text_statistics(text_of()).alias("counts"))
    rows = staged(source, "quality-counts")
    measures = _measures(F.col("counts"))
    limits_by_group = adaptive_limits(
        rows.filter(~base_failed(F.col("counts"))).select("lang", "source", *(c.alias(m) for m, c in measures.items())),
        **limits).select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"),
                         F.struct(*MEASURES).alias("limits"))
    joined = rows.join(limits_by_group, F.col("lang").eqNullSafe(F.col("limit_lang"))
                       & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    failed = base_failed(F.col("counts"))
    within = F.lit(True)
    for measure, value in measures.items():
        within &= value <= F.col("limits")[measure]
    verdict = F.struct("counts.*", failed.alias("base_failed"),
                       (~failed & F.coalesce(within, F.lit(True))).alias("kept"))
    return joined.select(*(F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)), verdict.alias(name))


def drop_low_quality(documents: DataFrame, **limits) -> DataFrame:
    """The documents that the rules keep, with their columns unchanged."""
    verdict = free_name(documents, "quality")
    judged = judge_quality(documents, documents.columns, verdict, **limits)
    return judged.filter(F.col(verdict)["kept"]).drop(verdict)
