"""Word, symbol and repetition counts of a text, computed by Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelflow.llm.common import SPACES, let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 3


def repeated_words(found: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more in the text.

    Each window becomes one long: its hash above, its position in the low bits.  Sorted, equal
    windows are neighbours, and neighbours of equal hash are compared word by word; the covered words
    are then counted along the sorted positions.
    ``found`` is used many times, so bind it with ``let``.
    """
    count = F.size(found)

    def windows(unit: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), count - WINDOW), lambda i: (
            F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)).bitwiseAND(F.lit(2**63 - 1) - unit + 1) + i))

    def repeated(keys: Column, unit: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            i, j = (key.bitwiseAND(unit - 1).cast("int") for key in (a, b))
            equal = a.bitwiseXOR(b) < unit
            for k in range(WINDOW):
                equal &= F.get(found, i + k) == F.get(found, j + k)
            return equal

        return F.filter(keys, lambda key, k: same(key, F.get(keys, k + 1)) | same(key, F.get(keys, k - 1)))

    def covered(positions: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
        return F.aggregate(positions, start, lambda state, at: F.struct(
            (at + WINDOW).alias("end"),
            (state["words"] + at + WINDOW - F.greatest(at, state["end"])).alias("words")),
            lambda state: state["words"])

    def total(unit: Column) -> Column:
        return covered(F.sort_array(F.transform(
            let(F.sort_array(windows(unit)), lambda keys: repeated(keys, unit)),
            lambda key: key.bitwiseAND(unit - 1))))

    power_over_count = F.pow(F.lit(2.0), F.length(F.bin(count))).cast("long")
    return F.when(count <= WINDOW, F.lit(0).cast("long")).otherwise(let(power_over_count, total))


def text_statistics(text: Column) -> Column:
    """A struct of counts of a text that is not null.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_lines``, the lines that hold a word; ``n_dup_lines``, those equal to an
    earlier one; ``n_repeat_words``, the words in repeated 3-word windows.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    by_words = let(words(text), lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        repeated_words(found).alias("n_repeat_words")))
    by_lines = let(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    return let(F.struct(by_words.alias("w"), by_lines.alias("l")), lambda s: F.struct(
        s["w"]["n_words"].alias("n_words"),
        s["w"]["word_chars"].alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        s["l"]["n_lines"].alias("n_lines"),
        s["l"]["n_dup_lines"].alias("n_dup_lines"),
        s["w"]["n_repeat_words"].alias("n_repeat_words")))
