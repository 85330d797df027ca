"""Finds credentials in texts: three fixed patterns, and random-looking strings by their entropy.

The entropy of a long string says little when a key sits between ordinary words, so it is taken
over a sliding window.  Each step updates the counts of one character that leaves the window and
one that enters.  Each alphabet has a limit of its own, which 99 in 100 random strings of one window
reach.  An allow list suppresses strings that only look random.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import free_name, let, text_of

#: Kind -> pattern, the group that must be long enough, and its least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

WINDOW = 20

#: Matches that are placed or replaced together; the work for a text of n matches is n times this.
BLOCK = 128
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"

#: Character class -> its alphabet and the least window entropy, in bits, of a secret.
CLASSES = {
    "entropy_hex": ("0123456789abcdefABCDEF", 2.9),
    "entropy_base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 3.34),
    "entropy_upper": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 3.4),
    "entropy_lower": ("abcdefghijklmnopqrstuvwxyz0123456789", 3.4),
    "entropy_base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-", 3.64),
}

#: The limit of strings that may be joined words: in one case with separators, or no digit beside a letter.
WORDS_LIMIT = 3.9
MIXED = r"[A-Za-z]\d|\d[A-Za-z]"
BOTH_CASES = "^(?=.*[a-z])(?=.*[A-Z])[^=]+$"

#: Strings that are no secrets: words joined by dashes or slashes, identifiers in UUID form,
#: numbers, and placeholders from documentation.  Repeated groups are possessive: any others are
#: matched by recursion, which a string of very many parts would exhaust.
ALLOWED = (
    r"^[A-Za-z]?[a-z]+(?:[-_/=+]++[A-Za-z]?+[a-z]*+)*+$",
    r"^[A-Z]+(?:[-_/=+]++[A-Z]*+)*+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9+/=_-]+$",
    r"(?i)example|placeholder|changeme|your[-_]?(key|token|secret)|abcdefghij|0123456789",
)

KINDS = (*PATTERNS, *CLASSES)


def _in_blocks(items: Column, size: int = BLOCK) -> Column:
    """An array, bound by ``let``, cut into arrays of ``size``.  Steps that copy what they have so far stay within one."""
    blocks = F.ceil(F.size(items) / size).cast("int")
    return F.when(F.size(items) > 0, F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.slice(items, i * size + 1, size))).otherwise(
        F.array(items))


def _starts(sizes: Column) -> Column:
    """Where each of several stretches begins if they follow each other."""
    return F.aggregate(sizes, F.array(F.lit(0)), lambda found, n: F.concat(found, F.array(F.element_at(found, -1) + n)))


def _placed(text: Column, pattern: str, group: int) -> Column:
    """``start``, ``end`` and ``value`` (the group) of each match, in code points."""
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    matched = F.filter(parts, lambda part: part["match"].isNotNull())  # the last gap has no match

    def length(part: Column) -> Column:
        return F.length(part["gap"]) + F.length(part["match"])

    def place(block: Column, start: Column) -> Column:
        return let(_starts(F.transform(block, length)), lambda starts: F.transform(block, lambda part, i: F.struct(
            (start + F.get(starts, i) + F.length(part["gap"])).alias("start"),
            (start + F.get(starts, i + 1)).alias("end"), part["value"].alias("value"))))

    def place_all(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, part: total + length(part)))
        return let(_starts(sizes), lambda starts: F.flatten(F.transform(blocks, lambda block, i: place(block, F.get(starts, i)))))

    return let(matched, lambda found: let(_in_blocks(found), place_all))


def window_entropy(token: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of any ``window`` characters in a row of a token.

    The token has at least ``window`` characters, all of the alphabet.
    """
    weight = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)))
    head = F.substring(token, 1, window)
    counts = F.array(*(F.lit(window) - F.length(F.replace(head, F.lit(c), F.lit(""))) for c in alphabet))
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)

    def slide(codes: Column, weight: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            gone, new = F.get(codes, at - window), F.get(codes, at)
            fewer, more = F.get(state["counts"], gone), F.get(state["counts"], new)
            total = (state["sum"] + F.get(weight, fewer - 1) - F.get(weight, fewer)
                     + F.get(weight, more + 1) - F.get(weight, more))
            return F.when(gone == new, state).otherwise(F.struct(
                F.transform(state["counts"], lambda n, k: n + (k == new).cast("int") - (k == gone).cast("int"))
                .alias("counts"), total.alias("sum"), F.least(state["least"], total).alias("least")))

        first = let(counts, lambda c: let(
            F.aggregate(c, F.lit(0.0), lambda total, n: total + F.get(weight, n)),
            lambda total: F.struct(c.alias("counts"), total.alias("sum"), total.alias("least"))))
        rest = F.when(F.length(token) > window, F.sequence(F.lit(window), F.length(token) - 1)).otherwise(
            F.array().cast("array<int>"))
        return math.log2(window) - F.aggregate(rest, first, step)["least"] / window

    return let(codes, lambda c: let(weight, lambda w: slide(c, w)))


def _random_kind(token: Column) -> Column:
    """The character class whose limit the token reaches, or null."""
    allowed = F.length(token) < WINDOW
    for pattern in ALLOWED:
        allowed |= token.rlike(pattern)
    (hex_kind, (hex_digits, hex_limit)), *single_case, (any_kind, (any_character, any_limit)) = CLASSES.items()
    kind, limit = F.lit(any_kind), F.when(token.rlike(BOTH_CASES), any_limit).otherwise(WORDS_LIMIT)
    for name, (alphabet, least) in reversed(single_case):
        inside = token.rlike(f"^[{alphabet}]+$")
        kind, limit = F.when(inside, name).otherwise(kind), F.when(inside, least).otherwise(limit)
    limit = F.when(token.rlike(MIXED), limit).otherwise(WORDS_LIMIT)
    return F.when(allowed, F.lit(None).cast("string")).when(
        token.rlike("^[0-9a-fA-F]+$"),
        F.when(window_entropy(token, hex_digits) >= hex_limit, hex_kind)).otherwise(
        F.when(window_entropy(token, any_character) >= limit, kind))


def _is_random(token: Column) -> Column:
    """The class of the value after the last ``=`` if that is random, else the whole token's, or null."""
    value = F.regexp_extract(token, "([^=]*)=*$", 1)
    kinds = F.transform(F.array_distinct(F.array(value, token)), _random_kind)
    return F.get(F.filter(kinds, lambda kind: kind.isNotNull()), F.lit(0))


def secret_spans(text: Column) -> Column:
    """All findings of a text that is not null, sorted by start and then kind.

    An array of ``start``, ``rank`` (the kind's place in ``KINDS``), ``end`` and ``kind``; places
    are code points, the end exclusive.  Findings of different kinds may overlap.
    """
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def span(found: Column, kind: Column | str, rank: Column) -> Column:
        return F.struct(found["start"].alias("start"), rank.alias("rank"), found["end"].alias("end"),
                        (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"))

    def of_pattern(rank: int, kind: str) -> Column:
        pattern, group, least = PATTERNS[kind]
        long_enough = F.filter(_placed(text, pattern, group), lambda m: F.length(m["value"]) >= least)
        return F.when(text.rlike(pattern), F.transform(
            long_enough, lambda m: span(m, kind, F.lit(rank)))).otherwise(none)

    groups = [of_pattern(rank, kind) for rank, kind in enumerate(PATTERNS)]
    random = F.transform(_placed(text, CANDIDATE, 0), lambda m: let(
        _is_random(m["value"]), lambda kind: span(m, kind, F.array_position(F.array(*map(F.lit, KINDS)), kind)
                                                  .cast("int") - 1)))
    groups.append(F.when(text.rlike(CANDIDATE), F.filter(random, lambda s: s["kind"].isNotNull())).otherwise(none))
    return F.sort_array(F.concat(*groups))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, keep: list[str], name: str = "secrets") -> DataFrame:
    """The columns ``keep`` of every document and its findings as the array ``name``.

    Null and empty texts have none; repeated rows are searched alike.
    """
    return documents.select(*(F.col(f"`{c}`") for c in keep), secret_spans(text_of()).alias(name))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every stretch that findings cover replaced by the mark.

    ``spans`` are sorted by start.  Each block of them rewrites only the part of the text up to its
    furthest end, and the parts are joined once.
    """
    def rewrite(part: Column, offset: Column, block: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            gap = F.substring(part, state["at"] - offset + 1, s["start"] - state["at"])
            return F.when(s["start"] >= state["at"], F.struct(
                s["end"].alias("at"), F.concat(state["out"], gap, F.lit(mark)).alias("out"))).otherwise(F.struct(
                    F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out")))

        return F.aggregate(block, F.struct(offset.alias("at"), F.lit("").alias("out")), step, lambda state: state["out"])

    def rewrite_all(blocks: Column) -> Column:
        reach = F.transform(blocks, lambda block: F.array_max(F.transform(block, lambda s: s["end"])))
        ends = F.aggregate(reach, F.array(F.lit(0)), lambda found, n: F.concat(found, F.array(F.greatest(F.element_at(found, -1), n))))
        return let(ends, lambda e: F.concat(F.array_join(F.transform(blocks, lambda block, i: let(
            F.substring(text, F.get(e, i) + 1, F.get(e, i + 1) - F.get(e, i)), lambda part: rewrite(part, F.get(e, i), block))), ""),
            F.substring(text, F.element_at(e, -1) + 1, F.length(text))))

    return F.when(F.size(spans) == 0, text).otherwise(let(_in_blocks(spans), rewrite_all))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """All documents with their secrets replaced; ``n_chars``, if there is one, follows the text."""
    found = free_name(documents, "secrets")
    rows = find_secrets(documents, documents.columns, found)
    changed = {"text": F.when(F.size(found) == 0, F.col("text")).otherwise(redact(F.col("text"), F.col(found)))}
    rows = rows.withColumns(changed)
    if "n_chars" in documents.columns:
        rows = rows.withColumn("n_chars", F.when(F.size(found) == 0, F.col("n_chars")).otherwise(
            F.length("text").cast(documents.schema["n_chars"].dataType)))
    return rows.select(*(F.col(f"`{c}`") for c in documents.columns))
