"""Replaces personal data by surrogates that read alike, the same one wherever an entity recurs.

An e-mail address becomes another address, a phone number another number of the same form, a name
another name of the same gender and script.  First and family names have surrogates of their own,
whatever title stands before them; the case of addresses and the grouping of numbers do not matter.
A surrogate is drawn from a keyed digest of the entity, so documents agree on it without looking at
each other.  Draws can collide: a table of all
entities finds those that share a surrogate, or whose surrogate is itself an entity of the corpus,
and draws again until all differ.

Phone numbers are found with a country code, and in national form if they are grouped: with an area
code in parentheses or a leading 0, or as 3-3-4 digits.  Names are found after a title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import free_name, let, text_of
from reelflow.sources.outputs import staged

_LOCAL = r"[\p{L}\p{N}._%+-]"
_WORD = r"\p{Lu}[\p{L}'-]+"
FEMALE = "Mrs|Ms|Miss|Mme|Mlle|Frau|Sra|Srta|Señora|Señorita|Madame|Mademoiselle|Signora|Lady|Dame|Госпожа"
MALE = "Mr|Mister|Herrn?|Sr|Señor|Monsieur|Signor|Sir|Lord|Господин"
NEUTRAL = "Dr|Dra|Doctor|Doktor|Docteur|Prof|Professor|Professeur|Rev|Reverend|Доктор|Профессор"
TITLES = rf"(?:{FEMALE}|{MALE}|{NEUTRAL})\.? "

#: What stays of a phone number: its country code, or the 0 before an area code.
PHONE_START = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|\(?0)"
_PHONES = (
    r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}",
    r"\+\d(?:[ .()/-]{0,2}\d){6,14}",
    r"\(\d{2,5}\) ?\d{3,4}[ -]?\d{3,5}",
    r"[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}",
    # no date, and 9 to 12 digits in all
    r"(?!\d\d?[ /-]\d\d?[ /-]\d{4})(?=(?:[ /-]?\d){9,12}(?![ /-]?\d))0\d{1,4}(?:[ /-]\d{2,8}){1,4}",
)

#: Type -> pattern.  A text is searched for all of them at once, the leftmost match first.
ENTITIES = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++@(?:[\p{{L}}\p{{N}}-]++\.(?=[\p{{L}}\p{{N}}-]))++\p{{L}}{{2,}}",
    "phone": rf"(?<![\p{{L}}\d]|\d[.-])(?:{'|'.join(_PHONES)})(?!\d)",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "card": r"(?<!\d)(?:\d{4}[ -]?){3}\d{4}(?!\d)",
    **{kind: rf"(?<!\p{{L}})(?:{titles})\.? (?:{TITLES})*{_WORD}(?: {_WORD})?"
       for kind, titles in (("female", FEMALE), ("male", MALE), ("person", NEUTRAL))},
}
ANY = "|".join(f"(?:{pattern})" for pattern in ENTITIES.values())

#: Every match holds one of these; few texts do, and it is quick to tell.
HINT = rf"[@\d]|{FEMALE}|{MALE}|{NEUTRAL}"

#: First names by gender, and syllables of family names; Cyrillic ones are spelt from these.
FIRST_NAMES = {
    "female": ["Anna", "Berta", "Clara", "Diana", "Elena", "Flora", "Greta", "Irma", "Karla", "Lena", "Maria",
               "Nora", "Olga", "Petra", "Rosa", "Vera"],
    "male": ["Anton", "Bruno", "Conrad", "David", "Emil", "Felix", "Gustav", "Igor", "Karl", "Leon", "Martin",
             "Norbert", "Oskar", "Peter", "Robert", "Viktor"],
}
SYLLABLES = ["ba", "den", "fel", "gor", "ka", "lin", "mar", "nov", "or", "pel", "ran", "sel", "tor", "ul", "ver", "zan"]
LATIN, CYRILLIC = "abcdefgiklmnoprstuvxzABCDEFGIKLMNOPRSTUVXZ", "абкдефгиклмнопрстувкзАБКДЕФГИКЛМНОПРСТУВКЗ"


def entity_type(value: Column) -> Column:
    """Which of the patterns a match came from."""
    found = F.lit(None).cast("string")
    for name, pattern in reversed(ENTITIES.items()):
        found = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(found)
    return found


def _reshaped(value: Column, digest: Column, keep: int = 0) -> Column:
    """The value with its digits and letters, after the first ``keep`` characters, drawn anew."""
    def draw(c: Column, i: Column) -> Column:
        code = F.conv(F.substring(digest, (i * 3) % 60 + 1, F.lit(3)), 16, 10).cast("int") + i
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), code % 26 + 1, F.lit(1))
        return F.when(i < keep, c).when(c.rlike(r"^\d$"), (code % 10).cast("string")).when(
            c.rlike(r"^\p{Lu}$"), F.upper(letter)).when(c.rlike(r"^\p{L}$"), letter).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), draw), "")


def _syllables(digest: Column, at: int, n: Column) -> Column:
    """``n`` syllables by the digits of the digest from ``at`` on."""
    return F.array_join(F.transform(F.slice(F.split(digest, ""), F.lit(at), n), lambda c: F.get(
        F.array(*map(F.lit, SYLLABLES)), F.conv(c, 16, 10).cast("int"))), "")


def surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """What stands for an entity; each attempt draws anew, from a larger supply.

    Names and addresses grow with each attempt.  Numbers keep their length for four attempts and grow
    then; IP addresses become those of version 6.
    """
    more_digits = F.translate(F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), value, attempt), 256), F.lit(1),
                                          F.greatest(attempt - 3, F.lit(0))), "abcdef", "012345")

    def drawn(digest: Column) -> Column:
        parts = F.split(value, "@")
        email = F.concat(_reshaped(F.get(parts, F.lit(0)), digest), F.lit("."), F.substring(digest, F.lit(50), attempt + 8), F.lit("@example."),
                         F.get(F.array(*map(F.lit, ("com", "net", "org"))), F.length(value) % 3))
        octet = [F.conv(F.substring(digest, at, 2), 16, 10) for at in (1, 3, 5, 7)]
        family = _syllables(digest, 2, attempt + 5)
        return F.when(kind == "email", email).when(kind == "phone", let(
            F.length(F.regexp_extract(value, PHONE_START, 0)), lambda n: F.concat(_reshaped(value, digest, n), more_digits))).when(
            kind == "ip", F.when(attempt > 3, F.concat_ws(
                ":", F.lit("2001:db8"), *(F.substring(digest, at, 4) for at in range(1, 25, 4)))).otherwise(
                F.concat_ws(".", *octet))).when(kind == "card", F.concat(_reshaped(value, digest), more_digits)).when(
            kind == "first", F.concat(F.substring(digest, 1, 1), _syllables(digest, 2, 2 * attempt))).otherwise(
            F.when(value.rlike(r"\p{IsCyrillic}"), F.translate(family, LATIN, CYRILLIC)).otherwise(family))

    return let(F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt), 256), drawn)


def _parts(kind: Column, value: Column) -> Column:
    """The entities of a match in the form that is compared, and what stands around each.

    A name has one or two, ``first`` and ``family``; anything else is one.
    """
    def part(kind: Column, normal: Column, gender: Column, before: Column, after: Column) -> Column:
        return F.struct(kind.alias("kind"), normal.alias("value"), gender.alias("gender"), before.alias("before"),
                        after.alias("after"), value.alias("form"))

    none, no_gender = F.lit(""), F.lit(None).cast("string")
    title = F.regexp_extract(value, f"^(?:{TITLES})+", 0)
    gender = F.when(kind != "person", kind)
    name = F.substring(value, F.length(title) + 1, F.length(value))
    first, family, ending = (F.regexp_extract(name, r"^(?:(\S+) )?(\S+?)((?:'s|['-]+)?)$", n) for n in (1, 2, 3))
    person = F.when(first == "", F.array(part(F.lit("family"), F.lower(family), no_gender, title, ending))).otherwise(F.array(
        part(F.lit("first"), F.lower(first), gender, title, F.lit(" ")),
        part(F.lit("family"), F.lower(family), no_gender, none, ending)))
    normal = F.when(kind == "email", F.lower(value)).when(
        kind.isin("phone", "card"), F.regexp_replace(value, r"[^+\d]", "")).otherwise(value)
    return F.when(kind.isin("female", "male", "person"), person).otherwise(
        F.array(part(kind, normal, no_gender, none, none)))


def _written(kind: Column, surrogate: Column, form: Column, gender: Column) -> Column:
    """A surrogate as it stands in the text: numbers grouped like ``form``, first names by gender."""
    def so_far(i: Column) -> Column:
        return F.length(F.regexp_replace(F.substring(form, F.lit(1), i), r"[^+\d]", ""))

    number = F.concat(F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(
        c.rlike(r"[+\d]"), F.substring(surrogate, so_far(i + 1), F.lit(1))).otherwise(c)), ""),
        F.substring(surrogate, so_far(F.length(form)) + 1, F.length(surrogate)))
    first = F.when(gender == "female", _first_name(surrogate, "female")).otherwise(_first_name(surrogate, "male"))
    return F.when(kind.isin("phone", "card"), number).when(kind == "first", F.when(
        form.rlike(r"\p{IsCyrillic}"), F.translate(first, LATIN, CYRILLIC)).otherwise(first)).when(
        kind == "family", F.initcap(surrogate)).otherwise(surrogate)


def _first_name(code: Column, gender: str) -> Column:
    """The first name that a code stands for."""
    names = F.array(*map(F.lit, FIRST_NAMES[gender]))
    return F.concat(F.get(names, F.conv(F.substring(code, 1, 1), 16, 10).cast("int")), F.substring(code, F.lit(2), F.length(code)))


def _forms(kind: Column, surrogate: Column) -> Column:
    """Every form in which a surrogate may stand in a text, in lower case."""
    names = [_first_name(surrogate, gender) for gender in FIRST_NAMES]
    return F.when(kind == "first", F.array(*(F.lower(form) for name in names for form in (
        name, F.translate(name, LATIN, CYRILLIC))))).otherwise(F.array(F.lower(surrogate)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate`` for distinct entities (``kind``, ``value``), all surrogates distinct.

    Of entities that drew the same surrogate, the smallest keeps it; the others, and any whose
    surrogate is a real entity, draw again.  Only they take part in the next round.
    """
    real = entities.select(F.lower("value").alias("form"))
    settled, open_, attempt = None, entities, 0
    while True:
        drawn = staged(open_.select("kind", "value", surrogate(
            F.col("kind"), F.col("value"), key, F.lit(attempt)).alias("surrogate")), "surrogates")
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("first")).select(
            "first.kind", "first.value", "surrogate")
        if settled is not None:
            first = first.join(settled.select("surrogate"), "surrogate", "left_anti")
        real_ones = first.select("surrogate", F.explode(_forms(F.col("kind"), F.col("surrogate"))).alias("form")).join(
            real, "form", "left_semi")
        good = first.join(real_ones.select("surrogate"), "surrogate", "left_anti").select("kind", "value", "surrogate")
        settled = staged(good if settled is None else settled.union(good), "surrogates")
        open_ = drawn.join(settled.select("kind", "value"), ["kind", "value"], "left_anti").select("kind", "value")
        attempt += 1
        if open_.isEmpty():
            return settled


def replace_entities(documents: DataFrame, key: str, name: str = "n_entities") -> DataFrame:
    """All documents with surrogates in their texts, and the number of replacements as ``name``.

    A first name after a title for either gender takes the gender it has elsewhere.  A null or empty text stays as it is, with none.
    Repeated rows change alike.  ``n_chars``, if there is one, follows the text.
    """
    name, text_key, found = (free_name(documents, n) for n in (name, "text_key", "surrogates_found"))
    hinted = text_of().rlike(HINT)
    plain = documents.filter(~hinted).withColumn(name, F.lit(0))
    touched = documents.filter(hinted).withColumn(text_key, F.md5("text"))
    matches = staged(touched.select(F.col(text_key).alias("text_key"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("m"))
                     .groupBy("text_key").agg(F.first("m").alias("m"))
                     .select("text_key", F.posexplode("m").alias("at", "value")).withColumn(
        "kind", entity_type(F.col("value"))), "entities")
    parts = matches.select("text_key", "at", F.posexplode(_parts(F.col("kind"), F.col("value"))).alias("part", "p")).select(
        "text_key", "at", "part", "p.*")
    entities = staged(parts.groupBy("kind", "value").agg(F.min("gender").alias("usual")), "distinct-entities")
    surrogates = assign_surrogates(entities.select("kind", "value"), key).join(entities, ["kind", "value"])
    written = F.concat("before", _written(F.col("kind"), F.col("surrogate"), F.col("form"), F.coalesce("gender", "usual")), "after")
    by_match = parts.join(surrogates, ["kind", "value"]).groupBy("text_key", "at").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("part", written.alias("written")))), lambda s: s["written"]), "").alias("surrogate"))
    by_text = by_match.groupBy(F.col("text_key").alias(text_key)).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "surrogate"))), lambda s: s["surrogate"]).alias(found))
    gaps = F.split("text", ANY)
    new_text = F.array_join(F.flatten(F.transform(F.arrays_zip(gaps.alias("gap"), F.col(found).alias("new")), lambda p: F.array(
        p["gap"], F.coalesce(p["new"], F.lit(""))))), "")
    any_found = F.col(found).isNotNull()
    changed = touched.join(by_text, text_key, "left").withColumns({
        "text": F.when(any_found, new_text).otherwise(F.col("text")),
        name: F.when(any_found, F.size(found)).otherwise(0)})
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.when(any_found, F.length("text").cast(
            documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    columns = [F.col(f"`{c}`") for c in [*documents.columns, name]]
    return plain.select(*columns).union(changed.select(*columns))
