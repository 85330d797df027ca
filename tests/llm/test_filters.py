"""Quality rules, secret scans, surrogates and URL filters against plain Python versions."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reelflow.llm import decontaminate, pii, quality_rules, secrets, url_filters
from reelflow.llm.textstats import text_statistics

TEXTS = ["", None, " \n\t ", "one", "a b c", "a b c a b c", "a b a b a b a", "x\nx\n\nx y\n x\ny#$", "é ü\u00a0ß <b>|",
         "to be or not to be or not to go\nto be", "\x0b\x0ca\rb"]


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_text_statistics_match_a_plain_count(spark):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    rows = frame.select("id", text_statistics(F.coalesce("text", F.lit(""))).alias("s")).collect()
    assert {r["id"]: tuple(r["s"]) for r in rows} == {i: counts(t) for i, t in enumerate(TEXTS)}


def test_windows_of_equal_hash_are_told_apart(spark, monkeypatch):
    hashed = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: hashed(*columns) * 0)  # every window gets the same hash
    frame = spark.createDataFrame([("a b c d e f g h",)], "text string")
    assert frame.select(text_statistics(F.col("text")).alias("s")).first()["s"]["n_repeat_words"] == 0


def test_quality_limits_follow_the_source(spark):
    clean = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "en", "prose") for i in range(40)]
    code = [(100 + i, " ".join(f"v{i}x{k}=$" for k in range(60)), "en", "code") for i in range(40)]
    junk = [(900, " ".join(f"q{k}=$" for k in range(60)), "en", "prose")]
    frame = spark.createDataFrame(clean + code + junk, "doc_id int, text string, lang string, source string")
    kept = quality_rules.judge_quality(frame, ["doc_id"], min_documents=10).filter("quality.kept")
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in clean + code}


def test_quality_rules_take_odd_rows(odd_documents, no_documents):
    kept = quality_rules.drop_low_quality(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "1", "None"]
    assert quality_rules.drop_low_quality(no_documents).isEmpty()


# made-up credentials
SECRETS = [None, "", "nothing to see", "token = abcdef, secret=token:abcdefgh and PASSWD: 'x1'",
           "é api-key=qwerty12 AKIA" + "Z" * 16 + " AKIAAKIA deadbeef" * 2, "0123abcd" * 5 + "g", "api_key=" + "a" * 30]


def base_spans(text):
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(secrets.PATTERNS.items()):
        for m in re.finditer(pattern, text or "", re.A):
            if len(m[group]) >= least:
                found.append((m.start(), rank, m.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_secret_patterns_match_a_plain_search(spark):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(SECRETS)], "id int, text string")
    rows = secrets.find_secrets(frame, ["id"]).collect()
    got = {r["id"]: [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["secrets"] if s["rank"] < 3] for r in rows}
    assert got == {i: base_spans(t) for i, t in enumerate(SECRETS)}


def redacted(text, spans):
    covered = {i for s in spans for i in range(s["start"], s["end"])}
    starts, end = set(), 0
    for s in spans:
        if s["start"] >= end:
            starts.add(s["start"])
        end = max(end, s["end"])
    return "".join(("[SECRET]" if i in starts else "") + ("" if i in covered else c) for i, c in enumerate(text))


def test_texts_of_very_many_secrets(spark):
    # made-up keys; the second text has twice as many matches
    texts = {n: "".join(f"é token={i:06d}x api_key='q{i}w{i}e' " for i in range(n)) for n in (6000, 12000)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found = {r["doc_id"]: r["secrets"] for r in secrets.find_secrets(frame, ["doc_id"]).collect()}
    for n, text in texts.items():
        assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in found[n] if s["rank"] < 3] == base_spans(text)
    assert {r["doc_id"]: r["text"] for r in secrets.redact_secrets(frame).collect()} == {
        n: redacted(text, found[n]) for n, text in texts.items()}


def test_repetitive_texts_exhaust_no_stack(spark):
    frame = spark.createDataFrame([(1, "a-b-" * 250_000), (2, "x@" + "a." * 500_000 + "com"), (3, "A_B=" * 250_000)], "doc_id int, text string")
    assert {r["doc_id"]: len(r["secrets"]) for r in secrets.find_secrets(frame, ["doc_id"]).collect()} == {1: 0, 2: 0, 3: 0}
    assert {r["doc_id"]: r["n_entities"] for r in pii.replace_entities(frame, "key").collect()} == {1: 0, 2: 1, 3: 0}


def test_window_entropy_matches_a_plain_sum(spark):
    import math
    tokens = ["a" * 20, "0123456789abcdef0123", "deadbeefdeadbeefdeadbeef00112233445566", "ab" * 40]

    def entropy(token):
        parts = [Counter(token[i:i + 20]).values() for i in range(len(token) - 19)]
        return max(-sum(n / 20 * math.log2(n / 20) for n in part) for part in parts)

    frame = spark.createDataFrame([(t,) for t in tokens], "t string")
    alphabet = secrets.CLASSES["entropy_hex"][0]
    for row in frame.select("t", secrets.window_entropy(F.col("t"), alphabet).alias("h")).collect():
        assert abs(row["h"] - entropy(row["t"])) < 1e-9


def test_random_strings_are_redacted_and_allowed_ones_stay(spark):
    random, words = "x8Kq2LmZ7vTn4RbY9wPc3HdJ", "the-quick-brown-fox-jumps-over"  # made up
    frame = spark.createDataFrame([(f"see {random} and {words}", 5)], "text string, n_chars int")
    row = secrets.redact_secrets(frame).first()
    assert row["text"] == f"see [SECRET] and {words}" and row["n_chars"] == len(row["text"])


def test_random_strings_of_every_alphabet_are_found(spark):
    import random
    import string
    draw = random.Random(5)  # made-up keys
    alphabets = {"mixed": (string.ascii_letters + string.digits, 20), "upper": (string.ascii_uppercase + string.digits, 32),
                 "base32": (string.ascii_uppercase + "234567", 32), "lower": (string.ascii_lowercase + string.digits, 20)}
    rows = [(name, "".join(draw.choices(letters, k=n))) for name, (letters, n) in alphabets.items() for _ in range(300)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "name string, text string"), ["name"])
    missed = {r["name"]: r["n"] for r in found.groupBy("name").agg(F.count_if(F.size("secrets") == 0).alias("n")).collect()}
    assert all(n <= 15 for n in missed.values()), missed


def test_the_allow_list_looks_at_the_value(spark):
    texts = ["EXAMPLE_APP_KEY=x8Kq2LmZ7vTn4RbY9wPc3HdJ", "APP_KEY=example-x8Kq2LmZ7vTn4RbY9", "x8Kq2LmZ7vTn4RbY9wPc3HdJ=name",
             "how-to-build-a-house-in-2024"]  # made up
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: any(s["kind"].startswith("entropy") for s in r["secrets"])
             for r in secrets.find_secrets(frame, ["doc_id"]).collect()}
    assert found == {0: True, 1: False, 2: True, 3: False}


def test_redaction_takes_odd_rows(odd_documents, no_documents):
    assert sorted(map(repr, secrets.redact_secrets(odd_documents).collect())) == sorted(map(repr, odd_documents.collect()))
    assert secrets.redact_secrets(no_documents).isEmpty()


def test_surrogates_are_consistent_distinct_and_alike(spark):
    # invented people and addresses
    texts = ["Mr. John Smith wrote to jo.smith@mail.test", "Then Mr. John Smith called +1 (555) 123-4567.",
             "Mrs Jane Doe, 10.1.2.3", None, "", "Frau without data 7"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    new = {r["doc_id"]: r for r in pii.replace_entities(frame, "key").collect()}
    name = re.match(r"(Mr\. \w+ \w+) wrote to \S+@example\.\w+$", new[0]["text"])[1]
    assert name != "Mr. John Smith" and new[1]["text"].startswith(f"Then {name} called +1 (")
    assert re.fullmatch(r"Mrs \w+ \w+, \d+\.\d+\.\d+\.\d+", new[2]["text"]) and "Jane" not in new[2]["text"]
    assert [new[i]["text"] for i in (3, 4, 5)] == texts[3:] and new[5]["n_entities"] == 0


def test_phone_numbers_and_titles_are_found_in_all_forms(spark):
    # invented numbers and people
    phones = ["+14155550123", "+49 30 1234567", "(415) 555-0123", "415-555-0123", "+1 (415) 555-0123", "+33 1 23 45 67 89",
              "+49 (0)30 1234567", "030 1234567", "020 7946 0958", "06 12 34 56 78", "0171/1234567"]
    names = ["Dr. Smith", "Prof. Jane Smith", "Herr Dr. Smith", "Sir John Smith"]
    others = ["on 01/02/2024 12:30", "2024-01-02 10:11", "0.1234567", "1234567890", "+5 and 3"]
    texts = [f"see {t}, ok" for t in phones + names] + others
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    new = {r["doc_id"]: r for r in pii.replace_entities(frame, "key").collect()}
    for i, text in enumerate(texts[:len(phones)]):
        assert new[i]["n_entities"] == 1 and new[i]["text"] != text, text
        assert re.sub(r"\d", "0", new[i]["text"]) == re.sub(r"\d", "0", text)
    for i in range(len(phones), len(phones + names)):
        assert new[i]["n_entities"] == 1 and "Smith" not in new[i]["text"], texts[i]
    assert [new[i]["text"] for i in range(len(phones + names), len(texts))] == others


def test_one_person_or_address_keeps_one_surrogate(spark):
    # invented people, addresses and numbers
    texts = ["Mr. John Smith, Mr. Smith, Mr Smith, Dr. John Smith, Mr. Smith's", "Mr. Paul Smith",
             "jo@mail.test, Jo@Mail.test", "+1 (415) 555-0123, +14155550123"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    new = {r["doc_id"]: r["text"] for r in pii.replace_entities(frame, "key").collect()}
    first, family = re.match(r"Mr\. (\w+) (\w+),", new[0]).groups()
    assert new[0] == texts[0].replace("John", first).replace("Smith", family) and family != "Smith"
    assert new[1].endswith(f" {family}") and first not in new[1]
    one, other = new[2].split(", ")
    assert one == other != "jo@mail.test"
    one, other = new[3].split(", ")
    assert re.sub(r"[^+\d]", "", one) == other != "+14155550123"


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    monkeypatch.setattr(pii, "surrogate", lambda kind, value, key, attempt: F.when(
        attempt == 0, F.lit("same")).otherwise(F.concat(F.lit("new "), value)))
    entities = spark.createDataFrame([("ip", str(i)) for i in range(5)], "kind string, value string")
    found = [r["surrogate"] for r in pii.assign_surrogates(entities, "key").collect()]
    assert sorted(found) == ["new 1", "new 2", "new 3", "new 4", "same"]


def test_the_supply_of_surrogates_does_not_run_out(spark, monkeypatch):
    monkeypatch.setattr(pii, "SYLLABLES", ["ba"] * 15 + ["den"])  # few names at first
    entities = spark.range(300).select(F.lit("family").alias("kind"), F.concat(F.lit("x"), "id").alias("value"))
    drawn = [entities.select(F.countDistinct(pii.surrogate(F.col("kind"), F.col("value"), "key", F.lit(n)))).first()[0]
             for n in (0, 40)]
    assert drawn[0] <= 32 and drawn[1] > 200
    phones = spark.range(10).select(F.lit("phone").alias("kind"), F.lit("+14155550123").alias("value"), "id")
    lengths = phones.select(F.length(pii.surrogate(F.col("kind"), F.col("value"), "key", F.col("id").cast("int"))).alias("n"))
    assert [r["n"] for r in lengths.collect()] == [12] * 4 + list(range(13, 19))


def test_surrogates_take_odd_rows(odd_documents, no_documents):
    assert pii.replace_entities(odd_documents, "key").count() == odd_documents.count()
    assert pii.replace_entities(no_documents, "key").isEmpty()


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.xxhash64("id").alias("key"))
    listed = spark.range(0, 20_000, 7).select(F.xxhash64("id").alias("key"))
    keys = universe.toPandas()["key"].to_numpy().view("uint64")
    for most, parts in ((5000, 1), (1000, 3)):
        cascades = list(url_filters.build_cascades(universe, listed, most))
        assert len(cascades) == parts and len(cascades[0].levels) > 1
        assert sum(c.contains(keys).astype(int) for c in cascades).tolist() == [int(i % 7 == 0) for i in range(20_000)]


def test_url_rules(spark):
    urls = {"http://A.Site.org/x": ("site.org/", "allow"), "http://site.org/ads/1?q": ("site.org/ads", "block"),
            "https://bad.example": (None, "block"), "x://m.bad.example/p": (None, "block"), "site.org/": (None, "allow"),
            "http://notsite.org/": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    frame = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    judged = url_filters.judge_urls(frame, ["site.org/"], ["site.org/ads"], ["bad.example"]).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in judged} == dict(enumerate(urls.values()))
    hosts = spark.createDataFrame([("bad.example",), ("bad.example",), (None,), ("unseen.test",)], "name string")
    assert sorted(url_filters.judge_urls(frame, ["site.org/"], ["site.org/ads"], hosts, most=1).collect()) == sorted(judged)
    assert url_filters.judge_urls(frame.limit(0), ["a/"], [], []).isEmpty()


def test_leaks_equal_those_of_a_plain_search(spark):
    # made-up words, pasted together from the items and from noise
    draw = random.Random(4)
    items = [[f"i{k}x{j}" for j in range(n)] for k, n in enumerate([1, 2, 3, 3, 4, 5, 7, 8, 9, 12, 20, 20])]
    texts = [list(item) for item in items] + [["then", *item] for item in items]
    for _ in range(300):
        text = []
        for item in draw.sample(items, 3):
            start = draw.randrange(len(item))
            text += item[start if draw.random() < 0.5 else 0:start + draw.randrange(1, 20)] + ["noise"] * draw.randrange(2)
        texts.append(text)

    def holds(text: list[str], item: list[str]) -> bool:
        if len(item) < 4:
            return text == item
        size = min(8, len(item))
        there = {tuple(text[i:i + size]) for i in range(len(text) - size + 1)}
        wanted = [tuple(item[i:i + size]) for i in range(len(item) - size + 1)]
        return 2 * sum(w in there for w in wanted) >= len(wanted)

    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaked_documents(documents, benchmark).collect()}
    assert found == {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if holds(text, item)}




def test_no_real_name_is_a_surrogate(spark):
    # made-up people who bear every built-in first name
    names = [(title, name) for gender, title in (("female", "Mrs."), ("male", "Mr.")) for name in pii.FIRST_NAMES[gender]]
    frame = spark.createDataFrame([(i, f"{title} {name} Kowalski") for i, (title, name) in enumerate(names)], "doc_id int, text string")
    texts = [r["text"] for r in pii.replace_entities(frame, "corpus").collect()]
    written = [re.split(" ", text)[1] for text in texts]
    assert len(set(written)) == 32 and not {w.lower() for w in written} & {name.lower() for _, name in names}
    assert len({text.rsplit(" ", 1)[1] for text in texts}) == 1 and "Kowalski" not in texts[0]
