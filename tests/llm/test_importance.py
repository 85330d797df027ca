"""Importance resampling against a plain Python version that builds every run as a string."""

import hashlib
import math
import re
import zlib
from collections import Counter

from reelflow.llm import importance

TEXTS = ["The CAT sat on the mat, the cat sat!", "", None, "x", "é1 Ünï-code ß z\x85q 42", "a  b\tc\nd_e",
         "w" * 5000 + " " + "v" * 40 + " end", *(" ".join(f"w{i * k % 17}" for k in range(25)) for i in range(60))]


def plain_features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    grams = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10000 for g in grams]


def plain_resample(rows, target, percent):
    s = Counter(b for _, text in rows for b in plain_features(text)[1])
    t = Counter(b for text in target for b in plain_features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
    out, eligible = {}, []
    for doc, text in rows:
        n_words, buckets = plain_features(text)
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(buckets), weight, score, None]
        if n_words >= 20:
            eligible.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(eligible)[:percent * len(eligible) // 100], 1):
        out[doc][3] = rank
    return out


def test_resampling_matches_the_plain_version(spark):
    rows = list(enumerate(TEXTS))
    target = ["the cat sat on a mat", "w3 w6 w9 w12", None]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 40):
        got = importance.resample(frame, wanted, percent).collect()
        assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == plain_resample(
            rows, target, percent)


def test_blocks_do_not_matter(monkeypatch):
    import pandas as pd
    texts = pd.Series([t or "" for t in TEXTS])
    whole = [(n, sorted(b)) for n, b in importance.features(texts)]
    monkeypatch.setattr(importance, "BLOCK_BYTES", 50)
    assert whole == [(n, sorted(b)) for n, b in importance.features(texts)] == [
        (n, sorted(b)) for n, b in map(plain_features, TEXTS)]


def test_resampling_takes_odd_rows(odd_documents, no_documents):
    got = importance.resample(odd_documents, no_documents).collect()
    assert len(got) == 7 and all(r["weight"] == 0 for r in got if r["n_features"] == 0)
    assert importance.resample(no_documents, odd_documents).isEmpty()
