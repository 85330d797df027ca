"""Near duplicates, decontamination, mixing, token counts, classifiers and the pipeline."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelflow.llm import decontaminate, labelled, mixing, quality_model, simhash, tokencounts, toxicity
from reelflow.operators.components import connected_components
from tests.conftest import data_root


def grouped(nodes, linked):
    """Smallest reachable node of each, by plain search."""
    out = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in out:
                out[node] = start
                stack += [n for n in nodes if n not in out and linked(node, n)]
    return out


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3), (200, 150)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 120)}, 150: 150, 200: 150}


@pytest.mark.parametrize("crowded", [2, 64])
def test_near_links_lose_no_pair(spark, crowded):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(30)}
    for value in list(values)[:12]:
        values |= {value ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(8)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    frame = spark.createDataFrame([(v,) for v in signed], "fp long")
    links = simhash.near_links(frame, crowded=crowded)
    found = {v: v for v in signed} | {r["node"]: r["component"] for r in connected_components(links).collect()}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    assert found == grouped(signed, near)


def test_thresholds_sum_to_the_principle():
    cost, chosen = simhash.allocate([[0, 5, 9, 20], [0, 1, 2, 30]], 2)
    assert sum(chosen) == 1 and cost == 7


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    rows = simhash.simhash_components(odd_documents).collect()
    assert len(rows) == 7 and {r["component_id"] for r in rows if r["fp"] == 0} == {2}
    kept = simhash.keep_one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns and kept.filter("doc_id = 1 and n_chars > 12").count() == 1
    assert simhash.keep_one_per_group(no_documents).isEmpty()


QUESTION = "A train travels 60 km from Paris to Berlin in 2 hours, how fast is it going then?"


def test_leaks_are_found_with_other_values(spark):
    texts = [f"so it was. {QUESTION} yes", QUESTION.replace("60", "85").replace("2", "3").replace("Paris", "Oslo"),
             QUESTION.replace("60", "2").replace("Paris", "Berlin"), "a train travels somewhere else altogether today", None, ""]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    items = spark.createDataFrame([(7, QUESTION), (8, None), (None, "too short")], "item_id int, text string")
    found = decontaminate.leaked_documents(documents, items).collect()
    assert {(r["doc_id"], r["item_id"], r["reworded"]) for r in found} == {(0, 7, False), (1, 7, True)}
    assert {r["doc_id"] for r in decontaminate.drop_leaked(documents, items).collect()} == {2, 3, 4, 5}


def leaks(spark, texts, items):
    """Places of the texts and of the items that they hold."""
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontaminate.leaked_documents(documents, benchmark).collect()}


def test_items_of_mostly_numbers_or_names_are_found_word_for_word(spark):
    items = ["What is 12 + 37 - 5?", "list Anna Berta Clara Diana Elena Flora Greta Irma Karla"]
    texts = [f"see: {items[0]} yes", f"see: {items[1]} yes", "What is 13 + 37 - 5?"]
    assert leaks(spark, texts, items) == {(0, 0), (1, 1)}


def test_short_items_are_found_after_any_word(spark):
    items = ["What is the capital of France?"]
    texts = [f"Question 3 {items[0]}", "Question 3 What is the capital of Spain?", "Question 3. What is the capital of Spain?",
             "Paris is the capital of France"]
    assert leaks(spark, texts, items) == {(0, 0), (1, 0), (2, 0)}


def test_one_changed_name_does_not_hide_a_long_copy(spark):
    item = ("Then Anna walks to the old market and buys some bread before Anna goes home again and "
            "cooks a warm soup for the whole family while her brother sets the table")
    assert leaks(spark, [item.replace("Anna", "Anne", 1), item], [item]) == {(0, 0), (1, 0)}


def test_decontamination_takes_odd_rows(odd_documents, no_documents):
    items = odd_documents.select(F.col("doc_id").alias("item_id"), "text").filter("text = 'another text'")
    left = decontaminate.drop_leaked(odd_documents, items).collect()
    assert len(left) == odd_documents.count() - 1 and "another text" not in {r["text"] for r in left}
    assert decontaminate.drop_leaked(no_documents, items.limit(0)).isEmpty()


def test_mix_meets_its_budget_and_limit(spark):
    rows = [(i, "w " * 10, "big" if i < 900 else f"small{i % 5}") for i in range(1000)]
    mix = mixing.mix_weights(spark.createDataFrame(rows, "doc_id int, text string, source string"), max_repeats=3).toPandas()
    drawn = (mix["n_tokens"] * mix["copies"]).groupby(mix["source"]).sum()
    wanted = mix.groupby("source")["weight"].first() * 10_000
    assert len(mix) == 1000 and (abs(drawn - wanted) <= 10).all()
    assert mix["copies"].max() == 3 and 590 <= drawn["small1"] <= 600


def test_mix_takes_odd_rows(odd_documents, no_documents):
    assert mixing.mix_weights(odd_documents).count() == 7
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == [*odd_documents.columns, "epoch", "turn"] and not mixed.isEmpty()
    assert mixing.mixed_documents(no_documents).isEmpty()


def test_token_counts_do_not_depend_on_the_cuts(spark, odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = tokencounts.Tokenizer.from_str(file.read())
    texts = ["it's  two  spaces\n\nand 12 34's <|endoftext|> end ", "é ü\u00a0x \t y", "x" * 99, "a b c " * 50]
    for text in texts:
        parts = list(tokencounts.pieces(text, 5))
        assert "".join(parts) == text
        assert sum(len(tokenizer.encode(p).ids) for p in parts) == len(tokenizer.encode(text).ids)
    counts = {r["n_bytes"]: r["n_tokens"] for r in tokencounts.token_counts(odd_documents, path).collect()}
    assert counts[0] == 0 and counts[1_000_000] == len(tokenizer.encode("long " * 200_000).ids)


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_on_held_out_documents(spark, label):
    documents, labels = (spark.read.parquet(f"{data_root('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    if label == "quality":
        scored = quality_model.quality_scores(documents, quality_model.fit_on(documents, labels))
    else:
        scored = toxicity.toxicity_scores(documents, toxicity.fit_on(documents, labels))
    rows = scored.filter("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows[rows[label] == 1]["score"].to_numpy(), rows[rows[label] == 0]["score"].to_numpy()
    area = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    assert area > (0.99 if label == "quality" else 0.9)


def test_classifiers_take_odd_and_no_rows(spark, odd_documents):
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scored in (quality_model.quality_scores(odd_documents, quality_model.fit_on(odd_documents, nothing)),
                   toxicity.toxicity_scores(odd_documents, toxicity.fit_on(odd_documents, nothing))):
        assert all(0 <= r["score"] <= 1 for r in scored.collect()) and scored.count() == 7


def test_misspellings_share_the_score_of_the_word():
    texts = [f"you are {w} again" for w in ("an idiot", "a moron")] * 20 + ["you are a friend again", "it is a red house"] * 20
    model = toxicity.fit(texts, np.array([1] * 40 + [0] * 40), np.ones(80))
    import pandas as pd
    odd, fine = next(model.score(iter([pd.Series(["you are an idiiot again", "it is a friend again"])])))
    assert odd > 0.5 > fine


def test_no_fold_learns_from_held_out_ids(spark):
    import zlib
    rows = spark.range(200).select(F.col("id").alias("doc_id"), labelled.held_out("id").alias("out")).collect()
    assert all(r["out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)


def test_pipeline_over_odd_tables(spark):
    folder = data_root("odd")
    mix = corpus_pipeline.run(spark, folder)
    before = spark.read.parquet(f"{folder}/documents.parquet")
    assert mix.columns[:len(before.columns)] == before.columns and 0 < mix.count()
    assert mix.filter(F.col("text").rlike("[0-9a-f]{24}")).isEmpty()
