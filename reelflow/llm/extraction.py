"""Takes the main text out of web pages by a graphical model over the tree of their elements.

Every block element and piece of text is either main content or not.  Its name, class words and length
say which is likelier, and potentials between parent and child say how seldom that changes on the way
down.  Messages passed up and then down the tree give each node's exact probability given the whole
page, so a short paragraph counts with the article around it and an advert within it does not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import text_of
from reelflow.llm.markup import Tree, parse
from reelflow.llm.sample_pages import labelled_pages

#: Characters of HTML whose trees are judged together.
GROUP_CHARS = 4_000_000


@dataclass(frozen=True)
class Forest:
    """Trees laid end to end: parents, levels from the roots down, leaves, and features in flat form."""

    parents: np.ndarray
    levels: list[np.ndarray]
    is_text: np.ndarray
    nodes: np.ndarray
    features: np.ndarray


def plant(trees: list[Tree], vocabulary: dict[str, int]) -> Forest:
    """The trees as one forest; features outside the vocabulary say nothing."""
    starts = np.cumsum([0] + [len(t.parents) for t in trees])
    parents = np.concatenate([np.array(t.parents) + s for t, s in zip(trees, starts)]) if trees else np.zeros(0, int)
    depths = np.concatenate([np.array(t.depths) for t in trees]) if trees else np.zeros(0, int)
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depths))[:-1]) if len(order) else []
    is_text = np.zeros(len(parents), int)
    is_text[[s + node for t, s in zip(trees, starts) for node in t.texts]] = 1
    known = [(s + i, vocabulary[name]) for t, s in zip(trees, starts) for i, names in enumerate(t.features)
             for name in names if name in vocabulary]
    nodes, features = np.array(known, int).reshape(-1, 2).T
    return Forest(parents, levels, is_text, nodes, features)


@dataclass(frozen=True)
class PageModel:
    """A weight for each feature, and ``links[is text, parent's class, child's class]``."""

    vocabulary: dict[str, int]
    weights: np.ndarray
    links: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability of being content, and the expected number of links of each sort."""
        odds = np.bincount(forest.nodes, self.weights[forest.features], len(forest.parents))
        up = np.zeros(len(odds))
        links = self.links[forest.is_text]
        for level in forest.levels[:0:-1]:  # from the deepest, the roots left out
            inner, link = odds[level], links[level]
            up[level] = np.logaddexp(link[:, 1, 0], link[:, 1, 1] + inner) - np.logaddexp(link[:, 0, 0], link[:, 0, 1] + inner)
            np.add.at(odds, forest.parents[level], up[level])
        expected = np.zeros_like(self.links)
        for level in forest.levels[1:]:
            inner, link = odds[level], links[level]
            above = odds[forest.parents[level]] - up[level]
            odds[level] += np.logaddexp(link[:, 0, 1], link[:, 1, 1] + above) - np.logaddexp(link[:, 0, 0], link[:, 1, 0] + above)
            joint = link + above[:, None, None] * [[0, 0], [1, 1]] + inner[:, None, None] * [[0, 1], [0, 1]]
            joint = np.exp(joint - joint.max((1, 2), keepdims=True))
            np.add.at(expected, forest.is_text[level], joint / joint.sum((1, 2), keepdims=True))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500))), expected

    def extract(self, pages: Iterable[str]) -> list[str]:
        """The main text of each page, its blocks joined by an empty line."""
        trees = [parse(page) for page in pages]
        likely = self.marginals(plant(trees, self.vocabulary))[0] >= 0.5
        texts, start = [], 0
        for tree in trees:
            texts.append("\n\n".join(text for node, text in tree.texts.items() if likely[start + node]))
            start += len(tree.parents)
        return texts


def fit(pages: Iterable[str], steps: int = 250, rate: float = 0.3, damping: float = 0.3) -> PageModel:
    """A model of pages labelled by attributes ``data-main``, by the likelihood of their labels."""
    trees = [parse(page) for page in pages]
    names = sorted({name for tree in trees for names in tree.features for name in names})
    forest = plant(trees, {name: i for i, name in enumerate(names)})
    labels = np.concatenate([tree.labels for tree in trees])
    observed = np.bincount(forest.features, labels[forest.nodes], len(names))
    seen = np.zeros((2, 2, 2))
    below = np.concatenate(forest.levels[1:])
    np.add.at(seen, (forest.is_text[below], labels[forest.parents[below]], labels[below]), 1)
    model = PageModel({name: i for i, name in enumerate(names)}, np.zeros(len(names)), np.zeros((2, 2, 2)))
    squares, link_squares = np.full(len(names), 1e-6), np.full((2, 2, 2), 1e-6)
    for _ in range(steps):  # AdaGrad
        likely, expected = model.marginals(forest)
        slope = observed - np.bincount(forest.features, likely[forest.nodes], len(names)) - damping * model.weights
        link_slope = seen - expected - damping * model.links
        squares += slope ** 2
        link_squares += link_slope ** 2
        model = PageModel(model.vocabulary, model.weights + rate * slope / np.sqrt(squares),
                          model.links + rate * link_slope / np.sqrt(link_squares))
    return model


def main_texts(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page: its main text, whole, and that text's length.

    White space within a block becomes one space.  A null or empty page, and one without main content,
    has an empty text; repeated rows give the same text.
    """
    model = model or fit(labelled_pages())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            groups = batch.str.len().cumsum() // GROUP_CHARS
            yield pd.Series([text for _, group in batch.groupby(groups) for text in model.extract(group)], dtype=object)

    return pages.select("page_id", "url", extract(text_of("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
