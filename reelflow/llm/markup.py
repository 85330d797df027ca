"""Reads HTML into a tree of its block elements and pieces of text, in time linear in its length."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: Comments and declarations, or a tag with its attributes.  What is not closed reaches to the end.
_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z) | <(?:[!?]|/[^a-zA-Z])[^>]*+(?:>|\Z)
  | <(/?)([a-zA-Z][^\s/>]*+)
    ((?: [^>"'=]++ | =\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+ | ["'] )*+)
    (?:>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop|hidden|data-main)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_LABEL = re.compile(r"""(?:^|\s)data-main\s*=\s*["']?([01])""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no markup, and elements that hold nothing.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in (
    "script", "style", "title", "textarea", "iframe", "xmp", "noembed", "noframes")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Elements that begin a new block of text; all others are part of a line.
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav noscript ol
    option p pre search section select summary svg table tbody td template tfoot th thead tr ul""".split())

#: Elements that end when one of the named ones begins, unless a container in between holds them.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"ul", "ol", "menu", "dl", "table", "select"}
NOT_IN_P = BLOCKS - {"button", "noscript", "option", "svg", "template", "td", "th", "tr", "tbody", "thead", "tfoot"}


@dataclass
class Tree:
    """Nodes in page order; a parent stands before its children, the root's parent is itself.

    A node is a block element or a piece of text, which has no children.  ``features`` are the names
    that tell what it may be; ``labels`` say whether it is main content, by the nearest attribute
    ``data-main`` around it.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    depths: list[int] = field(default_factory=lambda: [0])
    features: list[tuple[str, ...]] = field(default_factory=lambda: [("tag:root",)])
    labels: list[int] = field(default_factory=lambda: [0])
    texts: dict[int, str] = field(default_factory=dict)

    def add(self, parent: int, features: tuple[str, ...], label: int) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.features.append(features)
        self.labels.append(label)
        return len(self.parents) - 1


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    return (f"words:{min(text.count(' ') + 1, 255).bit_length()}", f"linked:{min(4 * linked // max(len(text), 1), 4)}",
            "ends:" + (text[-1] if text[-1] in ".!?:" else "open"))


def _element_features(tag: str, within: str, attributes: str) -> tuple[str, ...]:
    found = {f"tag:{tag}", f"within:{within}>{tag}"}
    if attributes:
        for match in _NAMES.finditer(attributes):
            name = match[0].strip().lower()
            if name.startswith("hidden"):
                found.add("name:hidden")
            elif not name.startswith("data-main"):
                found.update("name:" + w.lower() for w in _WORD.findall(match[1] or match[2] or match[3] or ""))
    return tuple(sorted(found))


def parse(html: str) -> Tree:
    """The tree of a page.  Text outside all elements hangs on the root."""
    tree = Tree()
    open_: list[tuple[str, int]] = [("", 0)]  # block elements and the node of each
    counts: dict[str, int] = {}
    pieces: list[str] = []
    links = linked = at = 0

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                parent = open_[-1][1]
                tree.texts[tree.add(parent, _text_features(text, linked), tree.labels[parent])] = text
            pieces.clear()
        linked = 0

    def close(tag: str) -> None:
        while True:
            name = open_.pop()[0]
            counts[name] -= 1
            if name == tag:
                return

    def take(end: int) -> None:
        nonlocal linked
        if end > at:
            pieces.append(unescape(html[at:end]))
            linked += len(pieces[-1]) if links else 0

    while True:
        token = _TOKEN.search(html, at)
        take(token.start() if token else len(html))
        if token is None:
            break
        at = token.end()
        if token[2] is None:
            continue
        tag, closing = token[2].lower(), token[1]
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            pieces.append("\n")
        if not closing and tag in RAW:
            end = RAW[tag].search(html, at)
            at = end.start() if end else len(html)
        if tag not in BLOCKS:
            continue
        flush()
        if closing:
            if counts.get(tag):
                close(tag)
            continue
        if tag in VOID:
            continue
        if tag in NOT_IN_P and counts.get("p"):
            close("p")
        for name, _ in reversed(open_[-3:] if tag in SIBLINGS else ()):
            if name in SIBLINGS[tag]:
                close(name)
                break
            if name in CONTAINERS:
                break
        within, parent = open_[-1]
        label = _LABEL.search(token[3])
        node = tree.add(parent, _element_features(tag, within, token[3]), int(label[1]) if label else tree.labels[parent])
        open_.append((tag, node))
        counts[tag] = counts.get(tag, 0) + 1
    flush()
    return tree
