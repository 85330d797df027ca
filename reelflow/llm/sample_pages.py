"""Labelled pages to learn from: invented articles in the layouts that sites commonly use.

Every page joins one way to write each part: head, menus, notices, adverts, side columns, comments,
forms and a footer around an article.  The main content carries ``data-main="1"``, and parts of it
that do not belong to it ``data-main="0"``.  Texts are random words, so only structure is learnt.
"""

from __future__ import annotations

import random

#: Each part's forms; {s} stands for a short text, {l} for links, {t} for a sentence, {p} for paragraphs.
HEADERS = ["", "<header><a href='/'>{s}</a><p>{s}</p></header>", "<div id='header' class='site-header'><h1>{s}</h1><p>{t}</p></div>",
           "<div class='masthead banner'>{s}</div>", "<header role='banner'><h2>{s}</h2><nav>{l}</nav></header>", "<div class='top-bar'>{l}</div>"]
MENUS = ["", "<nav><ul>{l}</ul></nav>", "<div class='menu'><ul>{l}</ul></div>", "<ul id='navigation' class='nav-links'>{l}</ul>",
         "<div role='navigation'>{l}</div>", "<table class='menu'><tr><td>{l}</td></tr></table>", "<div class='breadcrumb'>{l}</div>",
         "<ul>{l}</ul>", "<nav><p>{s}</p>{l}</nav>"]
NOTICES = ["", "<div class='cookie-notice'>{t} <button>{s}</button></div>", "<div id='gdpr-consent' role='dialog'><p>{t}</p><p>{t}</p></div>",
           "<div class='alert notice'>{t}</div>", "<noscript>{t}</noscript>", "<dialog><p>{t}</p></dialog>", "<div class='modal popup'><p>{t}</p></div>"]
ADVERTS = ["", "<div class='ad'>{t}</div>", "<div class='advert sponsored'><p>{t}</p></div>", "<aside class='promo'>{t}</aside>",
           "<div id='ads-top'><a href='x'>{t}</a></div>", "<div class='advertisement'><h3>{s}</h3><p>{t}</p></div>", "<section class='sponsor'>{t}</section>"]
ASIDES = ["", "<aside><h3>{s}</h3><p>{t}</p></aside>", "<div id='sidebar'><h3>{s}</h3><ul>{l}</ul><p>{t}</p></div>", "<div class='widget related'>{l}</div>",
          "<section class='related-posts'><h2>{s}</h2><p>{t}</p>{l}</section>", "<div role='complementary'><p>{t}</p></div>", "<div class='side column'>{t}</div>"]
FORMS = ["", "<form><label>{s}</label><input name='q'><button>{s}</button></form>", "<div class='newsletter subscribe'><p>{t}</p><form><input></form></div>",
         "<form class='search'><p>{t}</p><select><option>{s}<option>{s}</select></form>", "<div class='share social'>{l}</div>", "<form><p>{t}</p></form>"]
COMMENTS = ["", "<section id='comments'><h2>{s}</h2><article><p>{t}</p></article><article><p>{t}</p><p>{t}</p></article></section>",
            "<div class='comments'><div class='comment'><p>{t}</p></div><div class='comment'><p>{t}{t}</p></div></div>",
            "<ol class='comment-list'><li><p>{t}</p><li><p>{t}</p></ol>", "<div class='reader-responses comments'>{p}</div>", "<ul class='replies discussion'><li>{t}</li></ul>"]
FOOTERS = ["", "<footer>&copy; {s} &middot; {t}</footer>", "<div id='footer'><p>{t}</p>{l}</div>", "<div class='copyright legal'>{t}</div>",
           "<footer role='contentinfo'><p>{t}</p><ul>{l}</ul></footer>", "<div class='site-footer'><p>{s}</p></div>"]
ARTICLES = ["<article data-main='1'><h1>{s}</h1>{p}%s{p}</article>", "<article data-main='1'><h1>{s}</h1>%s<p>{t}</p></article>",
            "<article data-main='1'>%s<p>{t}</p></article>", "<div class='content' data-main='1'><h1>{s}</h1>%s<p>{t}</p></div>",
            "<main data-main='1'>%s<p>{t}</p></main>",
            "<main><article data-main='1'><header><h1>{s}</h1><p>{s}</p></header>{p}%s{p}</article></main>",
            "<main data-main='1'><h1>{s}</h1>{p}%s{p}</main>", "<div id='content'><div class='post-body' data-main='1'><h2>{s}</h2>{p}%s{p}</div></div>",
            "<div class='entry-content' data-main='1'>{p}%s{p}</div>", "<div class='page'><div data-main='1'><h1>{s}</h1>{p}%s{p}</div></div>",
            "<td class='story' data-main='1'><h1>{s}</h1>{p}%s{p}</td>", "<div class='article-text' itemprop='articleBody' data-main='1'><h1>{s}</h1>{p}%s{p}</div>",
            "<article data-main='1'><h1>{s}</h1><section>{p}</section>%s<section><h2>{s}</h2>{p}</section></article>",
            "<section class='main text' data-main='1'><h1>{s}</h1>{p}%s{p}</section>"]
PARAGRAPHS = ["<p>{t}</p>"] * 12 + ["<p>{s}</p>", "<h2>{s}</h2>", "<ul><li>{t}<li>{s}</ul>", "<blockquote><p>{t}</p></blockquote>", "<pre>{s}</pre>",
                                    "<p><b>{t}<br>", "<table><tr><td>{s}<td>{s}</table>", "<figure><img src='x'><figcaption>{s}</figcaption></figure>",
                                    "<p>{s} <a href='x'>{s}</a></p>", "<ol><li>{s}<li>{t}</ol>", "{t}<br>", "<div>{t}</div>", "<h3>{s}</h3>", "<p><a href='x'>{s}</a></p>"]


def _filled(form: str, draw: random.Random) -> str:
    """The form with every mark replaced by random words."""
    def words(least: int, most: int) -> str:
        return " ".join("".join(draw.choices("aeioulmnrst", k=draw.randint(1, 9))) for _ in range(draw.randint(least, most)))

    fill = {"{p}": lambda: "".join(_filled(draw.choice(PARAGRAPHS), draw) for _ in range(draw.randint(1, 7))),
            "{l}": lambda: "".join(f"<li><a href='/x'>{words(1, 4)}</a></li>" for _ in range(draw.randint(2, 7))),
            "{t}": lambda: words(*draw.choice([(1, 6), (5, 30), (20, 120)])) + draw.choice("....!?:"), "{s}": lambda: words(1, 8)}
    for mark, text in fill.items():
        first, *rest = form.split(mark)
        form = first + "".join(text() + part for part in rest)
    return form


def labelled_pages(n: int = 600, seed: int = 7) -> list[str]:
    """``n`` pages of random layouts; the same ones for the same seed."""
    draw = random.Random(seed)

    def part(forms: list[str]) -> str:
        return _filled(draw.choice(forms), draw)

    pages = []
    for _ in range(n):
        inside = draw.choice([ADVERTS, ASIDES, FORMS, [""], [""], [""]])
        within = part(inside)
        if within:
            within = f"<div data-main='0'>{within}</div>" if draw.random() < 0.2 else within.replace(" ", " data-main='0' ", 1) \
                if " " in within.split(">")[0] else within.replace(">", " data-main='0'>", 1)
        article = part(ARTICLES).replace("%s", within)
        before = [part(forms) for forms in (HEADERS, MENUS, draw.choice([NOTICES, FORMS]), draw.choice([ADVERTS, ASIDES]))]
        after = [part(forms) for forms in (draw.choice([ASIDES, ADVERTS, FORMS]), COMMENTS, draw.choice([MENUS, NOTICES, FORMS]), FOOTERS)]
        pages.append(f"<html><head><title>x</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>")
    return pages
