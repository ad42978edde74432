"""Labelled web pages to train text extraction on.

The pages are made up: random words in the layouts that web sites commonly
use, with each part's purpose known. Text is drawn alike for all parts, long
and short, so that a model must learn from structure first.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Elements and names under which sites put an article's text.
ARTICLE_ELEMENTS = ["article", "main", "div", "section"]
ARTICLE_NAMES = ["", "article", "content", "post", "entry content", "post body", "article body", "story", "main content", "text"]
#: And those for everything else on the page: element, names.
OTHER_PARTS = [
    ("nav", ["", "menu", "navigation", "navbar", "breadcrumbs"]), ("header", ["", "site header", "masthead", "top"]),
    ("footer", ["", "site footer", "copyright", "bottom"]), ("aside", ["", "sidebar", "related", "widget"]),
    ("form", ["", "search", "newsletter", "subscribe", "login"]), ("dialog", ["", "modal", "popup"]),
    ("div", ["menu", "nav", "navigation", "header", "footer", "sidebar", "ad", "ads", "advert", "advertisement", "banner",
             "sponsored", "promo", "cookie notice", "notice", "consent", "alert", "comments", "comment", "respond", "replies",
             "share", "social", "related", "recommended", "breadcrumb", "tags", "newsletter", "subscribe", "popup", "widget",
             "copyright", "disclaimer", "login", "pagination"]),
    ("section", ["comments", "related", "comment list", "ads", "newsletter", "discussion"]),
    ("ul", ["menu", "nav", "social", "breadcrumb", "comments", "tags"]),
]


def labelled_pages(count: int, seed: int = 1) -> Iterator[tuple[str, set[str]]]:
    """Pages and the texts of their main blocks."""
    draw = random.Random(seed)

    def words(most: int) -> str:
        size = max(1, int(most ** draw.random()))
        text = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyzéü", k=draw.randint(2, 9))) for _ in range(size))
        return text.capitalize() + draw.choice([".", ".", "", "!", "?"])

    def opened(element: str, names: str) -> str:
        key = draw.choice(["class", "class", "id", "role"])
        return f'<{element} {key}="{names.replace(" ", draw.choice([" ", "-", "_"]))}">' if names else f"<{element}>"

    def wrapped(element: str, text: str) -> str:
        inner = f"<a href='/x'>{text}</a>" if draw.random() < 0.1 else f"<b>{text}</b>" if draw.random() < 0.1 else text
        return f"<{element}>{inner}" + (f"</{element}>" if element != "p" or draw.random() < 0.8 else "")

    def other() -> str:
        element, names = draw.choice(OTHER_PARTS)
        body = []
        for _ in range(draw.randint(1, 5)):
            kind = draw.choice(["li", "p", "", "div", "h3", "link"])
            text = words(60)
            body.append(f"<li><a href='/x'>{text}</a></li>" if kind == "link" else wrapped(kind, text) if kind
                        else f"<div>{text}</div>" if len(body) else text)
        return opened(element, draw.choice(names)) + "".join(body) + f"</{element}>"

    for _ in range(count):
        texts, body = set(), []
        for place in range(draw.randint(1, 9)):
            text = words(150)
            texts.add(text)
            body.append(wrapped("h1" if place == 0 else draw.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", "div"]), text))
            if draw.random() < 0.3:
                body.append(other())
        element = draw.choice(ARTICLE_ELEMENTS)
        names = draw.choice(ARTICLE_NAMES)
        article = opened(element, names) + "".join(body) + f"</{element}>"
        if draw.random() < 0.3:
            article = f"<div class='{draw.choice(['wrapper', 'container', 'page', 'row', 'site'])}'>{article}</div>"
        before, after = ([other() for _ in range(draw.randint(0, 3))] for _ in range(2))
        yield f"<html><head><title>{words(9)}</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>", texts
