"""Labelled pages in common layouts, to train the extraction of main text.

The pages have invented words; what they teach is structure.  Elements with the
attribute ``data-main`` hold the main text.
"""

from __future__ import annotations

import random

MAIN_CLASSES = ["content", "article body", "post content", "entry content", "story text", "main", "page text"]
SIDE_PARTS = {
    "nav": ["", "menu", "navbar main", "breadcrumb"], "header": ["", "site header", "masthead"],
    "footer": ["", "site footer", "copyright"], "aside": ["", "sidebar", "widget"],
    "div": ["ad", "ads banner", "advert", "sponsored promo", "menu", "navigation", "sidebar", "widget related",
            "cookie notice", "consent banner", "alert message", "notice", "share social", "newsletter subscribe",
            "comments", "comment list", "reader comments", "disqus thread", "footer", "header top", "breadcrumbs",
            "pagination", "login form", "popup modal", "tags meta", "recommended"],
    "section": ["comments", "related", "newsletter", "responses"], "form": ["", "search", "signup"],
    "ul": ["menu", "links", "breadcrumb"]}


def _words(pick: random.Random, low: int, high: int) -> str:
    words = ["".join(pick.choices("aeiounrstl", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high))]
    for i in range(7, len(words) - 1, 9):
        words[i] += "."
    return " ".join(words).capitalize()


def _main(pick: random.Random) -> str:
    parts = [f"<h1 data-main>{_words(pick, 1, 9)}</h1>"] * pick.randint(0, 1)
    for _ in range(pick.randint(1, 9)):
        kind = pick.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", "div"])
        text = _words(pick, 1, 8) if kind == "h2" else _words(pick, 1, pick.choice([6, 30, 120])) + pick.choice([".", "."," !", ""])
        if pick.random() < 0.2:
            text += f' <a href="/x">{_words(pick, 1, 3)}</a> {_words(pick, 1, 9)}.'
        parts.append(f"<{kind} data-main>{text}</{kind}>")
    return "".join(parts)


def _side(pick: random.Random) -> str:
    tag = pick.choice(list(SIDE_PARTS))
    name = pick.choice(SIDE_PARTS[tag])
    long = "comment" in name or name in ("responses", "disqus thread") or pick.random() < 0.3
    if long:
        inner = "".join(f"<p>{_words(pick, 3, 60)}.</p>" for _ in range(pick.randint(1, 4)))
    elif tag in ("nav", "ul") or pick.random() < 0.4:
        inner = "".join(f'<li><a href="/x">{_words(pick, 1, 3)}</a></li>' for _ in range(pick.randint(2, 8)))
    else:
        inner = pick.choice(["", "&copy; ", "&copy; 2020 "]) + _words(pick, 2, 25) + pick.choice(["", "."])
    return f'<{tag} class="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"


def labelled_pages(n: int = 400, seed: int = 5) -> list[str]:
    """``n`` pages, each with main text between other parts, some with such parts inside."""
    pick, pages = random.Random(seed), []
    for _ in range(n):
        tag = pick.choice(["article", "article", "main", "div", "div", "section", "td"])
        name = pick.choice(["", *MAIN_CLASSES]) if tag != "div" or pick.random() < 0.1 else pick.choice(MAIN_CLASSES)
        inside = _side(pick) if pick.random() < 0.4 else ""
        main = f'<{tag} class="{name}">{_main(pick)}{inside}</{tag}>'
        before, after = ("".join(_side(pick) for _ in range(pick.randint(0, 4))) for _ in range(2))
        pages.append(f"<html><head><title>{_words(pick, 2, 8)}</title></head><body>{before}{main}{after}</body></html>")
    return pages
