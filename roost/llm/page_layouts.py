"""Made-up labelled pages that the page-text model is trained on.

Every page mixes an article with menus, notices, adverts, comments and the like under the tag
and class names that sites commonly use. Text that belongs to the article starts with MARK.
The words are random: what counts is markup, length and punctuation, not the vocabulary.
"""

from __future__ import annotations

import random

MARK = "\ue000"

#: Wrappers of the article: tag and the class or id names in use.
ARTICLES = [
    ("article", ""), ("article", "post"), ("article", "entry"), ("main", ""), ("main", "content"),
    ("div", "content"), ("div", "post-body"), ("div", "entry-content"), ("div", "article-text"),
    ("div", "story"), ("section", "article-body"), ("section", "post"), ("div", "main-content"),
]
#: Wrappers that say nothing; the last one stands for text directly in the page's body.
PLAIN = [("div", ""), ("section", ""), ("", "")]

#: Everything else on a page: tag, names, and whether it can stand inside the article.
CLUTTER = [
    ("nav", "", False), ("nav", "menu", False), ("ul", "menu", False), ("div", "nav", False), ("div", "navbar", False),
    ("div", "breadcrumb", True), ("header", "", False), ("div", "header", False), ("header", "site-header", False),
    ("div", "masthead", False), ("footer", "", False), ("div", "footer", False), ("footer", "site-footer", False),
    ("aside", "", True), ("aside", "sidebar", False), ("div", "sidebar", False), ("div", "widget", False),
    ("div", "ad", True), ("div", "ads", True), ("div", "advert", True), ("div", "advertisement", True),
    ("div", "banner", True), ("div", "promo", True), ("section", "sponsored", True), ("div", "cookie-notice", False),
    ("div", "cookie", False), ("div", "consent", False), ("div", "notice", True), ("div", "alert", True),
    ("form", "", True), ("form", "search", False), ("form", "newsletter", True), ("div", "subscribe", True),
    ("section", "comments", True), ("div", "comments", True), ("ol", "comment-list", True), ("div", "comment", True),
    ("div", "replies", True), ("div", "share", True), ("div", "social", True), ("div", "related", True),
    ("div", "pagination", True), ("p", "copyright", True), ("div", "legal", False), ("div", "popup", False),
]

_SYLLABLES = "ka lo mi ren ta su vel or ni pa dro ke sha um bi fer go la tin".split()


def _words(rng: random.Random, low: int, high: int) -> str:
    n = int(low * (high / low) ** rng.random())
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]
    text = " ".join(words).capitalize()
    return text + rng.choice([".", ".", "!", "", "?"])


def _opened(tag: str, names: str, rng: random.Random) -> str:
    attribute = rng.choice(["class", "class", "id"])
    return f'<{tag} {attribute}="{names}">' if names else f"<{tag}>" if tag else ""


def _clutter(rng: random.Random, inside: bool) -> str:
    tag, names, _ = rng.choice([c for c in CLUTTER if c[2] or not inside])
    links = rng.random() < (0.9 if tag in ("nav", "ul") else 0.25)
    parts = []
    for _ in range(rng.randint(1, 6)):
        text = _words(rng, 1, 6 if links else 60)
        text = f'<a href="/x">{text}</a>' if links else text
        inner = "li" if tag in ("ul", "ol") else rng.choice(["p", "div", "li", "span", "h1", "h3", ""])
        parts.append(f"<{inner}>{text}</{inner}>" if inner and tag != "p" else f"{text} ")
    return f"{_opened(tag, names, rng)}{''.join(parts)}</{tag}>"


def _article(rng: random.Random) -> str:
    tag, names = rng.choice(ARTICLES if rng.random() < 0.5 else PLAIN)
    if tag and not names and rng.random() < 0.3:
        names = "".join(rng.choices(_SYLLABLES, k=3))  # a name of the site's own
    parts = [f"<h1>{MARK}{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 12)):
        inner = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "div", "td", "pre"])
        text = MARK + _words(rng, 1, 150)
        if rng.random() < 0.2:
            text += f' <a href="/y">{_words(rng, 1, 4)}</a> <b>{_words(rng, 1, 9)}'
        parts.append(f"<{inner}>{text}" + (f"</{inner}>" if rng.random() < 0.8 or inner != "p" else ""))
        if rng.random() < 0.12:
            parts.append(_clutter(rng, inside=True))
    return f"{_opened(tag, names, rng)}{''.join(parts)}" + (f"</{tag}>" if tag else "")


def labelled_pages(n: int, seed: int = 1) -> list[str]:
    """n pages; text starting with MARK belongs to the article."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        around = [_clutter(rng, inside=False) for _ in range(rng.randint(2, 8))]
        at = rng.randint(1, len(around))
        body = "".join([*around[:at], _article(rng), *around[at:]])
        wrapped = f'<div id="{rng.choice(["page", "wrapper", "container"])}">{body}</div>' if rng.random() < 0.4 else body
        pages.append(f"<html><head><title>{_words(rng, 2, 9)}</title></head><body>{wrapped}</body></html>")
    return pages
