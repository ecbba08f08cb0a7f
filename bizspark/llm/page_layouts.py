"""Labelled web pages to learn from.

The pages are made up: containers with the usual tags and class names, filled
with sentences of varied length.  The attribute ``data-main`` labels what is
below an element: 1 for the main text, 0 for everything around it.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

LABEL = "data-main"

MAIN = ["article", "main", "main id=content", "div class=article-body", "div class=entry-content", "div id=content",
        "div class=post-content", "section class=story", "div class=main-text", "article class=post",
        "div role=main", "div class=page-content", "div class=body-text"]
#: Text around an article, as paragraphs.
AROUND = ["header", "footer", "aside", "nav", "form", "div class=ad", "div class=advert", "div class=ads", "div id=header",
          "div class=advertisement", "div class=sponsored", "div class=banner", "div class=sidebar", "div id=footer",
          "div class=cookie-notice", "div class=cookie-banner", "div class=notice", "div class=consent", "div class=promo",
          "div class=newsletter-signup", "div class=subscribe", "div class=related", "div class=popup", "div class=alert",
          "div class=copyright", "div class=disclaimer", "div class=social-share", "div class=widget", "div class=gdpr",
          "div class=modal", "aside class=sidebar", "div role=banner", "div role=complementary", "div class=login",
          "div class=search", "div class=site-footer", "div class=site-header", "header class=top", "div role=contentinfo"]
COMMENTS = ["section class=comments", "div class=comments", "div id=comments", "div class=comment-list",
            "ul class=comments", "div class=discussion", "div class=replies", "section class=reader-comments",
            "div class=comment", "div class=responses", "div class=user-comments"]
MENUS = ["nav", "div class=menu", "ul class=nav", "div class=navigation", "div class=breadcrumbs", "div class=navbar",
         "nav class=pagination", "div class=tags", "div role=navigation", "div id=menu", "div class=links"]


def _sentences(rng: random.Random, most: int) -> str:
    return " ".join(" ".join("word" for _ in range(rng.randint(1, 14))) + rng.choice([".", ".", ".", "!", "", ","])
                    for _ in range(rng.randint(1, most)))


def _element(opening: str, inside: str, label: int) -> str:
    tag, _, attribute = opening.partition(" ")
    name, _, value = attribute.partition("=")
    given = f' {name}="{value}"' if name else ""
    return f'<{tag}{given} {LABEL}="{label}">{inside}</{tag}>'


def _around(rng: random.Random, kinds: list[str]) -> str:
    kind = rng.choice(kinds)
    if kind in MENUS:
        items = "".join(f'<li><a href="#">{_sentences(rng, 1)}</a></li>' for _ in range(rng.randint(2, 6)))
        return _element(kind, f"<ul>{items}</ul>", 0)
    texts = [_sentences(rng, 6) for _ in range(rng.randint(1, 4))]
    return _element(kind, "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"]).format(t) for t in texts)
                    if rng.random() < 0.7 else texts[0], 0)


def labelled_pages(n: int = 400, seed: int = 1) -> Iterator[str]:
    """``n`` made-up pages, the same for the same seed."""
    rng, around = random.Random(seed), [*AROUND, *COMMENTS, *MENUS]
    for _ in range(n):
        parts = [f"<h1>{_sentences(rng, 1)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 12)):
            shape = rng.choice(["<p>{}</p>"] * 6 + ["<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>",
                                                   "<table><tr><td>{}</td></tr></table>", "<div>{}</div>",
                                                   '<p><a href="#">{}</a></p>'])
            parts.append(shape.format(_sentences(rng, 8)))
            if rng.random() < 0.12:
                parts.append(_around(rng, around))
        main = _element(rng.choice(MAIN), "".join(parts), 1)
        before = "".join(_around(rng, around) for _ in range(rng.randint(0, 4)))
        after = "".join(_around(rng, around) for _ in range(rng.randint(0, 4)))
        body = f"{before}{main}{after}"
        yield f"<html><body>{f'<div class=\"page\">{body}</div>' if rng.random() < 0.3 else body}</body></html>"
