"""Labelled web pages to learn text extraction from.

The pages are made up: layouts that sites commonly use, with filler text, so
that the label of every block is known.
"""

from __future__ import annotations

import random

FILLER = "la mono teri sa volun de karo pite nusa ren o fal tema gir sole ba miru tan ek dosa".split()

# Containers of the article itself.
BODIES = (
    "<article>{}</article>",
    "<main>{}</main>",
    "<main><article>{}</article></main>",
    '<div class="content">{}</div>',
    '<div id="main-content"><div class="post-body">{}</div></div>',
    '<div class="entry-content">{}</div>',
    '<article class="post"><section>{}</section></article>',
    '<div class="article-text story">{}</div>',
    '<section class="page"><div class="text body">{}</div></section>',
    "<div>{}</div>",
    '<div id="content" role="main">{}</div>',
    "{}",
)
PARTS = (
    "<p>{}</p>",
    "<p>{}</p>",
    "<p>{}</p>",
    "<p><b>{}</b><br></p>",
    "<h2>{}</h2>",
    "<h3>{}</h3>",
    "<blockquote>{}</blockquote>",
    "<ul><li>{}</li></ul>",
    "<pre>{}</pre>",
    "<table><tr><td>{}</td></tr></table>",
    "<figure><figcaption>{}</figcaption></figure>",
    "<div>{}</div>",
)
TITLES = ("<h1>{}</h1>", "<h1>{}</h1>", '<header><h1 class="title">{}</h1></header>')
# Everything else, by its place on the page. {} is text, links or both.
BEFORE = (
    "<nav><ul>{li}</ul></nav>",
    '<div class="menu navbar"><ul>{li}</ul></div>',
    '<ul id="topnav">{li}</ul>',
    '<header class="masthead"><div class="logo">{}</div></header>',
    "<header><p>{}</p></header>",
    '<div id="header">{}</div>',
    '<div class="breadcrumbs">{}</div>',
    '<div class="cookie-notice"><p>{}</p></div>',
    '<div class="notice alert">{}</div>',
    '<div id="consent-banner" role="dialog">{}</div>',
    '<div class="ad">{}</div>',
    '<div class="advert banner"><p>{}</p></div>',
    '<form class="search"><label>{}</label></form>',
)
WITHIN = (
    '<div class="ad">{}</div>',
    '<div class="advertisement ads">{}</div>',
    '<aside class="promo sponsored"><p>{}</p></aside>',
    '<div class="share social">{}</div>',
    '<aside>{}</aside>',
    '<form><p>{}</p><button>{}</button></form>',
    '<div class="newsletter signup subscribe">{}</div>',
    '<div class="related recommended"><ul>{li}</ul></div>',
    '<nav class="toc">{}</nav>',
)
AFTER = (
    "<footer>{}</footer>",
    '<footer class="site"><p>{}</p></footer>',
    '<div id="footer">{}</div>',
    '<div class="copyright legal">{}</div>',
    '<aside class="sidebar"><h3>{}</h3><p>{}</p></aside>',
    '<div id="sidebar" class="widget"><p>{}</p><ul>{li}</ul></div>',
    '<div class="comments"><h3>{}</h3><div class="comment"><p>{}</p></div><div class="comment"><p>{}</p></div></div>',
    '<section id="comments"><ol><li><p>{}</p></li><li><article class="comment"><p>{}</p></article></li></ol></section>',
    '<div class="reader-comments discussion replies"><p>{}</p></div>',
    '<div id="respond" class="reply"><form><label>{}</label></form></div>',
    '<div class="related-posts"><ul>{li}</ul></div>',
    '<div class="pagination pager">{}</div>',
    '<div class="author-bio tags">{}</div>',
)


def _text(draw: random.Random, most: int) -> str:
    words = draw.choices(FILLER, k=draw.randint(1, most))
    end = draw.choice([".", ".", ".", "", "!", ":"])
    return " ".join(words).capitalize() + end


def _fill(part: str, draw: random.Random, most: int) -> tuple[str, int]:
    """The part with its texts, and the number of its blocks."""
    count = 0
    while "{li}" in part:
        links = draw.randint(1, 7)
        items = "".join(f'<li><a href="/x">{_text(draw, 3)}</a></li>' for _ in range(links))
        part, count = part.replace("{li}", items, 1), count + links
    while "{}" in part:
        text = _text(draw, most)
        if most < 40 and draw.random() < 0.3:
            text = f'<a href="/x">{text}</a>'
        part, count = part.replace("{}", text, 1), count + 1
    return part, count


def labelled_pages(count: int, seed: int = 5) -> list[tuple[str, list[int]]]:
    """Pages with the label of each of their blocks, 1 for the article."""
    draw = random.Random(seed)
    pages = []
    for _ in range(count):
        page, labels = [], []

        def add(part: str, label: int, most: int, page=page, labels=labels) -> None:
            filled, blocks = _fill(part, draw, most)
            page.append(filled)
            labels.extend([label] * blocks)

        for part in draw.sample(BEFORE, draw.randint(0, 4)):
            add(part, 0, 20)
        opening, closing = draw.choice(BODIES).split("{}")
        page.append(opening)
        if draw.random() < 0.8:
            add(draw.choice(TITLES), 1, 12)
        for _ in range(draw.randint(1, 9)):
            add(draw.choice(PARTS), 1, draw.choice([3, 30, 120]))
            if draw.random() < 0.12:
                add(draw.choice(WITHIN), 0, 25)
        page.append(closing)
        for part in draw.sample(AFTER, draw.randint(0, 4)):
            add(part, 0, draw.choice([12, 40]))
        pages.append((f"<html><body>{''.join(page)}</body></html>", labels))
    return pages
