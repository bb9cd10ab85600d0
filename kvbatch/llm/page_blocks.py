"""Leaf blocks of an HTML page: stretches of text between block-level tags,
with the tags and class names they stand in."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Elements whose content is not text of the page, as is that of svg.
HIDDEN = "script|style|template|noscript|iframe|object|canvas|textarea|select|title"
ATTRIBUTES = r"""(?:[^>"']|"[^"]*+"|'[^']*+')*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({HIDDEN})(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)"
    # Only svg can close itself; then it has no content.
    rf"|<svg(?=[\s/>]){ATTRIBUTES}(?<!/)>.*?(?:</svg\s*+>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})>"
    r"|<[!?/a-zA-Z][^>]*+(?:>|\Z)",
    re.S | re.I,
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main "
    "menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# An open element of the first kind ends where one of the others starts.
CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "p": BLOCK_TAGS,
    "option": {"option"},
}
# Elements that an implied end does not reach beyond.
SCOPES = {"ul", "ol", "menu", "dl", "table"}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """Text with single spaces, how many of its characters are in links, and
    the enclosing elements, outermost first, as (tag, class and id words)."""

    text: str
    linked: int
    path: tuple[tuple[str, frozenset[str]], ...]


def _names(attributes: str) -> frozenset[str]:
    if "=" not in attributes:
        return frozenset()
    # Camel case and hyphens separate words.
    found = " ".join("".join(m) for m in NAMES.findall(attributes))
    return frozenset(NAME_PART.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", found).lower()))


def leaf_blocks(page: str) -> list[Block]:
    """The page's blocks in order. Unclosed elements end with their parent,
    stray end tags are ignored, and character references are decoded."""
    blocks, path, parts = [], [], []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked, parts
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append(Block(text, linked, tuple(path)))
        linked, parts = 0, []

    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            flush()
            in_link = False
            if token[2]:
                for i in range(len(path) - 1, -1, -1):
                    if path[i][0] == tag:
                        del path[i:]
                        break
                continue
            for i in range(len(path) - 1, -1, -1):
                if tag in CLOSED_BY.get(path[i][0], ()):
                    del path[i:]
                elif path[i][0] in SCOPES:
                    break
            if tag != "hr":
                path.append((tag, _names(token[4])))
    parts.append(page[at:])
    flush()
    return blocks
