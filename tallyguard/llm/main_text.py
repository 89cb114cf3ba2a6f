"""The main text of web pages by their line-block distribution.

Markup is stripped to lines of text, one per block element.  The text lengths
of a few neighbouring lines are summed; the main text lies around each surge of
this sum, back to where it rose from nothing and on to where it dives back, and
everything between is kept.
Lines that the markup itself marks as menus, adverts and the like weigh nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

WINDOW_LINES = 3
SURGE_CHARS = 80

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "template", "iframe")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
MAIN = {"article", "main"}
BOILERPLATE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "canvas", "object"}
# Words in class, id or role that mark an element as something other than the article.
MARKED = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|login|masthead|menu|nav|navbar|navigation|newsletter"
    r"|notices?|popup|modal|promos?|promoted|related|replies|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z])",
    re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def lines_of(html: str) -> list[tuple[str, bool]]:
    """Text of each block in page order, and whether it lies in boilerplate.  The header of an article is none."""
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    open_names: list[str] = []
    open_kinds: list[int] = []  # 1: boilerplate, 2: main
    skipping = main = at = 0

    def close_line() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            parts.clear()
            if text:
                lines.append((text, skipping > 0))

    while tag := TAG.search(html, at):
        if tag.start() > at:
            parts.append(unescape(html[at : tag.start()]))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_line()
        if tag[1]:
            if name in open_names:
                close_line()
                while open_names:
                    last, kind = open_names.pop(), open_kinds.pop()
                    skipping -= kind == 1
                    main -= kind == 2
                    if last == name:
                        break
        elif name in RAW:
            end = RAW[name].search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and not tag[3].endswith("/"):
            marked = name not in ("html", "body") and any(MARKED.search(m) for m in NAMED.findall(tag[3]))
            kind = 1 if marked or name in BOILERPLATE and not (name == "header" and main) else 2 if name in MAIN else 0
            if kind or name not in INLINE and name != "p":
                if kind:
                    close_line()
                open_names.append(name)
                open_kinds.append(kind)
                skipping += kind == 1
                main += kind == 2
    parts.append(unescape(html[at:]))
    close_line()
    return lines


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by one space; empty if there is none.

    A surge takes ``SURGE_CHARS`` characters in ``WINDOW_LINES`` lines; a page
    without one has its heaviest stretch kept.
    """
    lines = lines_of(html or "")
    sizes = np.array([0 if skipped else len(text) for text, skipped in lines], np.int64)
    if not sizes.any():
        return ""
    sums = np.convolve(sizes, np.ones(WINDOW_LINES, np.int64))[WINDOW_LINES - 1 :]  # of each line and those after it
    # A stretch lasts from one dive to the next.
    stretch = np.cumsum(sums == 0)
    heaviest = np.zeros(stretch[-1] + 1, np.int64)
    np.maximum.at(heaviest, stretch, sums)
    kept = (heaviest[stretch] >= min(SURGE_CHARS, sums.max())) & (sizes > 0)
    return " ".join(lines[i][0] for i in np.flatnonzero(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``; a null page has empty text.

    A page of any length is read whole, in one pass over its markup.
    """

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [main_text(h) for h in rows.html]
            yield rows[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    return pages.select("page_id", "url", "html").mapInPandas(per_batch, "page_id long, url string, text string, n_chars long")
