"""Main text of web pages, found by the ratios of their tag paths.

All text of a page that lies under the same chain of block elements shares a tag
path.  Articles put long, punctuated texts under few paths; menus, notices and
adverts put short ones under many.  Each path gets the mean length and the mean
number of punctuation marks of its texts.  Both are smoothed over neighbouring texts
and fused, and the paths above a threshold lead to the article.

What a page says about itself counts too: paths under elements for menus, forms and
the like have no ratio, and an ``article`` or ``main`` element around a chosen path
is the article as a whole, with its short lines.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Comments, declarations, and tags with quoted attributes; anything else is text.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
# Elements inside a line of text; all others end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
LINES = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLES = {"article", "main"}
OUTSIDE = set("head nav footer aside form button select menu dialog header".split())
# Words in class names and ids of blocks that are no part of an article.
OUTSIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply"}
LAYOUT_NAMES = {"has", "with", "no", "without", "content", "container", "layout", "page", "wrapper"}  # as in "with-sidebar"
# An open element that a new one of these ends.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
REACH = 2  # neighbours on each side that smooth a text's ratios
LEAST_SHARE = 0.05  # of the best path's fused ratio


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str


def _step(tag: str, attributes: str) -> str:
    """The path step of an element, marked ``!`` if its kind and ``?`` if its class or id is outside of articles."""
    if tag in OUTSIDE:
        return tag + "!"
    if attributes and tag not in ("html", "body"):
        names = COMMENT_NAMES if tag in ARTICLES else OUTSIDE_NAMES
        for found in NAMES.finditer(attributes):
            for name in next(filter(None, found.groups()), "").lower().split():
                words = set(re.split(r"[^a-z0-9]+", name))
                if words & names and not words & LAYOUT_NAMES:
                    return tag + ("!" if tag in ARTICLES else "?")
    return tag


def _article(path: tuple[str, ...]) -> int:
    """Steps of ``path`` down to its first article element, 0 without one."""
    return next((k + 1 for k, step in enumerate(path) if step in ARTICLES), 0)


def _is_outside(path: tuple[str, ...]) -> bool:
    """Whether a step of ``path`` leaves the article; the title in an article's header stays."""
    start = _article(path)
    return any(step[-1] == "!" and not (step == "header!" and 0 < start <= k and path[-1] in HEADINGS) or step[-1] == "?" and k >= start
               for k, step in enumerate(path))


def blocks(page: str) -> list[Block]:
    """The texts of a page in order, each with the path of its open block elements."""
    found, path, parts, at = [], [], [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(tuple(path), text))
        parts.clear()

    while match := MARKUP.search(page, at):
        parts.append(page[at:match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in INLINE:
            if tag == "br":
                parts.append(" ")
        elif tag:
            end_block()
            if closing:
                names = [step.rstrip("!?") for step in path]
                if tag in names:
                    del path[len(names) - 1 - names[::-1].index(tag):]
            elif tag not in VOID:
                ended = CLOSED_BY.get(tag, set())
                while path and (path[-1].rstrip("!?") == "p" or path[-1].rstrip("!?") in ended):
                    path.pop()
                path.append(_step(tag, attributes))
    parts.append(page[at:])
    end_block()
    return found


def path_ratios(texts: list[Block]) -> dict[tuple[str, ...], float]:
    """The length ratio of each path times both ratios smoothed over the neighbours of its texts."""
    sums = defaultdict(lambda: [0, 0, 0])
    for path, text in texts:
        total = sums[path]
        total[0] += len(text)
        total[1] += len(PUNCTUATION.findall(text))
        total[2] += 1
    ratios = [(sums[path][0] / sums[path][2], sums[path][1] / sums[path][2]) for path, _ in texts]
    lengths, marks = ([0.0] for _ in range(2))
    for length, punctuation in ratios:
        lengths.append(lengths[-1] + length)
        marks.append(marks[-1] + punctuation)
    fused: dict[tuple[str, ...], float] = defaultdict(float)
    for i, (path, _) in enumerate(texts):
        low, high = max(0, i - REACH), min(len(texts), i + REACH + 1)
        smoothed = (lengths[high] - lengths[low]) / (high - low) * (1 + (marks[high] - marks[low]) / (high - low))
        fused[path] += ratios[i][0] * smoothed / sums[path][2]
    return fused


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by line feeds; empty if there is none."""
    texts = blocks(page or "")
    outside = {path for path in {path for path, _ in texts} if _is_outside(path)}
    texts = [block for block in texts if block.path not in outside]
    if any(_article(path) for path, _ in texts):
        texts = [block for block in texts if _article(block.path)]
    if not texts:
        return ""

    ratios = path_ratios(texts)
    least = LEAST_SHARE * max(ratios.values())
    chosen = {path for path, ratio in ratios.items() if ratio >= least}
    articles = {path[:_article(path)] for path in chosen if _article(path)}
    if articles:
        return "\n".join(text for path, text in texts if path[:_article(path)] in articles)

    # Short lines among the chosen texts and headings before them belong to the article.
    places = [i for i, (path, _) in enumerate(texts) if path in chosen]
    first, last = places[0], places[-1]
    while first and HEADINGS & set(texts[first - 1].path[-1:]):
        first -= 1
    holders = {path[:-1] if LINES & set(path[-1:]) else path for path in chosen}
    within = {path for path in ratios if path in chosen or HEADINGS & set(path[-1:]) or any(path[:len(base)] == base for base in holders)}
    return "\n".join(text for path, text in texts[first:last + 1] if path in within)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page (page_id, url, html).

    White space inside a block counts as one space, character references are
    decoded.  Null and empty pages, and pages without an article, have an empty text.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    ids = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in pages.select("page_id", "url").schema)
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"{ids}, text string, n_chars bigint")
