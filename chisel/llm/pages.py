"""Main text of web pages, from the container that a site's pages agree on.

Pages of one host share a layout. For each page the innermost container with nearly
all of its readable text is found, widened to the article around it, and described by
the tags and classes that lead to it, without numbers. The host's pages vote, and every
page is then read again at the winning path. A page that would lose text uses its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Share of a page's readable text that its main container holds.
MAIN_SHARE = 0.7

# The pages of a host are dealt out in so many parts when they get its winning path.
HOST_PARTS = 32

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"(?<![\w:-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTAINERS = frozenset("html body main article section div td".split())
ARTICLES = ("article", "main")
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
# Headings and paragraphs are part of what surrounds them, whatever they are called.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
SKIPPED_TAGS = frozenset("head nav footer aside form button select dialog menu".split())

# Words in a class, id or role that mark what is not the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form login menu nav navbar navigation newsletter notice notices pagination popup promo "
    "related reply replies respond share sharing sidebar signup social sponsor sponsored subscribe widget "
    "complementary contentinfo search modal alert toolbar".split())


class _Element:
    __slots__ = ("tag", "path", "named", "barred", "inside", "parent", "start", "end", "total", "size", "skipped")

    def __init__(self, tag: str, path: str, named: bool, parent: _Element | None, start: int):
        self.tag, self.path, self.named, self.parent, self.start, self.end = tag, path, named, parent, start, start
        self.barred = parent is not None and (parent.barred or tag in SKIPPED_TAGS and tag != "form")
        self.inside = tag in ARTICLES or parent is not None and parent.inside
        self.total, self.size, self.skipped = 0, 0, False


def _mark_skipped(elements: list[_Element]) -> None:
    """Skip what is not the article, but nothing around the article or most of the text."""
    for one in reversed(elements[1:]):
        if not one.barred:
            one.parent.total += one.total
    kept = {id(e) for e in elements if not e.barred and e.total and e.total >= MAIN_SHARE * elements[0].total}
    articles = [e for e in elements if e.tag in ARTICLES and e.total and not e.barred and not e.named]
    around = max(articles, key=lambda e: e.total, default=None)
    while around:
        kept.add(id(around))
        around = around.parent
    for one in elements[1:]:
        one.skipped = one.parent.skipped or id(one) not in kept and (
            one.tag in SKIPPED_TAGS or one.tag == "header" and not one.parent.inside
            or one.named and one.tag not in ("html", "body", *ARTICLES))


def read_page(html: str | None) -> tuple[list[str], list[_Element]]:
    """Readable pieces of a page in order, and its containers with the pieces they span.

    Menus, footers, forms, adverts, comments and the like give no pieces. A header
    counts as readable inside an article only.
    """
    html = html or ""
    root = _Element("", "", False, None, 0)
    found, elements, stack, at = [], [root], [root], 0

    def add(text: str) -> None:
        if text:
            size = 0 if text.isspace() else len("".join(text.split()))
            found.append((stack[-1], text, size))
            stack[-1].total += size

    def close(count: int) -> None:
        while len(stack) > count:
            stack.pop().end = len(found)

    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            found.append((stack[-1], " ", 0))
        if token[2]:
            match = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if match:
                close(match)
        elif tag not in VOID and not token[4].endswith("/"):
            if tag in ("p", "li") and any(e.tag == tag for e in stack[-3:]) and stack[-1].tag not in ("ul", "ol"):
                close(max(i for i, e in enumerate(stack) if e.tag == tag))
            named, words = False, set()
            for kind, *value in _NAMES.findall(token[4]):
                own = {w for w in re.split(r"[^a-z]+", "".join(value).lower()) if w}
                words |= own
                # Ids are often made from a heading's words, so one word does not mark them.
                named |= bool(own) and own <= SKIPPED_NAMES if kind.lower() == "id" else bool(own & SKIPPED_NAMES)
            above = stack[-1]
            step = ".".join([tag, *sorted(words)]) if tag in CONTAINERS else ""
            one = _Element(tag, f"{above.path}/{step}" if step else above.path, named and tag not in TEXT_TAGS, above, len(found))
            stack.append(one)
            elements.append(one)
    add(html[at:])
    close(0)
    _mark_skipped(elements)
    pieces, places = [], []
    for one, text, size in found:
        places.append(len(pieces))
        if not one.skipped:
            pieces.append(unescape(text))
            one.size += size
    places.append(len(pieces))
    for one in reversed(elements[1:]):
        one.parent.size += one.size
    for one in elements:
        one.start, one.end = places[one.start], places[one.end]
    return pieces, [root, *(e for e in elements[1:] if e.tag in CONTAINERS and not e.skipped)]


def main_path(containers: list[_Element]) -> str:
    """Path of the article around most of the readable text, or of the innermost container with all of it."""
    root = containers[0]
    one, article = [c for c in containers if c.size >= MAIN_SHARE * root.size][-1], None
    while one:
        article = one if one.tag in ARTICLES else article
        one = one.parent
    return (article or [c for c in containers if c.size == root.size][-1]).path


def _at(containers: list[_Element], path: str | None) -> list[_Element]:
    """The containers at ``path``, without those inside another."""
    found, done = [], 0
    for c in containers:
        if c.path == path and c.start >= done:
            found.append(c)
            done = c.end
    return found


def page_text(html: str | None, path: str | None) -> str:
    """Text of the containers at ``path``, or at the page's own main path if that holds more."""
    pieces, containers = read_page(html)
    chosen, own = _at(containers, path), _at(containers, main_path(containers))
    if sum(c.size for c in chosen) < sum(c.size for c in own) or not chosen:
        chosen = own
    return " ".join("".join(" " + "".join(pieces[c.start:c.end]) for c in chosen).split())


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``(page_id, url, html)``.

    Null or empty html gives an empty text. Pages without a valid host vote together.
    """

    def vote(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [read_page(html)[1] for html in part]
            yield pd.DataFrame({"path": [main_path(c) for c in found], "size": [c[0].size for c in found]})

    @F.pandas_udf("string")
    def extract(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, path in parts:
            yield pd.Series([page_text(h, p) for h, p in zip(html, path)], dtype=object)

    # Spark would run a deterministic function again for the filter on its result.
    vote = F.pandas_udf(vote, "path string, size long").asNondeterministic()
    host = F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))
    votes = (pages.select(host.alias("host"), vote("html").alias("v")).where("v.size > 0")
             .groupBy("host", "v.path").agg(F.count("*").alias("votes")))
    most = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    winners = (votes.withColumn("place", F.row_number().over(most)).where("place = 1")
               .select(F.col("host").alias("voted_host"), F.col("path").alias("voted"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long"))).alias("voted_part")))
    return (pages.select("page_id", "url", "html", host.alias("host"),
                         F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).alias("part"))
            .join(winners, (F.col("host") == F.col("voted_host")) & (F.col("part") == F.col("voted_part")), "left")
            .select("page_id", "url", extract("html", "voted").alias("text")))
