"""Main text of web pages, without boilerplate that markup names or that a host repeats."""

from __future__ import annotations

import re
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.llm.common import BLANKS, stored
from careatlas.llm.url_filter import host_of

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)"
    r"|<(script|style|noscript|template|title|textarea|svg|iframe)\b.*?(?:</\1\s*>|$)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+[^>]*+)(?:>|$)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SPACE = re.compile(BLANKS)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying loses nothing
_NO_KEYS = np.empty(0, np.int64)

# Elements that start and end a block of text; others run on inside it.
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
# Elements that hold no main text; a header inside the article holds its title.
ASIDES = frozenset("aside button dialog footer form head menu nav select".split())
# Words in class, id or role that mark the same kinds of element.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus menu modal "
    "nav navbar navigation newsletter notice popup promo related replies share sidebar social sponsored subscribe".split()
)
# Of these, the ones that hold articles of their own: teasers and comments. An article inside another one,
# such as a form or a layout named "has-sidebar", is the page's.
OWN_ARTICLES = frozenset("aside button dialog footer head menu nav select".split())
OWN_ARTICLE_WORDS = frozenset("comment comments disqus promo related replies sponsored".split())

# What a start tag ends by itself, and the elements that this doesn't reach beyond.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ROWS = frozenset("tbody tfoot thead".split())
_IN_LISTS = BLOCKS - {"address", "div", "p"}
_TABLE = frozenset(("table",))
_ENDED = {tag: [(frozenset(("p",)), BLOCKS)] for tag in BLOCKS - _ROWS - {"tr", "head", "body", "html"}}
for _tags, _ended, _until in (
    (("li",), ("li",), _IN_LISTS), (("dd", "dt"), ("dd", "dt"), _IN_LISTS), (_HEADINGS, _HEADINGS, BLOCKS), (("option",), ("option",), BLOCKS),
    (("td", "th"), ("td", "th"), _TABLE), (("tr",), ("td", "th", "tr"), _TABLE), (_ROWS, ("td", "th", "tr", *_ROWS), _TABLE),
):
    for _tag in _tags:
        _ENDED.setdefault(_tag, []).append((frozenset(_ended), _until))

# What an end tag doesn't reach beyond; for others, every block.
_STOPS = {tag: _TABLE | MAIN for tag in (*BLOCKS, "td", "th")} | dict.fromkeys((*MAIN, "body", "html"), frozenset())


@dataclass
class Page:
    """Blocks of a page: of its articles, and outside them with whether markup names them as boilerplate."""

    has_article: bool = False
    article: list[str] = field(default_factory=list)
    outside: list[tuple[str, bool]] = field(default_factory=list)


class _Place(NamedTuple):
    """What the open elements say about the text inside them."""

    main: bool = False         # inside an article or main element
    aside: bool = False        # inside boilerplate, seen from there
    own_articles: bool = False  # that boilerplate has articles of its own
    around: int = 0            # boilerplate elements around, however far out
    level: int = -1            # of the article: boilerplate elements around it; -1 outside articles


def _inside(place: _Place, tag: str, attributes: str) -> _Place:
    """The place inside a new element."""
    if place.own_articles:
        return place
    if tag in MAIN:
        return place._replace(main=True, aside=False, level=place.around if tag == "article" else -1)
    words: set[str] = set()
    if tag not in ("html", "body") and "=" in attributes:
        words.update(re.split(r"[^a-z]+", " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()))
    if tag in ASIDES or tag == "header" and not place.main or not ASIDE_WORDS.isdisjoint(words):
        own = tag in OWN_ARTICLES or not OWN_ARTICLE_WORDS.isdisjoint(words)
        return place._replace(aside=True, own_articles=own, around=place.around + 1)
    return place


def _innermost(opened: list[tuple[str, _Place]], tags: Container[str], until: Container[str]) -> int | None:
    """Where the innermost of ``tags`` is open, with those of them right around it; None if ``until`` comes first."""
    found = None
    for i in range(len(opened) - 1, -1, -1):
        if opened[i][0] in tags:
            found = i
        elif found is not None or opened[i][0] in until:
            break
    return found


def parse(html: str) -> Page:
    """Split a page into blocks.

    Elements left open, also by a cut page, reach to the end of what holds them, or to the
    tag that ends them in HTML. A stray end tag doesn't end the article around it. Of articles
    inside boilerplate, those with the least of it around them count.
    """
    page, text, articles = Page(), [], []
    opened: list[tuple[str, _Place]] = []  # open elements, and the place around each
    place = _Place()

    def close_block() -> None:
        block = _SPACE.sub(" ", unescape("".join(text))).strip(" ")
        text.clear()
        if block and place.main and not place.aside:
            articles.append((block, place.level))
        elif block and not place.main:
            page.outside.append((block, place.aside))

    def move(to: _Place) -> None:
        nonlocal place
        if to != place:
            close_block()
            place = to

    def leave(i: int | None) -> None:
        if i is not None:
            move(opened[i][1])
            del opened[i:]

    at = 0
    for m in _MARKUP.finditer(html):
        text.append(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close_block()
        elif tag in ("br", "td", "th"):
            text.append(" ")
        if m["end"]:
            i = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag or opened[i][0] in _STOPS.get(tag, BLOCKS)), None)
            leave(i if i is not None and opened[i][0] == tag else None)
            continue
        if opened and opened[-1][0] == "head" and tag not in VOID:
            leave(len(opened) - 1)
        for ended, until in _ENDED.get(tag, ()):
            leave(_innermost(opened, ended, until))
        if tag not in VOID:
            opened.append((tag, place))
            move(_inside(place, tag, m["more"]))
            page.has_article |= place.main
    text.append(html[at:])
    close_block()
    least = min((level for _, level in articles if level >= 0), default=0)
    page.article = [block for block, level in articles if level <= least]
    return page


def run_keys(stream: list[str], least: int) -> np.ndarray:
    """A 64-bit hash of each run of ``least`` tokens, by its start."""
    n = len(stream) - least + 1
    if n < 1:
        return np.empty(0, np.int64)
    tokens, keys = pd.util.hash_array(np.array(stream, object)), np.zeros(n, np.uint64)
    for i in range(least):
        keys = keys * _FACTOR + tokens[i : i + n]
    return keys.view(np.int64)


def repeated_tokens(streams: list[list[str]], least: int, elsewhere: np.ndarray = _NO_KEYS) -> list[np.ndarray]:
    """For each page's tokens, whether a run of ``least`` or more that holds them is also on another page.

    The streams are joined and all suffixes sorted by their first ``least`` tokens,
    doubling the sorted length each time. Equal neighbours are repeated runs, and so
    are those whose ``run_keys`` are among ``elsewhere``, from pages not given here.
    """
    sizes = np.array([len(s) + 1 for s in streams])
    page = np.repeat(np.arange(len(streams)), sizes)
    ends = np.cumsum(sizes) - 1
    numbers: dict[str, int] = {}
    tokens = np.zeros(len(page), np.int64)
    inside = np.ones(len(page), bool)
    inside[ends] = False
    tokens[inside] = [numbers.setdefault(t, len(numbers)) for s in streams for t in s]
    tokens[ends] = len(numbers) + np.arange(len(streams))  # no run crosses pages

    rank, length = tokens, 1
    while length < least:
        step = min(length, least - length)
        later = np.full(len(rank), -1)
        later[: max(0, len(rank) - step)] = rank[step:]
        rank = np.unique(rank * (len(rank) + len(numbers) + 2) + later + 1, return_inverse=True)[1]
        length += step
    order = np.lexsort((page, rank))
    first = np.flatnonzero(np.append(True, np.diff(rank[order]) != 0))
    last = np.append(first[1:], len(order)) - 1
    shared = (page[order[first]] != page[order[last]])[rank]  # ranks are numbered in order
    if len(elsewhere):
        for stream, start in zip(streams, ends - sizes + 1):
            keys = run_keys(stream, least)
            shared[start : start + len(keys)] |= np.isin(keys, elsewhere)
    marks = np.zeros(len(page) + least + 1, np.int64)
    starts = np.flatnonzero(shared)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + least, -1)
    covered = np.cumsum(marks)[: len(page)] > 0
    return [covered[e - n + 1 : e] for e, n in zip(ends, sizes)]


def _own_tokens(block: list[str], repeated: np.ndarray, least: int) -> list[str]:
    """A block without its repeated runs. Shorter runs go only if they are the whole block.

    Else a few common words at its edge would go with a repeated block beside it.
    """
    runs = [(r, [t for t, _ in run]) for r, run in groupby(zip(block, repeated), key=lambda x: bool(x[1]))]
    return [t for r, run in runs if not r or len(run) < min(least, len(block)) for t in run]


def tokens_of(blocks: Iterable[str]) -> list[str]:
    return [t for text in blocks for t in text.split(" ")]


def unique_text(blocks: list[list[tuple[str, bool]]], least: int, elsewhere: np.ndarray = _NO_KEYS) -> list[str]:
    """The text of each page that markup doesn't name as boilerplate and other pages don't repeat."""
    streams = [tokens_of(text for text, _ in page) for page in blocks]
    out = []
    for page, stream, repeated in zip(blocks, streams, repeated_tokens(streams, least, elsewhere)):
        kept, at = [], 0
        for text, known in page:
            n = text.count(" ") + 1
            own = _own_tokens(stream[at : at + n], repeated[at : at + n], least)
            at += n
            if own and not known:
                kept.append(" ".join(own))
        out.append("\n".join(kept))
    return out


def main_text(pages: DataFrame, least: int = 8, shard_pages: int = 1000) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    A page's article or main element is its text, whatever other pages
    repeat of it. On pages without one, text that markup doesn't name as boilerplate
    counts, except runs of ``least`` or more tokens that another page of the host has too.
    For those runs the text outside articles of all pages is sorted by suffix, host
    by host; hosts with over ``shard_pages`` pages are dealt to shards of about that size,
    and runs that several shards of a host have are found by grouping their hashes.

    Blocks are one-spaced, trimmed and joined by newlines. Returns page_id, url,
    text and n_chars. NULL and empty pages have an empty text. Pages without a
    host are one host. Repeated rows each return their row. Rows are one page only if
    page_id and html are both equal; else what they share counts as repeated.
    """
    # Ids travel as text: in a batch with a NULL among them, pandas would round large numbers.
    whole = pages.select(F.col("page_id").cast("string"), "url", F.coalesce("html", F.lit("")).alias("html"))

    def articles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [parse(h) for h in batch["html"]]
            own = np.array([p.has_article for p in parsed], bool)
            out = batch[["page_id", "url"]].assign(text=["\n".join(p.article) for p in parsed])
            yield out[own]

    def outsides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [parse(h) for h in batch["html"]]
            yield batch[["page_id", "url", "host", "digest"]].assign(
                has_article=[p.has_article for p in parsed],
                blocks=[[t for t, _ in p.outside] for p in parsed],
                known=[[k for _, k in p.outside] for p in parsed],
            )

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [np.unique(run_keys(tokens_of(b), least)) for b in batch["blocks"]]
            some = batch[["host", "shard"]].loc[batch.index.repeat([len(k) for k in keys])]
            yield some.assign(key=np.concatenate([_NO_KEYS, *keys]))

    def unique(group: pd.DataFrame, elsewhere: pd.DataFrame) -> pd.DataFrame:
        same = group.groupby(["page_id", "digest"], dropna=False, sort=False).ngroup()
        firsts = group[~same.duplicated()]
        texts = unique_text([list(zip(b, k)) for b, k in zip(firsts["blocks"], firsts["known"])], least, elsewhere["key"].to_numpy())
        out = group[["page_id", "url"]].assign(text=[texts[i] for i in same])
        return out[~group["has_article"]]

    shape = "page_id string, url string, text string"
    hosted = whole.withColumns({"host": host_of("url"), "digest": F.md5("html")})
    streams = hosted.mapInPandas(
        outsides, "page_id string, url string, host string, digest string, has_article boolean, blocks array<string>, known array<boolean>")
    shards = stored(hosted.groupBy("host").agg(F.ceil(F.count("*") / shard_pages).alias("shards")), "hosts")
    dealt = stored(streams.join(shards, "host").withColumn("shard", F.pmod(F.xxhash64("page_id", "digest"), "shards")), "outside")
    # A shard gives each run once, so a run has no more rows than its host has shards.
    seen = stored(dealt.where("shards > 1").select("host", "shard", "blocks").mapInPandas(runs, "host string, shard long, key long"), "runs")
    several = seen.groupBy("host", "key").agg(F.min("shard").alias("first"), F.max("shard").alias("last")).where("first < last")
    shared = seen.join(several, ["host", "key"], "left_semi")
    others = dealt.groupBy("host", "shard").cogroup(shared.groupBy("host", "shard")).applyInPandas(unique, shape)
    return whole.mapInPandas(articles, shape).union(others).withColumns({
        "page_id": F.col("page_id").cast(pages.schema["page_id"].dataType), "n_chars": F.length("text").cast("long")})
