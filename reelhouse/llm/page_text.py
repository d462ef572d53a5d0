"""Main text of web pages.

Markup tells a lot: an ``article`` or ``main`` element holds the text, and
menus, adverts, forms or comments are known by tag, role or class.  What it
leaves open, repeats settle.  All pages of a host are read as one token stream,
and its suffixes are grouped by their first tokens.  Blocks made up of runs that
the host repeats are boilerplate and go:

* on a page without such an element, runs that stand in several different texts;
* inside an ``article`` or ``main`` element, only runs that most pages of the host
  have.  So a notice in every article goes, but a passage that some articles or
  versions of one share stays.

Pages with the same blocks count as one text, so an article under two addresses
stays, as do quotes inside blocks.

Spark does the grouping, so the suffix array of a large host is spread over many
tasks.  Only as many leading tokens are compared as a run must be long.  Inside
an ``article``, the suffixes that cover each block from end to end are enough.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import stored, table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
#: Elements whose content is never page text; it is not markup either.
RAW = {"script", "style", "noscript", "template", "iframe", "svg", "math", "object", "textarea", "title", "xmp"}
#: Elements around the main text, whatever their class.
AROUND = {"nav", "aside", "footer", "form", "menu", "dialog", "select", "button", "head"}
#: Elements that stand inside a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
MAIN = {"article", "main"}
NAMED = re.compile(r"""\s(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that no name hides.
NEVER_AROUND = {"html", "body", *MAIN, "h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose end tag may be left out: what else ends them, and the elements that hold them.
UNENDED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th", "tr", "thead", "tbody", "tfoot"}, {"table"})),
    "tr": ({"tr", "thead", "tbody", "tfoot"}, {"table"}),
}
TAG_START = re.compile(r"<[a-zA-Z/!?]")
#: Whole class names, ids, roles and labels that mark a part around the main text.
AROUND_NAMES = {"ad", "ads", "adsense", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb",
                "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies",
                "dialog", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation",
                "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "search", "share",
                "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
                "ad-banner", "comment-body", "comment-content", "comment-form", "comment-list", "comment-section",
                "comments-area", "comments-section", "reader-comments", "user-comments", "cookie-banner", "cookie-notice", "main-menu", "main-nav",
                "nav-menu", "related-posts", "search-form", "share-buttons", "site-footer", "site-header", "social-links"}
RUN = 8
#: A run is boilerplate when so many different texts of a host have it.
LEAST_TEXTS = 3
#: The same inside an ``article`` or ``main`` element, where more than half of the host's pages must have it too.
LEAST_ARTICLES = 10
BETWEEN_BLOCKS = "\n\n"


def _named_around(attributes: str) -> bool:
    return any(AROUND_NAMES.intersection((a or b or c).lower().split())
               for a, b, c in NAMED.findall(attributes))


def page_blocks(source: str) -> tuple[list[str], bool]:
    """Text blocks of a page in order, and whether markup settles them.

    With an ``article`` or ``main`` element these are its blocks, and they are
    settled.  Otherwise they are all blocks not marked as something else."""
    blocks: dict[bool, list[str]] = {True: [], False: []}
    pieces: list[str] = []
    main = 0  # open main elements
    hidden: list[str] = []  # open elements of the same name, from the one that hides its content on
    holders = 0  # open lists or tables inside the hiding element, of the sort that holds it
    settled, position = False, 0

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(pieces)).split()):
            blocks[main > 0].append(text)
        pieces.clear()

    def ends_hiding(name: str, closing: bool) -> bool:
        """Whether a tag ends the hiding element without being its end tag."""
        nonlocal holders
        if hidden[0] == "p":
            return name not in INLINE and not (closing and name == "p")
        others, holding = UNENDED.get(hidden[0], ((), ()))
        if name in holding:
            holders += -1 if closing else 1
            return holders < 0
        return not holders and name in others and not (closing and name == hidden[0])

    for mark in MARKUP.finditer(source):
        if mark.start() < position:
            continue
        if not hidden and mark.start() > position:
            pieces.append(source[position:mark.start()])
        position = mark.end()
        name = (mark[2] or "").lower()
        if not name:
            continue
        closing = bool(mark[1])
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(source, position)
            position = end.end() if end else len(source)
            continue
        if hidden:
            if name in MAIN and not (closing or settled or _named_around(mark[3])):
                hidden.clear()  # the hiding element was never closed
            elif ends_hiding(name, closing):
                hidden.clear()
            else:
                if name == hidden[0] and not holders:
                    hidden.pop() if closing else hidden.append(name)
                continue
        if name in INLINE:
            if name in ("br", "img", "wbr") or not closing and name not in EMPTY and _named_around(mark[3]):
                pieces.append(" ")
                if name not in EMPTY:
                    hidden.append(name)
            continue
        end_block()
        if closing:
            main -= name in MAIN and main > 0
        elif name in AROUND or name == "header" and not main or name not in NEVER_AROUND and _named_around(mark[3]):
            if name not in EMPTY and not mark[3].endswith("/"):
                hidden.append(name)
                holders = 0
        elif name in MAIN:
            main += 1
            settled = True
    if not hidden:
        cut_off = TAG_START.search(source, position)
        pieces.append(source[position:cut_off.start() if cut_off else len(source)])
    end_block()
    return blocks[settled], settled


def covering_starts(blocks: list[str], run: int) -> Iterator[int]:
    """Where runs start that cover each block from end to end without reaching
    into another.  Blocks shorter than a run have none."""
    start = 0
    for block in blocks:
        size = block.count(" ") + 1
        if size >= run:
            yield from range(start, start + size - run, run)
            yield start + size - run
        start += size


def own_blocks(blocks: list[str], repeated: set[int], run: int) -> list[str]:
    """Blocks that repeated runs do not cover from end to end."""
    ends = np.cumsum([block.count(" ") + 1 for block in blocks], dtype=int)
    covered = np.zeros((ends[-1] if blocks else 0) + 1, int)
    for start in repeated:
        covered[start] += 1
        covered[min(start + run, len(covered) - 1)] -= 1
    covered = covered.cumsum() > 0
    return [block for block, start, end in zip(blocks, [0, *ends], ends) if not covered[start:end].all()]


def page_suffixes(pages: DataFrame, run: int) -> DataFrame:
    """The suffixes of all pages: ``host``, ``suffix`` (a hash of its first
    ``run`` tokens), ``settled`` (whether markup settles the page), ``text`` (a
    hash of the page's blocks), ``page`` and ``start``, the token it starts at."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            suffixes, starts, sizes, settled, texts = [], [], [], [], []
            for source in batch["html"]:
                blocks, by_markup = page_blocks(source or "")
                tokens = " ".join(blocks).split(" ")
                found = list(covering_starts(blocks, run) if by_markup else range(len(tokens) - run + 1))
                suffixes += [xxhash.xxh3_64_intdigest(" ".join(tokens[start:start + run])) for start in found]
                starts += found
                sizes.append(len(found))
                settled.append(by_markup)
                texts.append(xxhash.xxh3_64_intdigest("\n".join(blocks)))
            yield pd.DataFrame({
                "host": np.repeat(batch["host"].to_numpy(), sizes), "suffix": np.array(suffixes, np.uint64).view(np.int64),
                "settled": np.repeat(np.array(settled, bool), sizes), "text": np.repeat(np.array(texts, np.uint64).view(np.int64), sizes),
                "page": np.repeat(batch["page"].to_numpy(), sizes), "start": np.array(starts, np.int32)})

    return pages.select("host", "page", "html").mapInPandas(
        find, "host long, suffix long, settled boolean, text long, page long, start int")


def boilerplate_starts(pages: DataFrame, run: int) -> DataFrame:
    """``page`` and the ``starts`` of its runs that are boilerplate of its host,
    for pages that have any."""
    key = ["host", "suffix", "settled"]
    enough = F.when(F.col("settled"), (F.col("texts") >= LEAST_ARTICLES) & (2 * F.col("texts") > F.col("pages"))).otherwise(
        F.col("texts") >= LEAST_TEXTS)
    # Plain counts are no lower than those of different texts, and leave few suffixes to look at closely.
    frequent = stored(page_suffixes(pages, run).groupBy(key).agg(F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
                      .join(pages.groupBy("host").agg(F.count("*").alias("pages")), "host").where(enough).drop("texts"),
                      "frequent-suffixes")
    found = stored(page_suffixes(pages, run).join(frequent, key), "suffixes")
    repeated = found.groupBy(*key, "pages").agg(F.count_distinct("text").alias("texts")).where(enough)
    return stored(found.join(repeated.select(key), key).groupBy("page").agg(F.collect_set("start").alias("starts")), "boilerplate")


def extract_page_text(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html", run: int = RUN) -> DataFrame:
    """One row per page: id, url and ``text``, its blocks joined by an
    empty line; the empty string when a page has none or is NULL.  Ids may
    repeat or be NULL."""
    id_type, url_type = (pages.schema[c].dataType.simpleString() for c in (id_column, url_column))

    def trim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [BETWEEN_BLOCKS.join(own_blocks(page_blocks(source or "")[0], set() if starts is None else set(starts), run))
                     for source, starts in zip(batch["html"], batch["starts"])]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts})

    columns = [F.col(c).alias(name) for c, name in ((id_column, "id"), (url_column, "url"), (html_column, "html"))]
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1), F.lit("")))
    hosted = pages.select(*columns).withColumn("host", F.xxhash64(host)).withColumn("page", F.xxhash64("host", "html"))
    return (hosted.join(boilerplate_starts(hosted, run), "page", "left").select("id", "url", "html", "starts")
            .mapInPandas(trim, f"id {id_type}, url {url_type}, text string")
            .withColumnsRenamed({"id": id_column, "url": url_column}))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract_page_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
