"""The main text of web pages.

What belongs to a site and not to a page stands on its other pages too. Pages are put
in order by host and path, and each is compared with the nearest one of its host: their
text lines are aligned by longest common subsequence, and shared lines are deleted.

Markup goes first, as some pages name their parts. Elements that are furniture by their
name, role or class (menus, adverts, forms, comments) are left out. A page that marks its
article keeps exactly that: an article may quote what another one says, and a menu may
differ from page to page, so a comparison could only do harm there.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.alignment import common
from eventlake.sources.tables import read_table

#: Pages that share this part of their text, by length, are versions of one page.
SAME_PAGE = 0.8
#: Sampled pages for each range of addresses, on average.
DRAWS = 16

# Elements whose content is no markup, or no text of the page.
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template", "svg", "object", "select", "math"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr",
    "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
    "tfoot", "th", "thead", "tr", "ul"}
# Blocks that end by themselves where the next block starts.
_SHORT = {"p", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "td", "th", "tr"}

# Furniture by element, by role, and by the words of a class or id.
_FURNITURE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button"}
_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar", "navigation",
          "search", "toolbar"}
_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "commentlist", "comments", "consent", "cookie", "cookies", "copyright", "disqus", "footer", "gdpr", "login",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination",
    "popup", "promo", "promotion", "recommended", "related", "replies", "respond", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "widgets"}
# A class that starts with one of these tells how a part looks or what stands beside it.
_ABOUT = {"has", "is", "no", "with", "without"}

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*+"|'[^']*+')*+|[^>]*)(?:>|\Z))""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_TELLING = re.compile("class|id|role|hidden|style", re.I)

OTHER, MAIN, ARTICLE, LEFT_OUT = 0, 1, 2, 3


def _named(attributes: str) -> tuple[bool, bool]:
    """Whether an element's attributes make it furniture, and whether they make it a header."""
    found = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)}
    if "hidden" in found or "display:none" in found.get("style", "").replace(" ", "") or found.get("role") in _ROLES:
        return True, False
    header = False
    for name in f"{found.get('class', '')} {found.get('id', '')}".split():
        words = re.split("[^a-z]+", name)
        if words[0] in _ABOUT:
            continue
        if not _NAMES.isdisjoint(words):
            return True, False
        header = header or "header" in words
    return False, header


def lines(page: str) -> list[tuple[str, int]]:
    """Text blocks of a page in order, each with where it stands: in an article, in the main part or elsewhere.

    Furniture is left out. White space inside a block is one blank, and ``<br>`` is white space.
    """
    out: list[tuple[str, int]] = []
    block: list[str] = []
    within = [("", OTHER)]  # open elements that matter, and what their text is

    def end_block() -> None:
        text = " ".join("".join(block).split())
        if text:
            out.append((text, within[-1][1]))
        block.clear()

    at = 0
    while True:
        tag = _TAG.search(page, at)
        if within[-1][1] != LEFT_OUT:
            block.append(html.unescape(page[at:tag.start() if tag else len(page)]))
        if not tag:
            end_block()
            return out
        at = tag.end()
        closing, name, attributes = tag.group(1), (tag.group(2) or "").lower(), tag.group(3)
        if not name:
            continue
        if name in _BLOCKS:
            end_block()
            if within[-1][0] in _SHORT and (name in _SHORT or closing):
                within.pop()
        elif name == "br":
            block.append(" ")
        if closing:
            if any(name == n for n, _ in within):  # never the outermost, which has no name
                while within.pop()[0] != name:
                    pass
            continue
        if name in _RAW:
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if name in _VOID or attributes.endswith("/") and name not in _BLOCKS:
            continue
        if name in ("html", "body"):
            within = [("", OTHER)]
            continue
        where = within[-1][1]
        if name in ("article", "main"):
            # None of these holds an article, so one that seems to was never closed.
            while within[-1][0] in ("head", "nav", "header", "footer", "form"):
                within.pop()
            where = within[-1][1]
        named, header = _named(attributes) if where != LEFT_OUT and _TELLING.search(attributes) else (False, False)
        header = (header or name == "header") and where != ARTICLE
        if where == LEFT_OUT or named and name != "main" or name in _FURNITURE or header:
            kind = LEFT_OUT
        elif name == "article":
            kind = LEFT_OUT if where == ARTICLE else ARTICLE  # articles inside one are comments on it
        else:
            kind = max(where, MAIN) if name == "main" else where
        if kind != where or name in ("article", "main", "div", "section", "header", "nav", "footer", "aside", "form") \
                or kind == LEFT_OUT and name not in _SHORT:
            within.append((name, kind))


def own_lines(page: list[tuple[str, int]], others: list[list[tuple[str, int]]]) -> list[str]:
    """The lines that make up a page's main text, given ``lines`` of it and of its nearest pages.

    The lines of a marked article are all kept. Otherwise lines shared with the first
    of the other pages are deleted, unless so much is shared that it is the same page
    again; then the next one is taken.
    """
    best = max((where for _, where in page), default=OTHER)
    own = [text for text, where in page if where == best]
    if best == ARTICLE:
        return own
    for other in others:
        shared = common(own, [text for text, _ in other])
        if sum(len(own[i]) for i in shared) < SAME_PAGE * sum(map(len, own)):
            gone = set(shared)
            return [text for i, text in enumerate(own) if i not in gone]
    return own


def _key() -> Column:
    """Host, path and id of a page as one text that orders pages by address."""
    rest = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*:(?=//)|[?#].*$", "")
    host = F.lower(F.regexp_extract(rest, "^//([^/]*)", 1))
    path = F.regexp_replace(F.regexp_replace(rest, "^//[^/]*", ""), r"(?:/|\.html?)+$", "")
    return F.concat_ws("\n", host, path, F.coalesce(F.col("page_id").cast("string"), F.lit("")))


def _ranges(keys: DataFrame) -> Column:
    """Number of a key's range: the ranges hold about equally many pages each, whatever their hosts."""
    ranges = 4 * int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chance = ranges * DRAWS / max(1, keys.count())
    drawn = keys.filter(F.shiftrightunsigned(F.xxhash64("key"), 11) / float(1 << 53) < chance)
    drawn = sorted(row.key for row in drawn.collect())
    cuts = sorted({drawn[len(drawn) * i // ranges] for i in range(1, ranges)}) if drawn else []
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<string>"), lambda cut: cut <= F.col("key")))


def _near(page: dict, others: list[dict | None]) -> list[list[tuple[str, int]]]:
    """The lines of those of the other pages that share the host, the nearest address first."""
    same = [o for o in others if o and page["host"] and (o["range"], o["host"]) == (page["range"], page["host"])]
    same.sort(key=lambda o: -len(os.path.commonprefix([page["path"], o["path"]])))
    return [o["lines"] for o in same]


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages that come in order of range and key, each compared with the pages next to it."""
    before = page = kind = None

    def texts(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r["page_id"] for r, _ in rows], kind), pa.array([r["url"] for r, _ in rows], pa.string()),
             pa.array(["\n".join(own_lines(r["lines"], near)) for r, near in rows], pa.string())],
            names=["page_id", "url", "text"])

    for batch in batches:
        kind, done = batch.schema.field("page_id").type, []
        for after in batch.to_pylist():
            after["host"], after["path"], _ = after["key"].split("\n", 2)
            after["lines"] = lines(after.pop("html") or "")
            if page and not page["guest"]:
                done.append((page, _near(page, [before, after])))
            before, page = page, after
        yield texts(done)
    if page and not page["guest"]:
        yield texts([(page, _near(page, [before]))])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page, as ``page_id``, ``url`` and ``text``.

    Blocks are joined by line breaks; character references are decoded. A null or empty
    page has an empty text. Pages without a host in their address are compared with none.
    Repeated rows are all kept. Pages lie in ranges of addresses, so that a large host
    is many tasks; each range is given the pages on either side of it as guests.
    """
    keyed = pages.select("page_id", "url", "html", _key().alias("key"))
    cut = _ranges(keyed.select("key"))
    ends = keyed.select("key", cut.alias("range")).groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    order = Window.orderBy("range")  # one row for each range
    hosts = ends.select(F.lag("range").over(order).alias("range"), F.col("first").alias("key")).unionByName(
        ends.select(F.lead("range").over(order).alias("range"), F.col("last").alias("key")))
    guests = (keyed.join(F.broadcast(hosts.filter("range IS NOT NULL")), "key")  # two rows for each range
              .groupBy("range", "key").agg(F.min(F.struct("page_id", "url", "html")).alias("page"))
              .select("page.*", "key", "range", F.lit(True).alias("guest")))
    rows = keyed.select("*", cut.alias("range"), F.lit(False).alias("guest")).unionByName(guests)
    rows = rows.repartition("range").sortWithinPartitions("range", "key", "url", "html")
    return rows.mapInArrow(_extracted, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of all pages with its length in code points."""
    return main_texts(read_table(spark, base, "pages")).select(
        "*", F.char_length("text").cast("bigint").alias("n_chars"))
