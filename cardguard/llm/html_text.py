"""Main text of web pages, found with one style tree for each site.

The element trees of a site's pages are merged: elements with the same names and
classes from the root down are one node.  A node's importance is the larger of two
entropies over the pages that hold it, each between 0 and 1: of its layouts (the
sequences of its child elements) and, on average, of its texts.  A text of its own is
judged the same way.  What looks and reads alike on most pages is unimportant and is
removed from every page, with the branches that hold nothing else.

Names and classes that tell an element's part in the page (nav, article, "cookie-notice")
weigh more than any entropy, because adverts and menus may differ on every page.

Copies of an article must not make it look like a template, so pages with the same
longest text count once.  A page of an unknown site is judged by names alone.  Null or
empty html gives an empty text; repeated rows are treated one by one; other columns are
ignored.  Html of any length and nesting is read once from start to end, broken or not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardguard.llm.urls import address_parts
from cardguard.session import new_work_dir, ship_package

# Pages of a site that must share a text or layout before it can be a template.
MIN_PAGES = 3
# Importance below which a text or an element is removed.
MIN_IMPORTANCE = 0.3

UNKNOWN, ARTICLE, TEMPLATE, ASIDE = 0, 1, 2, 3

# Elements that flow inside a line; all others start a new block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
                   "meter output progress q rp rt ruby s samp select small span strike strong sub sup textarea time tt "
                   "u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
# An opening tag that ends open elements of these names, whose end tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}, "option": {"option"}}

TEMPLATE_TAGS = frozenset("nav header footer form menu button select object svg canvas audio video noscript "
                          "template".split())
ASIDE_TAGS = frozenset(["aside", "dialog"])
ARTICLE_NAMES = frozenset(["article", "main", "articlebody"])
TEMPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead footer copyright contentinfo "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice "
    "notices alert popup modal newsletter subscribe signup login search share sharing social toolbar".split())
# Parts whose own articles are not the page's article.
ASIDE_NAMES = frozenset("aside sidebar complementary comment comments disqus replies respond related recommended "
                        "widget dialog".split())
# A class such as "no-sidebar" or "menu-open" describes a state, not the element's part.
STATES = frozenset("no not has with without free open closed enabled disabled".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+)>""")
NAMES = re.compile(r"""(?<![^\s"'/])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# White space that is not a single blank already.
BLANKS = re.compile(r"[\t-\r ]{2,}|[\t-\r]")

PARTS = "node long, is_text boolean, feature long, page long"


@lru_cache(maxsize=1 << 14)
def _node(label: str, parent: int) -> int:
    return _hash(label, parent)


def _hash(text: str, seed: int = 0) -> int:
    digest = blake2b(text.encode("utf-8", "replace"), digest_size=8, salt=(seed & (2**64 - 1)).to_bytes(8, "big"))
    return int.from_bytes(digest.digest(), "big", signed=True)


@lru_cache(maxsize=1 << 14)
def describe(tag: str, attributes: str) -> tuple[str, int]:
    """An element's label in the tree (tag and names, digits left out) and its part in the page."""
    names = sorted({name for _, value in NAMES.findall(attributes) for name in value.strip("\"'").lower().split()})
    label = re.sub(r"\d+", "#", " ".join([tag, *names]))
    if tag in ASIDE_TAGS:
        return label, ASIDE
    found = {ARTICLE} if tag in ARTICLE_NAMES else {TEMPLATE} if tag in TEMPLATE_TAGS else set()
    for name in names:
        words = re.split(r"[-_]+", name)
        if name in ARTICLE_NAMES:
            found.add(ARTICLE)
        elif STATES.isdisjoint(words):
            ends = {words[0], words[-1]}
            if ends & ASIDE_NAMES:
                found.add(ASIDE)
            elif ends & TEMPLATE_NAMES and tag not in ARTICLE_NAMES:
                found.add(TEMPLATE)
    return label, max(found, default=UNKNOWN)


class PageReader:
    """The text blocks of one page: (part of the page, tree node, text) in page order."""

    def __init__(self, html: str):
        self.blocks: list[tuple[int, int, str]] = []
        self.children: dict[int, list[str]] = {}
        # open elements: tag, tree node, part of the page, whether it starts a block
        self._open: list[tuple[str, int, int, bool]] = [("", 0, UNKNOWN, True)]
        self._count: Counter[str] = Counter()
        self._text: list[str] = []
        self._read(html)
        self._flush()

    def _read(self, html: str) -> None:
        at = 0
        while at < len(html):
            start = html.find("<", at)
            if start < 0:
                start = len(html)
            if start > at:
                self._add(html[at:start])
            if html.startswith("<!--", start):
                at = html.find("-->", start + 4) + 3
            elif tag := TAG.match(html, start):
                at = self._tag(html, tag)
            elif html[start + 1:start + 2] in ("!", "?", "/") or html[start + 1:start + 2].isalpha():
                at = html.find(">", start) + 1
            else:  # a plain "<", or the end
                self._add(html[start:start + 1])
                at = start + 1
                continue
            if at <= start:  # cut off inside a tag or a comment
                return

    def _add(self, text: str) -> None:
        if self._open[-1][2] < TEMPLATE:
            self._text.append(unescape(text))

    def _tag(self, html: str, tag: re.Match) -> int:
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if closing:
            self._close(name)
        elif name in RAW:
            end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, tag.end())
            return len(html) if end is None else html.find(">", end.end()) + 1 or len(html)
        elif name == "br":
            self._text.append(" ")
        elif name in VOID:
            if name not in INLINE:
                self._flush()
        elif name not in ("html", "head", "body"):
            self._start(name, attributes)
        return tag.end()

    def _start(self, name: str, attributes: str) -> None:
        inline = name in INLINE
        if inline and name not in TEMPLATE_TAGS and "class" not in attributes:
            return
        label, part = describe(name, attributes)
        if inline and part < TEMPLATE:
            return
        if not inline:
            self._flush()
            while not self._open[-1][3] or self._open[-1][0] == "p" or self._open[-1][0] in ENDS.get(name, ()):
                self._pop()
        _, parent, around, _ = self._open[-1]
        if part == UNKNOWN or (part == ARTICLE and around == ASIDE) or (around == ARTICLE and "header" in label.split()):
            part = around
        elif part == TEMPLATE:
            part = max(part, around)
        self.children.setdefault(parent, []).append(label)
        self._open.append((name, _node(label, parent), part, not inline))
        self._count[name] += 1

    def _pop(self) -> str:
        name = self._open.pop()[0]
        self._count[name] -= 1
        return name

    def _close(self, name: str) -> None:
        if name not in INLINE:
            self._flush()
        if self._count[name]:
            while self._pop() != name:
                pass

    def _flush(self) -> None:
        """End a block of text."""
        if not self._text:
            return
        text = BLANKS.sub(" ", "".join(self._text)).strip(" ")
        self._text.clear()
        if text:
            _, node, part, _ = next(e for e in reversed(self._open) if e[3])
            self.blocks.append((part, node, text))


def tree_parts(html: str) -> Iterator[tuple[int, bool, int, int]]:
    """What a page adds to its site's tree: (node, is_text, layout or text, page), names told apart by hashes."""
    page = PageReader(html)
    unknown = {(node, text) for part, node, text in page.blocks if part == UNKNOWN}
    if unknown:
        longest = _hash(max((text for part, _, text in page.blocks if part < TEMPLATE), key=lambda t: (len(t), t)))
        for node, text in unknown:
            yield node, True, _hash(text, node), longest
        for node in {node for node, _ in unknown}:
            yield node, False, _hash("\n".join(page.children.get(node, ()))), longest


def main_text(html: str, unimportant: set[int]) -> str:
    """The page's blocks without templates and without what the site's tree found unimportant."""
    return "\n".join(text for part, node, text in PageReader(html).blocks if part == ARTICLE or (
        part == UNKNOWN and node not in unimportant and _hash(text, node) not in unimportant))


def _parts_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("host", pa.string()), ("node", pa.int64()), ("is_text", pa.bool_()), ("feature", pa.int64()),
                        ("page", pa.int64())])
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            parts = [(host, *part) for part in tree_parts(html.as_py())]
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*parts), schema)], schema=schema)


def _texts_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "", set(low.as_py() or ())) for html, low in zip(batch["html"], batch["low"])]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["row", "text", "n_chars"])


def site_trees(pages: DataFrame) -> DataFrame:
    """The merged trees of all sites: how many pages (n) share each element's layout or text.

    ``pages`` holds host and html.  Everything is counted map-side first, so a site with
    most of the pages costs no task more than its tree's size.
    """
    parts = pages.filter("host <> '' and html is not null").mapInArrow(_parts_of_pages, f"host string, {PARTS}")
    return parts.distinct().groupBy("host", "node", "is_text", "feature").agg(F.count("*").alias("n"))


def unimportant_parts(shared: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """Per site (host) the hashes of its tree's unimportant elements and texts."""
    # n equal pages out of m give the entropy log(n) / log(m); m comes from the node's layouts
    log_n = F.log(F.col("n").cast("double"))
    text, layout = F.col("is_text"), ~F.col("is_text")
    nodes = shared.groupBy("host", "node").agg(
        F.sum(F.when(layout, F.col("n"))).alias("m"),
        F.sum(F.when(layout, F.col("n") * log_n)).alias("same_layout"),
        F.avg(F.when(text, log_n)).alias("same_text")).filter(F.col("m") >= min_pages)
    log_m = F.log(F.col("m").cast("double"))
    importance = F.greatest(1 - F.col("same_layout") / F.col("m") / log_m, 1 - F.col("same_text") / log_m)
    elements = nodes.filter(importance < min_importance).select("host", F.col("node").alias("part"))
    repeated = shared.filter(text & (F.col("n") >= min_pages)).join(nodes, ["host", "node"])
    texts = repeated.filter(1 - log_n / log_m < min_importance).select("host", F.col("feature").alias("part"))
    return elements.union(texts).groupBy("host").agg(F.collect_set("part").alias("low"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                 min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """The main text of every page: ``keep`` columns, text, n_chars (code points).

    The trees are written first, as several steps read them, and so are their unimportant
    parts: Spark then knows their size and sends them to all tasks only if they are small;
    else the pages are joined by site.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host: Column = address_parts(F.col(url_col))[0]
    read = pages.select(F.struct(*keep).alias("row"), F.coalesce(host, F.lit("")).alias("host"), F.col(html_col).alias("html"))
    folder = new_work_dir(spark, "site-trees")
    site_trees(read.select("host", "html")).write.parquet(f"{folder}/trees")
    unimportant_parts(spark.read.parquet(f"{folder}/trees"), min_pages, min_importance).write.parquet(f"{folder}/low")
    schema = read.select("row").schema.add("text", "string").add("n_chars", "long")
    return read.join(spark.read.parquet(f"{folder}/low"), "host", "left").select("row", "html", "low").mapInArrow(
        _texts_of_pages, schema).select("row.*", "text", "n_chars")
