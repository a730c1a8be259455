"""Extracts the main text of web pages and removes the template of their site.

A template repeats from page to page of a host. Each element of a page gets a hash over
its whole subtree; Spark counts, per host, the different articles beside which a subtree
stands, and those that stand beside many are deleted. Edited copies of an article count
as one. Markup that names its own purpose, such as nav or a class "sidebar", goes even
where a host has too few pages to tell, unless it is wrapped around the article.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.fingerprints import likeness, sketch
from shopstream.llm.tables import numbered, release_memory, stored, unpacked

#: Different articles of a host beside which a subtree must stand to be template.
TEMPLATE_ARTICLES = 8
#: Likeness from which two articles count as one, edited.
SAME_ARTICLE = 0.5
#: Articles that are compared with each other in one group, about.
COMPARED = 256
#: Elements without text to read, and elements without content.
SILENT = {"script", "style", "noscript", "template", "title", "iframe", "object", "svg", "canvas", "select", "textarea", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that start a new block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
    "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "td", "th", "tr", "ul",
}
#: Elements that hold a part of a page rather than a piece of prose; only these can be template.
PARTS = {"aside", "details", "dialog", "div", "dl", "footer", "form", "header", "menu", "nav", "ol", "section", "table", "ul"}
#: Elements, and words in a class, id or role, that mark what is not the article.
ASIDE = {"aside", "dialog", "footer", "form", "menu", "nav"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Those of them whose elements often hold articles of their own.
OTHER_ARTICLES = {"comment", "comments", "disqus", "related", "replies"}


class _Element:
    def __init__(self, tag: str, aside: bool, parent: _Element | None):
        self.tag, self.aside, self.parent = tag, aside, parent
        self.content: list[str] = []
        self.hash, self.chars, self.articles, self.mains = 0, 0, 0, 0


class PageReader(HTMLParser):
    """Reads a page into blocks (text, element), each element knowing the hash of its subtree."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = _Element("", False, None)
        self.blocks: list[tuple[str, _Element]] = []
        self.text: list[str] = []
        self.named: list[tuple[_Element, set[str]]] = []
        self.feed(html + "-->" if html.rfind("<!--") > html.rfind("-->") else html)
        self.close()
        while self.at.parent:
            self._leave()
        self._end_block()
        self.named_aside = {element for element, words in self.named if not self._wraps_article(element, words)}

    def _wraps_article(self, element: _Element, words: set[str]) -> bool:
        """Whether an element named as something else holds the article all the same."""
        page = self.at
        if element.mains or element.articles and (element.articles == page.articles or not words & OTHER_ARTICLES):
            return True
        return element.chars > page.chars / 2 and not (page.articles and words & OTHER_ARTICLES)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            block = self.at
            while block.parent and block.tag not in BLOCKS:
                block = block.parent
            self.blocks.append((text, block))
            block.chars += len(text)

    def _leave(self) -> None:
        if self.at.tag in BLOCKS:
            self._end_block()
        element, self.at = self.at, self.at.parent
        element.hash = xxhash.xxh64_intdigest(f"{element.tag}>{''.join(element.content)}") - (1 << 63)
        self.at.content.append(f"<{element.hash}>")
        self.at.chars += element.chars
        self.at.articles += element.articles + (element.tag == "article" and not element.aside)
        self.at.mains += element.mains + (element.tag == "main")
        element.content = []

    def _open(self, *tags: str) -> _Element | None:
        """The innermost open element of these tags within the part of the page being read."""
        element = self.at
        while element.parent and element.tag not in tags:
            if len(tags) > 1 and element.tag in PARTS | {"article", "main", "td"}:
                return None
            element = element.parent
        return element if element.parent else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self._end_block()
            if unclosed := self._open("p", "p") if tag != "li" else self._open("li", "p"):
                while self.at is not unclosed.parent:
                    self._leave()
        if tag not in VOID:
            # Within an article an id is the anchor of a heading or section, named for what it is about.
            telling = ("class", "role") if self._open("article") else ("class", "id", "role")
            words = {word for name, value in attrs if name in telling for word in re.findall("[a-z]+", (value or "").lower())}
            top = tag == "header" and not self._open("article")
            comment = tag == "article" and bool(words & {"comment", "comments", "reply"})
            self.at = _Element(tag, self.at.aside or tag in ASIDE or tag in SILENT or top or comment, self.at)
            if tag not in ("html", "body", "main", "article") and words & ASIDE_WORDS:
                self.named.append((self.at, words & ASIDE_WORDS))

    def handle_endtag(self, tag: str) -> None:
        if element := self._open(tag):
            while self.at is not element.parent:
                self._leave()

    def handle_data(self, data: str) -> None:
        self.at.content.append(data)
        if self.at.tag not in SILENT:
            self.text.append(data)


def read_page(html: str | None) -> tuple[int, list[tuple[str, bool, list[int]]], list[int]]:
    """A hash of the article, the page's blocks, and hashes of parts that may be the article.

    A block is its text, whether it is in the article, and hashes of the parts that hold it.
    The article is the article element with most text, else the main element, else the
    body, without the parts whose markup says that they are something else. In a body,
    parts with over half of its text may be the article.
    """
    page = PageReader(html or "")
    parents, asides = [], []
    for _, element in page.blocks:
        chain = [element]
        while chain[-1].parent:
            chain.append(chain[-1].parent)
        parents.append(chain)
        asides.append(element.aside or not page.named_aside.isdisjoint(chain))
    shown = [chain for chain, aside in zip(parents, asides) if not aside]
    roots = {x for chain in shown for x in chain if x.tag == "article"} or {x for chain in shown for x in chain if x.tag == "main"}
    root = max(roots, key=lambda element: element.chars, default=None)
    half = sum(len(text) for (text, _), aside in zip(page.blocks, asides) if not aside) / 2
    large = set() if root else {x.hash for chain in shown for x in chain if x.tag in PARTS and x.chars > half}
    blocks = []
    for (text, _), chain, aside in zip(page.blocks, parents, asides):
        inside = not aside and (root is None or root in chain)
        most = root.chars / 2 if root and inside else float("inf")
        blocks.append((text, inside, [x.hash for x in chain if x.tag in PARTS and x.chars <= most]))
    return xxhash.xxh64_intdigest("\n".join(text for text, inside, _ in blocks if inside)) - (1 << 63), blocks, list(large)


_PAGE = "article long, blocks array<struct<text: string, inside: boolean, parts: array<long>>>, large array<long>"


def _read(html: pd.Series) -> pd.DataFrame:
    release_memory()
    pages = [read_page(page) for page in html]
    return pd.DataFrame({
        "article": [article for article, _, _ in pages],
        "blocks": [[{"text": text if inside else None, "inside": inside, "parts": parts} for text, inside, parts in blocks] for _, blocks, _ in pages],
        "large": [large for _, _, large in pages],
    })


def _different(sketches: Column) -> Column:
    """Up to TEMPLATE_ARTICLES of the sketches, none of which is like another."""

    def add(found: Column, one: Column) -> Column:
        known = F.exists(found, lambda other: likeness(other, one) >= SAME_ARTICLE)
        return F.when((F.size(found) >= TEMPLATE_ARTICLES) | known, found).otherwise(F.concat(found, F.array(one)))

    return F.aggregate(F.array_sort(sketches), F.array().cast("array<array<int>>"), add)


def template_parts(read: DataFrame) -> DataFrame:
    """(host, part) of the parts within articles that stand beside TEMPLATE_ARTICLES different ones."""
    within = read.select("host", F.explode(F.flatten(F.filter("blocks", lambda block: block["inside"])["parts"])).alias("part")).distinct()
    parts = F.array_except(F.flatten("blocks.parts"), F.col("large"))
    beside = read.select("host", "article", F.explode(parts).alias("part")).join(within, ["host", "part"], "left_semi").distinct()
    many = beside.groupBy("host", "part").agg(F.count("*").alias("n")).filter(F.col("n") >= TEMPLATE_ARTICLES)
    beside = stored(beside.join(many, ["host", "part"]), "repeated-parts")
    text = F.array_join(F.filter("blocks", lambda block: block["inside"])["text"], "\n")
    articles = read.join(beside.select("article").distinct(), "article", "left_semi").select("article", sketch(text).alias("sketch"))
    group = F.pmod("article", F.ceil(F.col("n") / COMPARED)).alias("group")
    some = beside.join(articles.dropDuplicates(["article"]), "article").groupBy("host", "part", group).agg(_different(F.collect_set("sketch")).alias("some"))
    different = some.groupBy("host", "part").agg(_different(F.flatten(F.collect_list("some"))).alias("different"))
    return different.filter(F.size("different") >= TEMPLATE_ARTICLES).select("host", "part")


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with ``text``, the article of each page, and ``n_chars``, its code points.

    Blocks are joined by a line break, white space within one becomes a single space, and
    character references are decoded. Menus, headers, footers, sidebars, notices, adverts,
    forms, comments and the template of the host go. A page without an article, or a null
    one, has an empty text. Pages without a host in their url share one. The html itself is
    left out, and columns of the two names are replaced; no row is dropped.
    """
    rows = numbered(pages)
    host = F.lower(F.regexp_extract(F.coalesce(F.col("doc").getField(url), F.lit("")), r"^\w+://([^/?#:]+)", 1))
    other = F.struct(*(F.col("doc").getField(name).alias(name) for name in pages.columns if name != html))
    read = rows.select("row", host.alias("host"), other.alias("doc"), F.pandas_udf(_read, _PAGE)(F.col("doc").getField(html)).alias("page"))
    read = stored(read.select("row", "host", "doc", "page.*"), "page-blocks")
    inside = F.filter("blocks", lambda block: block["inside"])
    parts = read.select("row", "host", F.explode(F.array_distinct(F.flatten(inside["parts"]))).alias("part"))
    found = parts.join(template_parts(read), ["host", "part"], "left_semi").groupBy("row").agg(F.collect_set("part").alias("template"))
    kept = F.filter("blocks", lambda block: block["inside"] & ~F.arrays_overlap(block["parts"], F.coalesce("template", F.array().cast("array<long>"))))
    text = F.array_join(F.transform(kept, lambda block: block["text"]), "\n")
    # Stored, so that Spark sees how few pages have template within their article, and need not move all texts to join them.
    texts = read.join(stored(found, "page-templates"), "row", "left").select("doc", text.alias("found"))
    return unpacked(texts, text=F.col("found"), n_chars=F.length("found").cast("long"))
