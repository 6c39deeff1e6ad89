"""Main text of web pages by two passes over their text blocks.

The first pass decides blocks by what surrounds them, by the share of their
text in links, by length and by the share of stop words.  Short blocks that
none of this decides take the label of their nearest decided neighbours in the
second pass.
"""

from __future__ import annotations

import html
import os
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|textarea|select|button|svg|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>[^>\"']*+(?:\"[^\"]*\"[^>\"']*+|'[^']*'[^>\"']*+)*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
# Elements inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements around the article, and words of class, id and role that mark such parts.
APART = frozenset("nav footer aside form menu dialog".split())
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert popup modal overlay"
    " sidebar complementary menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar search login signup subscribe newsletter"
    " comment comments disqus replies respond footer contentinfo share sharing social related recommended".split()
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.I)
PARTS = re.compile(r"[a-z]+")
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that for it as was with be by on not he this are or his from at which"
    " der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an"
    " le la les et des en un du une que est pour qui dans par plus pas au sur ne se ce il"
    " el los las y que una por con no del se lo como más pero sus al".split()
)
LONG_BLOCK = 80  # characters from which a block can be decided by its words
STOP_SHARE = 0.2
LINK_SHARE = 0.5


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    apart: bool  # inside a menu, footer, advert, form, comment list or the like
    article: bool  # inside an article or main element


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with white space and character references resolved."""
    found: list[Block] = []
    text: list[str] = []
    linked = at = article = 0
    in_link = seen_article = False
    skipped, depth = "", 0  # the element that is apart, and how often its name is open

    def close() -> None:
        nonlocal linked
        joined = "".join(text)
        if words := (html.unescape(joined) if "&" in joined else joined).split():
            found.append(Block(" ".join(words), linked, bool(skipped), article > 0))
        text.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
            linked += (token.start() - at) * in_link
        at = token.end()
        name = token["name"]
        if name is None:
            continue
        name, ends = name.lower(), bool(token["end"])
        if name == "a":
            in_link = not ends
        if name not in INLINE:
            close()
            if skipped == "p" and name != "br":
                skipped = ""
        if name in ("article", "main") and not ends and not seen_article and skipped:
            skipped = ""  # a part before the article that was never closed
        if skipped:
            if name == skipped:
                depth += -1 if ends else 1
                if not depth:
                    if name in INLINE:
                        close()
                    skipped = ""
        elif not ends and name not in ("html", "body", "br", "img", "hr", "input", "meta", "link") and is_apart(name, token["attributes"], article > 0):
            if name in INLINE:
                close()
            skipped, depth = name, 1
        elif name in ("article", "main"):
            article = max(0, article + (-1 if ends else 1))
            seen_article = True
    text.append(page[at:])
    close()
    return found


def is_apart(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article's text."""
    if name in APART or (name == "header" and not in_article):
        return True
    if not attributes or attributes.isspace():
        return False
    marks = {w for m in NAMED.findall(attributes) for w in PARTS.findall("".join(m).lower())}
    return bool(marks & MARKS) or bool(HIDDEN.search(attributes))


def decide(block: Block) -> bool | None:
    """Whether a block is main text, as far as it shows by itself."""
    if block.linked > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < LONG_BLOCK:
        return None
    words = block.text.lower().split()
    if sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
        return True
    # Inside an article, long text without stop words may be a table, code or another language.
    return None if block.article else False


def follow(labels: list[bool | None]) -> list[bool]:
    """Labels in which undecided blocks take that of the nearest decided one, main text at a tie."""
    before, after = [], []
    for out, order in ((before, labels), (after, reversed(labels))):
        nearest, distance = False, len(labels)
        for label in order:
            nearest, distance = (label, 0) if label is not None else (nearest, distance + 1)
            out.append((distance, nearest))
    return [min(near, key=lambda x: (x[0], not x[1]))[1] for near in zip(before, reversed(after), strict=True)]


def main_blocks(page: str) -> list[str]:
    """Blocks of the main text, in page order.

    Blocks that are apart go first: an advert says nothing about the heading
    beside it.  Blocks of an article follow only each other.  Where no block is
    sure to be main text, as in a short note or a language without known stop
    words, all stay that are not mostly links.
    """
    found = [x for x in blocks(page) if not x.apart]
    kept: set[int] = set()
    for article in (True, False):
        part = [i for i, x in enumerate(found) if x.article == article]
        labels = [decide(found[i]) for i in part]
        if True in labels:
            labels = follow(labels)
        elif not kept:
            labels = [found[i].linked <= LINK_SHARE * len(found[i].text) for i in part]
        kept.update(i for i, label in zip(part, labels, strict=True) if label)
    return [x.text for i, x in enumerate(found) if i in kept]


def main_text(page: Column) -> Column:
    """The main text of an HTML page, its blocks joined by one space; empty for null, empty and textless pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([" ".join(main_blocks(x)) if x else "" for x in pages], dtype=object)

    return extract(page)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(os.path.join(source_dir, "pages.parquet"))
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
