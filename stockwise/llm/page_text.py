"""Main text of web pages without the site's template.

Every page is cut into blocks of text and the element subtrees around them. Elements
whose tag, class or id marks them as menu, advert, notice, form, comments and the like
are dropped, unless they hold most of the page's text. The other subtrees are hashed and counted for each host: one that
recurs on a large share of a host's pages belongs to the site's template, and its blocks
go too. Pages with the same content count once, so republished articles don't
look like templates.

The share matters, not a number of pages: articles quote the same passages on thousands
of pages of a large host, and those are main text.

If a page marks its article, only that is taken. Repeated pages are read alike. Missing and empty pages, and pages
with nothing but templates, give an empty text. Broken markup is read as far as it goes.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from stockwise.llm.storage import saved

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split())

#: Elements whose text is never shown as such.
HIDDEN = frozenset(
    "button canvas datalist dialog head iframe input noscript object script select style svg template textarea "
    "title".split())

#: Elements around the main text.
AROUND = frozenset("aside form menu nav".split())

#: Words in a class, id or role that mark what follows the main text, however long it is.
AFTER = frozenset("comment comments contentinfo disqus footer replies respond".split())

#: Words in a class, id or role that mark other parts around the main text.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent cookie "
    "cookies gdpr masthead menu modal nav navbar navigation newsletter notice notices overlay popup promo "
    "promoted related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())

#: ``no-sidebar`` and ``has-comments`` tell of the page, not of what stands in the element.
ABOUT_PAGE = re.compile(r"\b(no|has|with|without)[-_]\S*")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACE = re.compile(r"\s+")

#: Characters around articles, for each one in them and besides, from which on they are but teasers.
TEASER_TIMES, TEASER_LEAST = 3, 200


class PageReader(HTMLParser):
    """Collects ``blocks`` of text and, as ranges of blocks, ``subtrees`` (hash, first, end), ``articles`` and
    ``around``: elements marked as standing around the main text, with whether they follow it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.linked, self.subtrees, self.articles, self.around = [], [], [], [], []
        self.pieces, self.open, self.hiding, self.inside = [], [], 0, Counter()
        self.link_chars = 0

    def end_block(self):
        text = SPACE.sub(" ", "".join(self.pieces)).strip()
        self.pieces.clear()
        if text:
            self.blocks.append(text)
            self.linked.append(self.link_chars >= len(text))
        self.link_chars = 0

    def mark(self, tag: str, attributes: list) -> str | None:
        """``hidden``, ``after``, ``around`` or None."""
        if tag in HIDDEN:
            return "hidden"
        if tag == "footer":
            return "after"
        if tag in AROUND or tag == "header" and not (self.inside["article"] or self.inside["main"]):
            return "around"
        if tag in ("html", "body", "article", "main"):
            return None
        names = " ".join(v for k, v in attributes if k in ("class", "id", "role") and v).lower()
        words = set(re.split(r"[\s_:-]+", ABOUT_PAGE.sub("", names))) if names else ()
        return "after" if not AFTER.isdisjoint(words) else "around" if not MARKS.isdisjoint(words) else None

    def handle_starttag(self, tag: str, attributes: list):
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID and tag != "hr":
            return
        mark = self.mark(tag, attributes)
        if tag in BLOCKS or mark:
            self.end_block()
            if tag == "p" and self.open and self.open[-1][0] == "p":  # a paragraph ends the one before
                self.close_last()
            if tag in ("article", "main") and not (self.inside["article"] or self.inside["main"]):
                # an element around it was never closed: the article is no part of a menu
                self.open = [(name, None, first) for name, _, first in self.open]
                self.hiding = 0
        if tag not in VOID and (tag in BLOCKS or mark or tag == "a"):
            self.open.append((tag, mark, len(self.blocks)))
            self.hiding += mark == "hidden"
            self.inside[tag] += 1

    def handle_endtag(self, tag: str):
        if self.inside[tag]:
            if tag != "a" or self.open[-1][0] != "a":
                self.end_block()
            while self.close_last() != tag:
                pass
        elif tag in BLOCKS:
            self.end_block()

    def close_last(self) -> str:
        tag, mark, first = self.open.pop()
        self.hiding -= mark == "hidden"
        self.inside[tag] -= 1
        end = len(self.blocks)
        if end > first and tag in ("article", "main"):
            self.articles.append((first, end))
        elif end > first and mark:
            self.around.append((first, end, mark == "after"))
        elif end > first and tag not in ("html", "body", "a"):
            content = "\0".join([tag, *self.blocks[first:]]).encode("utf-8", "replace")
            self.subtrees.append((xxhash.xxh3_64_intdigest(content) - (1 << 63), first, end))
        return tag

    def handle_data(self, data: str):
        if not self.hiding:
            self.pieces.append(data)
            if self.inside["a"]:
                self.link_chars += len(data.strip())

    def finish(self):
        self.close()
        self.end_block()
        while self.open:
            self.close_last()

    def main_blocks(self) -> list[bool]:
        """Which blocks may be main text.

        An element that is marked as standing around it goes, unless it holds most of the
        text that is left: then it was never closed, or it wraps the page, and only its
        links go. Articles count alone, unless they hold just a small part of that text:
        then they are teasers and go too.
        """
        sizes = list(map(len, self.blocks))
        kept = [True] * len(sizes)
        total = lambda places: sum(sizes[i] for i in places if kept[i])
        for first, end, after in sorted(self.around, key=lambda a: (not a[2], a[0], -a[1])):
            wraps = not after and 2 * total(range(first, end)) > total(range(len(sizes)))
            for i in range(first, end):
                kept[i] &= wraps and not self.linked[i]
        inside = {i for first, end in self.articles for i in range(first, end)}
        if not total(inside):
            return kept
        outside = total(range(len(sizes))) - total(inside)
        marked = outside <= TEASER_TIMES * total(inside) + TEASER_LEAST
        return [k and (i in inside) == marked for i, k in enumerate(kept)]


def read_page(html: str | None) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Blocks of a page that may be main text, and the subtrees among them."""
    if not html:
        return [], []
    reader = PageReader()
    reader.feed(html)
    reader.finish()
    kept = reader.main_blocks()
    place = [0]
    for k in kept:
        place.append(place[-1] + k)
    blocks = [b for b, k in zip(reader.blocks, kept, strict=True) if k]
    return blocks, [(h, place[a], place[b]) for h, a, b in reader.subtrees if place[b] - place[a] == b - a]


def page_blocks(html: pd.Series) -> pd.DataFrame:
    rows = []
    for page in html:
        blocks, subtrees = read_page(page)
        rows.append((blocks, [s[0] for s in subtrees], [s[1] for s in subtrees], [s[2] for s in subtrees]))
    return pd.DataFrame(rows, columns=["blocks", "hashes", "firsts", "ends"])


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][^:/?#]*:)?//([^/?#]*)", 1))


def main_texts(pages: DataFrame, least_pages: int = 10, share: float = 0.5) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page, its blocks joined by an empty line.

    A subtree belongs to the template if it stands on at least ``least_pages``
    different pages of its host and on more than the given share of them.
    """
    blocks = pandas_udf(page_blocks, "blocks array<string>, hashes array<long>, firsts array<int>, ends array<int>")
    read = saved(pages.select("page_id", "url", host_of(F.col("url")).alias("host"),
                              blocks("html").alias("p")).select("page_id", "url", "host", "p.*")
                 .withColumn("content", F.xxhash64("blocks")), "page-blocks")
    contents = read.select("host", "content", "hashes").dropDuplicates(["host", "content"])
    sizes = contents.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    templates = (contents.select("host", F.explode(F.array_distinct("hashes")).alias("hash"))
                 .groupBy("host", "hash").count().where(F.col("count") >= least_pages)
                 .join(sizes, "host").where(F.col("count") > share * F.col("pages")).select("host", "hash"))
    # a host has few templates, as each stands on a share of its pages; once written, Spark knows their size
    of_host = saved(templates.groupBy("host").agg(F.collect_set("hash").alias("templates")), "site-templates")
    found = F.filter(F.arrays_zip("hashes", "firsts", "ends"), lambda s: F.array_contains("templates", s["hashes"]))
    gone = F.flatten(F.transform(found, lambda s: F.sequence(s["firsts"], s["ends"] - 1)))
    # the last position has no block, and joining leaves it out
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("blocks")), gone), lambda i: F.get("blocks", i))
    return (read.join(of_host, "host", "left")
            .select("page_id", "url", F.array_join(left, "\n\n").alias("text")))
