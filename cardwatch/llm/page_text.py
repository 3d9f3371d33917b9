"""Main text of web pages by markup and by comparison with the nearest page.

A page is read as lines, one for each block of text. What its markup calls a
menu, footer, sidebar, notice, advert, form or comment is left out. If the
markup names the article, its lines are the main text.

For pages that do not name one, the site's template has to be told from the
article. Pages of a host are ordered by URL path, and each is compared with
its nearest neighbours there: their lines are aligned by a longest common
subsequence, and lines that both pages share are template and are deleted.
Pages that share nearly everything are copies of one article, not two
articles in one template, and prove nothing about each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import corpus_table, staged

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
# elements that are never part of an article's text
ASIDE = set("script style noscript template svg math head title iframe object canvas button select textarea form nav footer "
            "aside dialog menu audio video map".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
# words in class names and ids that mark blocks around an article
ASIDE_WORDS = set("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies copyright disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice "
                  "notices notification overlay pager pagination popup promo promotion recommended related respond replies "
                  "reply search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar "
                  "widget widgets".split())
# whole class names and ids, in lower case with hyphens, of such blocks within an article, where single words of a name
# may be those of a heading: "related-work" is text
ASIDE_NAMES = set("ad-banner ad-box ad-container ad-label ad-slot ad-unit ad-wrapper adsbygoogle comment-form comment-list "
                  "comment-respond comment-section comments-area comments-section cookie-banner cookie-consent cookie-notice "
                  "disqus-thread nav-links newsletter-form newsletter-signup page-links post-navigation promo-box "
                  "recommended-articles recommended-posts related-articles related-content related-links related-posts "
                  "related-stories share-bar share-buttons share-links share-tools sharedaddy sidebar-widget skip-link "
                  "social-buttons social-icons social-links social-media social-share sponsored-content subscribe-box "
                  "subscribe-form widget-area".split())
ASIDE_IDS = ASIDE_NAMES | {"comments", "respond", "sidebar"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# elements whose start ends an open paragraph
ENDS_PARAGRAPH = HEADINGS | set("address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure "
                                "footer form header hgroup hr li main menu nav ol p pre search section summary table ul".split())
# a paragraph around one of these stays open
PARAGRAPH_SCOPE = set("button caption html object table td template th".split())
# further words outside an article; inside one, a header holds its title
OUTER_WORDS = {"header", "masthead"}
# blocks around an article may hold articles of their own: comments, or beginnings of other stories
OTHER_TEXTS = set("comment comments disqus promo promotion recommended related replies reply respond social sponsor sponsored widget widgets".split())
# such a word first says what a block has or lacks, not what it is: "has-sidebar"
STATES = set("has have hide is no not show with without".split())
# how an element is left out: not at all, unless it holds the article, or always
KEPT, AROUND, DROPPED = 0, 1, 2
ARTICLE, OPEN, LINKS = 2, 1, 0
COPY_SHARE = 0.8
_WORDS = regex.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_aside(tag: str, classes: str, ident: str, article: bool) -> int:
    """Whether the class names or the id of an element mark it as a block around an article: KEPT, AROUND or DROPPED."""
    if tag in ("html", "body"):
        return KEPT
    if not article and tag not in HEADINGS:
        named = [[w.lower() for w in _WORDS.findall(name)] for name in f"{classes} {ident}".split()]
        words = {w for of in named if of and of[0] not in STATES for w in of}
        return DROPPED if words & OTHER_TEXTS else AROUND if words & (ASIDE_WORDS | OUTER_WORDS) else KEPT
    names = {"-".join(_WORDS.findall(c)).lower() for c in classes.split()}
    comments = any(n.endswith(("comments", "commentlist")) for n in names)
    # the id of a heading is made from its text
    found = comments or names & (ASIDE_WORDS | ASIDE_NAMES) or tag not in HEADINGS and "-".join(_WORDS.findall(ident)).lower() in ASIDE_IDS
    return DROPPED if found else KEPT


class _Lines(HTMLParser):
    """Collects (text, zone) lines; the zone is ARTICLE, OPEN, or LINKS for lines outside an article that are all links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.open: list[tuple[str, int, bool]] = []  # (tag, how it is left out, within an article)
        self.parts: list[str] = []
        self.plain = False  # whether the line has text outside links
        self.links = 0

    def _zone(self) -> tuple[int, bool]:
        return self.open[-1][1:] if self.open else (KEPT, False)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            article = self._zone()[1]
            self.lines.append((text, ARTICLE if article else OPEN if self.plain else LINKS))
        self.parts, self.plain = [], False

    def _end_paragraph(self) -> None:
        for open_tag, _, _ in reversed(self.open):
            if open_tag == "p":
                self.handle_endtag("p")
            if open_tag == "p" or open_tag in PARAGRAPH_SCOPE:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_line()
        if tag in ENDS_PARAGRAPH:
            self._end_paragraph()
        if tag in VOID:
            return
        aside, article = self._zone()
        given = {k: v or "" for k, v in attrs}
        roles = set(given.get("role", "").lower().split())
        named = tag in ("article", "main") or bool(roles & {"main", "article"}) or given.get("itemprop") == "articleBody"
        found = _names_aside(tag, given.get("class", ""), given.get("id", ""), article)
        if named:
            aside, found = (KEPT if a == AROUND else a for a in (aside, found))
        if (tag in ASIDE or "hidden" in given or given.get("aria-hidden") == "true" or roles & ASIDE_ROLES
                or "display:none" in given.get("style", "").replace(" ", "") or not article and tag == "header"):
            found = DROPPED
        aside = max(aside, found)
        article = article or named
        self.links += tag == "a"
        self.open.append((tag, aside, article))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.links -= sum(t == "a" for t, _, _ in self.open[i:])
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break  # a stray end tag does not close the block around it

    def handle_data(self, data: str) -> None:
        if not self._zone()[0]:
            self.parts.append(data)
            self.plain = self.plain or not self.links and bool(data.strip())


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """The page's lines of text with their zones, menus and the like left out."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def _row_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lengths of the longest common subsequences of ``a`` and every beginning of ``b``."""
    row = np.zeros(len(b) + 1, dtype=np.int32)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == x)))
    return row


def common_lines(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Positions in ``a`` of one longest common subsequence with ``b``.

    Common ends are cut off first; the rest is halved again and again, so
    memory grows only with the length of a page.
    """
    start, limit = 0, min(len(a), len(b))
    while start < limit and a[start] == b[start]:
        start += 1
    end = 0
    while end < limit - start and a[-1 - end] == b[-1 - end]:
        end += 1
    ends = [*range(start), *range(len(a) - end, len(a))]
    inner, other = a[start:len(a) - end], b[start:len(b) - end]
    if not len(inner) or not len(other):
        return ends
    if len(inner) == 1:
        return sorted([*ends, start]) if (other == inner[0]).any() else ends
    half = len(inner) // 2
    cut = int((_row_lengths(inner[:half], other) + _row_lengths(inner[half:][::-1], other[::-1])[::-1]).argmax())
    found = common_lines(inner[:half], other[:cut]) + [half + i for i in common_lines(inner[half:], other[cut:])]
    return sorted([*ends, *(start + i for i in found)])


def main_text(lines: list[str], zones: list[int], hashes: np.ndarray, neighbours: list[np.ndarray]) -> str:
    """The main text of a page, given its nearest pages' line hashes, nearest first."""
    if ARTICLE in zones:
        return " ".join(t for t, z in zip(lines, zones) if z == ARTICLE)
    template: set[int] = set()
    whole = sum(map(len, lines))
    for near in neighbours:
        shared = common_lines(hashes, near)
        if sum(len(lines[i]) for i in shared) < COPY_SHARE * whole:
            template = set(shared)
            break
    return " ".join(t for i, (t, z) in enumerate(zip(lines, zones)) if z == OPEN and i not in template)


def _read_pages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        pages = [page_lines(h) for h in frame["html"]]
        yield pd.DataFrame({
            "key": frame["key"].array, "page_id": frame["page_id"].array, "url": frame["url"].array,
            "lines": [[t for t, _ in p] for p in pages], "zones": [[z for _, z in p] for p in pages],
            "hashes": [np.array([xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass")) for t, _ in p], dtype="<u8").view("<i8") for p in pages]})


def _common_start(a: str | None, b: str | None) -> int:
    n = 0
    for x, y in zip(a or "", b or ""):
        if x != y:
            break
        n += 1
    return n


def _write_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = []
        for page in frame.itertuples(index=False):
            near = [n for n in (page.before, page.after) if n is not None and n["host"] == page.host]
            near.sort(key=lambda n: -_common_start(n["path"], page.path))
            texts.append(main_text(list(page.lines), list(page.zones), np.asarray(page.hashes),
                                   [np.asarray(n["hashes"]) for n in near]))
        yield pd.DataFrame({"page_id": frame["page_id"].array, "url": frame["url"].array, "text": texts,
                            "n_chars": [len(t) for t in texts]})


def extracted(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    ``text`` joins the main text's blocks by one space and is empty if there
    is none, as for null html. Pages without a URL form a host of their own.
    Repeated rows give repeated rows, other columns are ignored, and an empty
    table gives an empty result.
    """
    # the key also tells apart rows that share an id
    read = (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
            .withColumn("key", F.xxhash64("page_id", "url", "html"))
            .mapInPandas(_read_pages, "key long, page_id long, url string, lines array<string>, zones array<int>, hashes array<long>"))
    url = F.coalesce("url", F.lit(""))
    # only hashes of lines are ordered and compared; the lines move once, to meet their page's neighbours
    narrow = staged(read.select("key", F.lower(F.regexp_extract(url, r"^(?:[^:/?#]+:)?//([^/?#]*)", 1)).alias("host"),
                                F.regexp_replace(url, r"^(?:[^:/?#]+:)?//[^/?#]*", "").alias("path"), "hashes")
                    .dropDuplicates(["key"]), "page-hashes")
    # one order over all hosts, so that a large host is spread over many tasks
    order = ["host", "path", "key"]
    placed = staged(narrow.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "page-order")
    side = F.struct("host", "path", "hashes")
    within = Window.partitionBy("part").orderBy(*order)
    # the pages next to a part's first and last page lie in the parts around it
    parts = Window.orderBy("part")
    ends = (placed.groupBy("part").agg(F.min_by(side, F.struct(*order)).alias("first"), F.max_by(side, F.struct(*order)).alias("last"))
            .select("part", F.lag("last").over(parts).alias("earlier"), F.lead("first").over(parts).alias("later")))
    near = (placed.withColumn("before", F.lag(side).over(within)).withColumn("after", F.lead(side).over(within)).join(ends, "part")
            .select("key", "host", "path", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after")))
    return read.join(near, "key").mapInPandas(_write_texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each of ``pages``."""
    return extracted(corpus_table(spark, data_dir, "pages"))
