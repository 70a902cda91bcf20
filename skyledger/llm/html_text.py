"""Extract the main text of web pages, by the place where a site keeps it.

Pages of one host share their templates. So each page first scores the places
that could hold its article, and all pages of the host vote: a place is a path
of tags and classes, with digits generalised, so that it is the same on every
page. Each page is then read again at the place with the most votes that it
has. Menus, adverts, comments and the like are left out wherever they stand.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Set

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sizing import bounded_broadcast
from ..session import configure, input_path
from .urls import host_of
from .words import slices, stored

# Places kept for each host, for sites with several templates. Pages without any of them use their own best one.
PLACES_PER_HOST = 8
# Part of a page's paragraph text that a place must hold to be chosen by votes.
LEAST_SHARE = 0.2
# Up to this many hosts, with eight paths of 400 characters each, their votes are sent to all tasks.
BROADCAST_HOSTS = 20_000
# Longer paths are replaced by a hash of them.
LONGEST_PATH = 400

# A comment, an element whose content isn't markup (with its content), a declaration, or a tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|title)(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+>"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">]++)*+)>""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([\w-]+)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?""")

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em embed font i img input ins kbd label link mark meta param picture q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p pre blockquote li dd td th figcaption".split())
# A start tag ends an open element of these kinds, unless one of the second kinds stands between.
ENDS = {
    "p": ({"p"}, {"td", "th", "li", "dd", "div", "article", "section", "main", "button", "object"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
OUTSIDE_TAGS = frozenset("nav footer aside menu dialog button select head object svg audio video canvas frameset".split())
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
# Words in class or id that mark what isn't part of an article.
OUTSIDE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus"
    " footer header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted promotion recommended related"
    " replies respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)


class Page:
    """The elements of a page (parent, tag, path, whether outside the article) and its blocks of text (element, text, linked characters)."""

    def __init__(self, source: str):
        self.parents, self.tags, self.paths, self.outside = [-1], ["html"], [""], [False]
        self.blocks: list[tuple[int, str, int]] = []
        self._marked: list[int] = []
        self._open, self._open_tags = [0], Counter(["html"])
        self._text: list[str] = []
        self._linked, self._in_link, self._skipping = 0, False, ""
        at = 0
        for token in TOKEN.finditer(source):
            self._add(source[at : token.start()])
            at = token.end()
            tag = (token[3] or "").lower()
            if tag and token[2]:
                self._close(tag)
            elif tag:
                self._start(tag, token[4])
        self._add(source[at:])
        self._end_block()
        self._settle()

    def _add(self, text: str) -> None:
        if text and not self._skipping:
            self._text.append(text)
            self._linked += len(text) * self._in_link

    def _end_block(self) -> None:
        if self._text:
            text = " ".join(html.unescape("".join(self._text)).split())
            if text:
                self.blocks.append((self._open[-1], text, self._linked))
        self._text, self._linked, self._skipping = [], 0, ""

    def _close(self, tag: str) -> None:
        if tag == self._skipping:
            self._skipping = ""
        if tag == "a":
            self._in_link = False
        elif tag not in INLINE:
            self._end_block()
            self._leave({tag}, frozenset())

    def _leave(self, tags: set[str], unless: Set[str]) -> None:
        """End the innermost open element of `tags` with all in it, unless one of `unless` comes first."""
        if not any(self._open_tags[tag] for tag in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                self._open_tags.subtract(self.tags[i] for i in self._open[depth:])
                del self._open[depth:]
                return
            if tag in unless:
                return

    def _start(self, tag: str, attributes: str) -> None:
        named = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
        words = re.split(r"[^a-z]+", f"{named.get('class', '')} {named.get('id', '')}") if named else ()
        marked = not OUTSIDE_WORDS.isdisjoint(words) or named.get("role") in OUTSIDE_ROLES
        hidden = "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", "")
        if tag in INLINE:
            self._in_link |= tag == "a"
            if tag == "br":
                self._add(" ")
            elif (marked or hidden) and tag not in EMPTY and not self._skipping:
                self._skipping = tag
            return
        self._end_block()
        self._in_link = False
        if tag == "body":
            self._leave({"head"}, frozenset())
        if tag in EMPTY or tag in ("html", "body") or (tag == "svg" and attributes.endswith("/")):
            return
        self._leave(*ENDS.get(tag, ENDS["p"]))
        parent = self._open[-1]
        classes = sorted(re.sub(r"\d+", "#", named.get("class", "")).split())
        path = f"{self.paths[parent]}/{'.'.join([tag, *classes])}"
        if len(path) > LONGEST_PATH:
            path = f"{xxhash.xxh3_64_hexdigest(path.encode())}/{tag}"
        if marked or tag == "form":
            self._marked.append(len(self.tags))
        self._open.append(len(self.tags))
        self._open_tags[tag] += 1
        self.parents.append(parent)
        self.tags.append(tag)
        self.paths.append(path)
        self.outside.append(tag in OUTSIDE_TAGS or hidden)

    def _settle(self) -> None:
        """Pass on to all elements whether they stand outside the article."""
        titles, articles = [int(t == "h1") for t in self.tags], [int(t in ("article", "main", "h1")) for t in self.tags]
        for i in range(len(self.tags) - 1, 0, -1):
            titles[self.parents[i]] += titles[i]
            articles[self.parents[i]] += articles[i]
        # A wrapper named for one of its parts, such as "with-sidebar", holds the article too.
        for i in self._marked:
            self.outside[i] |= not 0 < articles[i] == articles[0]
        in_article = [False] * len(self.tags)
        for i in range(1, len(self.tags)):
            parent = self.parents[i]
            in_article[i] = in_article[parent] or self.tags[i] in ("article", "main")
            site_header = self.tags[i] == "header" and not (in_article[i] and titles[i])
            self.outside[i] |= self.outside[parent] or site_header

    def places(self) -> dict[str, tuple[float, int]]:
        """Per path: the share of the page's paragraphs in it, and its score in thousandths."""
        good, every = [0] * len(self.tags), [0] * len(self.tags)
        for at, text, linked in self.blocks:
            every[at] += len(text)
            if not self.outside[at] and self.tags[at] in PARAGRAPHS and 2 * linked <= len(text):
                good[at] += len(text)
        if not any(good):
            good = [0 if out else n for n, out in zip(every, self.outside, strict=True)]
        for i in range(len(self.tags) - 1, 0, -1):
            good[self.parents[i]] += good[i]
            every[self.parents[i]] += every[i]
        sums: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for i, tag in enumerate(self.tags):
            if good[i] and tag not in PARAGRAPHS and not self.outside[i]:
                sums[self.paths[i]][0] += good[i]
                sums[self.paths[i]][1] += every[i]
        return {path: (g / good[0], round(1000 * g * g / (good[0] * n))) for path, (g, n) in sums.items()}

    def text_at(self, path: str) -> str:
        """The blocks at `path`, with the page's title, in page order."""
        inside = [False] * len(self.tags)
        for i in range(len(self.tags)):
            inside[i] = self.paths[i] == path or (i > 0 and inside[self.parents[i]])
        chosen = [at for at, _, _ in self.blocks if inside[at] and not self.outside[at]]
        titled = any(self.tags[at] == "h1" for at in chosen)
        return "\n".join(text for at, text, _ in self.blocks if not self.outside[at] and (inside[at] or (not titled and self.tags[at] == "h1")))


def best_place(places: dict[str, tuple[float, int]]) -> str:
    """The place with the highest score; of equal ones the innermost."""
    return max(places, key=lambda path: (places[path][1], path.count("/"), path), default="")


def main_text(source: str, votes: dict[str, int]) -> str:
    """The text at the place with the most votes that holds enough of the page, else at the page's own best place."""
    page = Page(source)
    places = page.places()
    known = [path for path in votes if path in places and places[path][0] >= LEAST_SHARE]
    return page.text_at(max(known, key=lambda path: (votes[path], path)) if known else best_place(places))


def _sources(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text")
    )


def count_votes(pages: DataFrame) -> DataFrame:
    """(host, places): per host a map from its best places to their votes.

    A page gives one vote, in thousandths, weighted by the score of its best
    place. Votes are added up within each task before they are shuffled.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            votes: dict[tuple[str, str], int] = defaultdict(int)
            for host, source in zip(batch.column("host").to_pylist(), batch.column("text").to_pylist(), strict=True):
                places = Page(source).places()
                if places:
                    best = best_place(places)
                    votes[host, best] += places[best][1]
            columns = list(zip(*[(*k, v) for k, v in votes.items()], strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["host", "path", "votes"])

    votes = _sources(pages).filter("host != ''").select("host", "text").mapInArrow(vote, "host string, path string, votes long")
    total = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    ranked = total.withColumn("rank", F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path")))
    best = ranked.filter(F.col("rank") <= PLACES_PER_HOST)
    return best.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("path", "votes"))).alias("places"))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the article of each row of `pages`, its blocks joined by line feeds.

    White space within a block becomes one space. Null and empty pages, and
    those without any text of their own, give an empty text. Pages whose URL
    is null or has no host vote for none and use their own best place.
    Repeated rows each give a row. Other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(source, dict(places or ())) for source, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    votes = bounded_broadcast(stored(count_votes(pages), "article-places"), BROADCAST_HOSTS)
    return _sources(pages).join(votes, "host", "left").mapInArrow(read, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    configure(spark)
    pages = spark.read.parquet(input_path(data_dir, "pages"))
    return extract(pages).withColumn("n_chars", F.char_length("text").cast("long"))
