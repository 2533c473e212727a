"""Main text of web pages: markup roles, then differencing against the nearest URL.

Elements that name their role (navigation, headers, footers, asides, forms, scripts,
and blocks whose class or id says advert, notice, menu or comments) are left out, unless
they are wrapped around the article, or around most of the text of a page without one.
What a page has outside its article element may still be site furniture without any
such name. Each page is therefore compared with the pages next to it by URL path
within the host: their text lines are aligned by longest common subsequence, and
lines outside the article that both have are deleted. Lines inside an article stay,
because copies of one article may be neighbours. Pages whose whole text is equal count
as one page, so that copies don't delete each other's text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.config import table
from floodlens.llm.storage import store
from floodlens.operators.html_tables import TolerantParser

# Never text of a page, wherever they are.
SILENT = frozenset("head title style script noscript template button select textarea iframe svg".split())
LEFT_OUT = frozenset("nav header footer aside form dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(("article", "main"))
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu\w*|breadcrumbs?|sidebar|header|masthead|footer|share|social|related|comments?|replies|disqus|login|"
    r"search|complementary|contentinfo|hidden)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Of these, the ones that layouts also give to what surrounds the whole page.
MAY_WRAP = re.compile("sidebar|search", re.IGNORECASE)
# End tags that HTML lets authors leave out: a new element of the second set closes an open one.
_CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
        "nav ol p pre section table ul".split()
    ),
    "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "tr": frozenset(("tr", "tbody", "tfoot")),
    "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")), "option": frozenset(("option", "optgroup")),
}
_SPACE = re.compile(r"\s+")
_MOST_LEVELS = 8


class _Blocks(TolerantParser):
    """Text blocks: (text, whether inside an article, numbers of the furniture elements around it)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, tuple[int, ...]]] = []
        self._open: list[tuple[str, bool, bool, tuple[int, ...]]] = []  # (tag, silent, in article, furniture)
        self._counts: Counter[str] = Counter()  # open elements by tag
        self._text: list[str] = []
        self._furniture = 0
        self.mixed: set[int] = set()  # furniture that may be a mere wrapper

    def _state(self) -> tuple[bool, bool, tuple[int, ...]]:
        return self._open[-1][1:] if self._open else (False, False, ())

    def end_block(self) -> None:
        if self._text:
            text = _SPACE.sub(" ", "".join(self._text)).strip()
            if text:
                self.blocks.append((text, *self._state()[1:]))
            self._text = []

    def handle_starttag(self, tag, attrs) -> None:
        if tag not in INLINE:
            self.end_block()
            while self._open and tag in _CLOSED_BY.get(self._open[-1][0], ()):
                self._counts[self._open.pop()[0]] -= 1
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        silent, article, furniture = self._state()
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        by_name = tag not in HEADINGS and bool(named and FURNITURE.search(named))
        if tag not in ("html", "body") and tag not in ARTICLE and (tag in LEFT_OUT or hidden or by_name):
            self._furniture += 1
            if tag == "form" or by_name and MAY_WRAP.search(named):
                self.mixed.add(self._furniture)
            # Few levels tell a wrapper from what lies deeper, so lists stay short however deep the page is.
            furniture = (*furniture, self._furniture)[:_MOST_LEVELS]
        self._open.append((tag, silent or tag in SILENT, article or tag in ARTICLE, furniture))
        self._counts[tag] += 1

    def handle_endtag(self, tag) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self._counts[tag]:
            return
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._counts.subtract(opened[0] for opened in self._open[at:])
                del self._open[at:]
                break
            if tag in INLINE and self._open[at][0] not in INLINE:
                break

    def handle_data(self, data) -> None:
        if not self._state()[0]:
            self._text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, bool]]:
    """Text blocks of a page in order, without furniture, each with whether it is in an article.

    Where markup can't be parsed, the page ends.
    """
    parser = _Blocks()
    try:
        parser.feed(html or "")
        parser.close()
    except (AssertionError, ValueError):
        pass
    parser.end_block()
    # Furniture around the article closest to the page's top level is only a wrapper.
    least = min((len(furniture) for _, article, furniture in parser.blocks if article), default=0)
    wrappers: set[int] = set()
    if not any(article for _, article, _ in parser.blocks):
        sizes: Counter[int] = Counter()
        for text, _, furniture in parser.blocks:
            for number in furniture:
                sizes[number] += len(text)
        most = sum(len(text) for text, *_ in parser.blocks) / 2
        wrappers = {number for number, size in sizes.items() if size > most and number in parser.mixed}
    return [
        (text, article) for text, article, furniture in parser.blocks
        if (len(furniture) == least if article else wrappers.issuperset(furniture))
    ]


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL column."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*:", "")
    host = F.lower(F.regexp_extract(rest, r"^//([^/?#]*)", 1))
    return host, F.regexp_extract(rest, r"^(?://[^/?#]*)?([^?#]*)", 1)


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each page's whole text, and the hashes of its lines outside articles."""
    for batch in batches:
        wholes, lines = [], []
        for html in batch[3]:
            blocks = page_blocks(html.as_py())
            wholes.append(xxhash.xxh64_intdigest("\n".join(text for text, _ in blocks)) - (1 << 63))
            lines.append([xxhash.xxh64_intdigest(text) - (1 << 63) for text, article in blocks if not article])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(wholes, pa.int64()), pa.array(lines, pa.list_(pa.int64()))],
            names=["page", "host", "path", "whole", "lines"],
        )


def _common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each beginning of ``b``."""
    lengths = np.zeros(len(b) + 1, dtype=np.int64)
    for line in a:
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], lengths[:-1] + (b == line)))
    return lengths


def _common_start(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    return int(differs[0]) if len(differs) else n


def _aligned(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``, in memory that grows with their length only."""
    start = _common_start(a, b)
    end = _common_start(a[start:][::-1], b[start:][::-1])
    ends = [*range(start), *range(len(a) - end, len(a))]
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if len(a) < 2 or not len(b):
        return ends + [start] * bool(len(a) and (b == a[0]).any())
    # Hirschberg's division: the halves of a belong to the parts of b that give the greatest sum.
    half = len(a) // 2
    cut = int(np.argmax(_common_lengths(a[:half], b) + _common_lengths(a[half:][::-1], b[::-1])[::-1]))
    return ends + [start + at for at in _aligned(a[:half], b[:cut])] + [start + half + at for at in _aligned(a[half:], b[cut:])]


def _shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``."""
    both = set(own) & set(other)
    places = [at for at, line in enumerate(own) if line in both]
    a = np.array([own[at] for at in places], dtype=np.int64)
    return {places[at] for at in _aligned(a, np.array([line for line in other if line in both], dtype=np.int64))}


def furniture_lines(pages: DataFrame) -> DataFrame:
    """(page, places of lines outside the article that a neighbour by URL shares), where there are any.

    Each distinct text of a host is ranked once, by host and its first path, over all
    partitions. So a host of any size is spread over many tasks, and a text meets
    exactly the texts before and after it. All pages with the text get the result.
    """
    host, path = _host_and_path(F.col("url"))
    parsed = pages.select("page", host.alias("host"), path.alias("path"), "html").mapInArrow(
        _line_hashes, "page long, host string, path string, whole long, lines array<long>"
    )
    # Pages that are all article have nothing to compare. Stored, as it is read again for the copies.
    outside = store(parsed.where(F.size("lines") > 0).withColumn("copies", F.xxhash64("host", "whole", "lines")), "lines-outside")
    # Stored, as ordering reads its input twice.
    distinct = store(outside.groupBy("copies", "host", "lines").agg(F.min("path").alias("path")), "distinct-pages")
    ordered = distinct.repartitionByRange("host", "path", "copies").sortWithinPartitions("host", "path", "copies")
    low = F.monotonically_increasing_id()
    placed = store(ordered.select("copies", "host", "lines", F.shiftright(low, 33).alias("part"), low.bitwiseAND(F.lit((1 << 33) - 1)).alias("at")), "page-lines")
    sizes = {row.part: row.n for row in placed.groupBy("part").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return outside.select("page", F.array().cast("array<int>").alias("shared"))
    firsts, before = [], 0
    for part in sorted(sizes):
        firsts.append((part, before))
        before += sizes[part]
    starts = store(placed.sparkSession.createDataFrame(firsts, "part long, first long"), "page-ranks")
    ranked = placed.join(starts, "part").select("copies", "host", "lines", (F.col("first") + F.col("at")).alias("rank"))
    sides = ranked.select(F.explode(F.array(F.col("rank") - 1, F.col("rank") + 1)).alias("rank"), F.col("host").alias("near_host"), F.col("lines").alias("near"))
    pairs = ranked.join(sides, "rank").where(F.col("host") == F.col("near_host")).select("copies", "lines", "near")

    @F.arrow_udf("array<int>")
    def shared(own: pa.Array, near: pa.Array) -> pa.Array:
        rows = [sorted(_shared_lines(a, b)) for a, b in zip(own.to_pylist(), near.to_pylist())]
        return pa.array(rows, pa.list_(pa.int32()))

    found = pairs.select("copies", shared("lines", "near").alias("shared")).where(F.size("shared") > 0)
    merged = store(found.groupBy("copies").agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared")), "shared-lines")
    return outside.select("page", "copies").distinct().join(merged, "copies").select("page", "shared")


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page of ``pages`` (page_id, url, html), as page_id, url and text.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by line feeds. A null html gives an empty text. Pages with a
    null or odd URL share one nameless host. Repeated rows each give a row. Other
    columns are ignored; an empty table gives no rows.
    """
    rows = pages.select(F.col("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    # Rows are told apart by content: page ids may repeat.
    keyed = rows.withColumn("page", F.xxhash64("page_id", "url", "html"))
    # Stored first: a small result then has a known size, and pages needn't move to meet it.
    shared = store(furniture_lines(keyed), "furniture-lines")

    @F.arrow_udf("string")
    def text(html: pa.Array, shared: pa.Array) -> pa.Array:
        texts = []
        for page, places in zip(html, shared.to_pylist()):
            dropped, outside, kept = set(places or ()), 0, []
            for block, article in page_blocks(page.as_py()):
                if article or outside not in dropped:
                    kept.append(block)
                outside += not article
            texts.append("\n".join(kept))
        return pa.array(texts, pa.string())

    return keyed.join(shared, "page", "left").select("page_id", "url", text("html", "shared").alias("text"))


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each of the ``pages`` and its length in characters."""
    pages = spark.read.parquet(table(data_dir, "pages"))
    return main_texts(pages).withColumn("n_chars", F.length("text").cast("long"))
