"""The main text of web pages, told from what surrounds it.

Pages are compared with the ones next to them by URL on the same host, line by
line.  Lines that neighbours share in order belong to the site if they do so all
over the host, and then go from every page of it.  Markup is evidence beside
that: text in menus, adverts and the like never counts, and within ``article`` or
``main`` a line has to be shared almost everywhere to go.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.ordered import with_previous
from fleetgauge.llm.graph import stage

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr".split())
_NEVER = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
_MAIN = frozenset(("article", "main"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# A class or id names something beside the text if all its parts are among these
# two lists, and one among the first: "cookie-notice" and "ad-box", not "ad-revenue".
_NAMES = frozenset(
    "ad ads adsense advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_PLACES = frozenset("area bar block bottom box buttons container inner item items left links list main outer primary right secondary section site slot top unit wrap wrapper".split())
_PARTS = re.compile(r"[^a-z]+")
# End tags that HTML lets authors leave out: what a start tag ends, and how far up.
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
}


def _beside_text(value: str) -> bool:
    """Whether one of the names in a class or id stands for menus, adverts and the like."""
    names = ({part for part in _PARTS.split(name) if part} for name in value.lower().split())
    return any(not parts.isdisjoint(_NAMES) and parts <= _NAMES | _PLACES for parts in names)


class _Reader(HTMLParser):
    """Collects the blocks of a page: text, whether in a main part, whether a heading."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = [("", False, False)]
        self.words: list[str] = []
        self.blocks: list[tuple[str, bool, bool]] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip marks such as ``<![if x]>``, known or not."""
        return self.rawdata.find(">", i) + 1 or -1

    def flush(self) -> None:
        if block := " ".join("".join(self.words).split()):
            self.blocks.append((block, self.open[-1][2], any(tag in _HEADINGS for tag, *_ in self.open[-3:])))
        self.words = []

    def end_open(self, tags: Sequence[str], within: Sequence[str]) -> None:
        """End the innermost open element among ``tags``, unless one of ``within`` is further in."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.flush()
            if self.open[-1][0] == "p" or self.open[-1][0] in _INLINE:
                self.end_open(("p",), [t for t, *_ in self.open if t != "p" and t not in _INLINE])
        elif tag in ("br", "td", "th"):
            self.words.append(" ")
        if tag in _VOID:
            return
        if tag in _ENDS:
            self.end_open(*_ENDS[tag])
        _, off, main = self.open[-1]
        off = off or tag in _NEVER or (tag == "header" and not main)
        for name, value in attrs if not off else ():
            if name in ("class", "id"):
                off = off or (tag not in _MAIN and tag not in _HEADINGS and tag != "body" and _beside_text(value or ""))
            elif name == "role":
                off = off or (value or "").lower() in _ROLES
            elif name == "hidden":
                off = True
        self.open.append((tag, off, main or tag in _MAIN))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.flush()
        self.end_open((tag,), ())

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.words.append(data)


def page_blocks(html: str | None) -> tuple[list[str], list[bool], bool]:
    """The text blocks of a page, which of them are headings, and whether they
    are its main part.

    A marked main part counts if it holds at least half of the text that is not
    plainly something else; a teaser in an ``article`` beside the story does not.
    """
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    sizes = [len(text) if main else -len(text) for text, main, _ in reader.blocks]
    marked = any(size > 0 for size in sizes) and sum(sizes) >= 0
    blocks = [block for block in reader.blocks if block[1] or not marked]
    return [text for text, *_ in blocks], [heading for *_, heading in blocks], marked


def common_lines(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence of two sequences of lines."""
    places: dict[int, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    tails: list[int] = []
    links: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            at = bisect_left(tails, j)
            link = (i, j, links[at - 1] if at else None)
            tails[at : at + 1], links[at : at + 1] = [j], [link]
    found, link = [], links[-1] if links else None
    while link:
        found.append(link[:2])
        link = link[2]
    return found[::-1]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each page's blocks (0 for headings of a main part, which always
    stay), and whether it marks a main part."""
    for batch in batches:
        marks, lines = [], []
        for html in batch.column(2):
            blocks, headings, marked = page_blocks(html.as_py())
            marks.append(marked)
            lines.append([0 if marked and h else xxhash.xxh64_intdigest(b.encode("utf-8", "replace")) >> 1 for b, h in zip(blocks, headings)])
        columns = [pa.array(marks, pa.bool_()), pa.array(lines, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["url", "row", "marked", "lines"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.slice(at, 512)
            blocks = [page_blocks(html.as_py())[0] for html in part.column(3)]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(blocks, pa.list_(pa.string()))], ["page_id", "url", "row", "blocks"])


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per line that a page shares with the one before it, and one without
    a line per pair.  Two pages that are the same throughout say nothing."""
    for batch in batches:
        hosts, marks, lines = [], [], []
        for host, marked, own, theirs in zip(*(c.to_pylist() for c in batch.columns)):
            if own != theirs:
                shared = [None, *{own[i] for i, _ in common_lines(own, theirs)} - {0}]
                hosts += [host] * len(shared)
                marks += [marked] * len(shared)
                lines += shared
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(marks, pa.bool_()), pa.array(lines, pa.int64())], ["host", "marked", "line"])


def extract_text(pages: DataFrame, share: float = 0.25, share_in_main: float = 0.8, least_in_main: int = 3) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``.

    ``text`` joins the blocks of the main part in page order by line breaks,
    with character references decoded and white space within a block turned
    into single spaces.  It is empty if nothing is left or ``html`` is null.

    A line belongs to the site if at least ``share`` of the host's neighbouring
    pages have it in common; within marked main parts ``share_in_main`` of them, and
    at least ``least_in_main`` pairs.  It then goes from all pages of that kind on
    the host, whatever their length.  Headings of a main part stay.  Pages that
    mark a main part and those that do not are compared among themselves, and
    pages without a host with each other.  Malformed markup is skipped.
    """
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    known = "struct<page: bigint, html: bigint>"
    row = F.struct(F.xxhash64("page_id", "url").alias("page"), F.xxhash64("html").alias("html")).alias("row")
    html = F.col("html").cast("string")

    # Pages are read twice, so that their texts are written once only.
    read = pages.select(F.col("url").cast("string"), row, html)
    read = stage(read.mapInArrow(_lines, f"url string, row {known}, marked boolean, lines array<bigint>"), "page-lines")

    # Only line hashes are sorted.
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*://[^/?#]*)?([^?#]*)", 1), F.lit(""))
    lines = read.where(F.size("lines") > 0).select(host.alias("host"), "marked", path.alias("path"), "row", "lines")
    lines = stage(lines.repartitionByRange("host", "marked", "path", "row").withColumn("part", F.spark_partition_id()), "page-order")
    pairs = with_previous(lines, ["host", "marked"], ["path", "row"], F.col("part"), ["lines"]).where("has_prev")
    shared = pairs.select("host", "marked", "lines", "prev_lines").mapInArrow(_difference, "host string, marked boolean, line bigint")
    counts = stage(shared.groupBy("host", "marked", "line").agg(F.count("*").alias("n")), "page-shared")
    pairs_of = counts.where("line is null").select(F.col("host").alias("of_host"), F.col("marked").alias("of_kind"), F.col("n").alias("pairs"))
    enough = F.when(F.col("marked"), F.greatest(F.lit(least_in_main), F.col("pairs") * share_in_main)).otherwise(F.col("pairs") * share)
    site = counts.where("line is not null").join(pairs_of, (F.col("host") == F.col("of_host")) & (F.col("marked") == F.col("of_kind")))
    site = site.where(F.col("n") >= enough).groupBy("of_host", "of_kind").agg(F.collect_set("line").alias("site"))
    # Stored first: its size is then known, and the join can split a large host.
    site = stage(site, "page-site-lines")

    places = F.expr("filter(transform(lines, (line, i) -> if(array_contains(site, line), i, -1)), i -> i >= 0)")
    gone = lines.join(site, (F.col("host") == F.col("of_host")) & (F.col("marked") == F.col("of_kind")))
    gone = gone.select(F.col("row").alias("of"), places.alias("shared")).where(F.size("shared") > 0).dropDuplicates(["of"])
    kept = F.expr("filter(blocks, (block, i) -> not coalesce(array_contains(shared, i), false))")
    texts = pages.select("page_id", "url", row, html).mapInArrow(_blocks, f"{kinds}, row {known}, blocks array<string>")
    texts = texts.join(gone, F.col("row") == F.col("of"), "left")
    return texts.select("page_id", "url", F.array_join(kept, "\n").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
