"""Main text of web pages.

Page furniture is found by comparison: pages next to each other by URL path on the same host
share their menus and notices, so lines that both have, aligned by longest common subsequence,
are not a page's own. Where two pages share most of their text, only lines that further pages of
the host have too count as shared. A page without a marked article keeps its own lines. A page
with marked articles keeps those that hold a line of its own, whole: a saying that other articles
quote too is still part of the text, an article that is the same on each page is a notice.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import in_order, python_rows, saved, small_side
from reviewlens.session import load

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?][^>]*>|<[/a-zA-Z!?][^<>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
# Elements whose text is set inside the line around them; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that a close tag of an outer element ends too.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option".split()) | INLINE
FURNITURE = frozenset("nav footer aside form head dialog menu button".split())
MAIN = frozenset(("article", "main"))
# Elements that hold other texts than the page's own; an article in them is a comment or a teaser.
APART = frozenset("article aside nav footer".split())
# Class, id and role names of furniture: whole names, so that "has-sidebar" is none.
_WORDS = (
    r"(?:ads?|advert(?:s|isements?|ising)?|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|menu|modal|nav(?:s|bar|igation)?|newsletter|notice|pagination|"
    r"popup|promo(?:s|tions?)?|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor(?:s|ed)?|subscribe|toolbar|widget)"
)
_BEFORE = r"(?:site|main|page|top|bottom|global|primary|secondary|mobile|post|entry|article|user)"
_AFTER = r"(?:area|bar|box|buttons?|links?|list|section|items?|text|inner|slot|unit|title|body|form|signup|posts?|articles?|stories|media|thread|\d+)"
_FURNITURE_NAME = re.compile(rf"(?:{_BEFORE}[-_]+)*{_WORDS}(?:[-_]*(?:{_WORDS}|{_AFTER}))*", re.IGNORECASE)
_OTHER_TEXTS = re.compile(r"(?<![a-z])(?:comments?|disqus|related|repl(?:y|ies))(?![a-z])", re.IGNORECASE)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_UNSEEN = re.compile(r"""(?<![\w-])(?:style\s*=\s*(?:"[^"]*?|'[^']*?|)(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)|aria-hidden\s*=\s*["']?true)""", re.IGNORECASE)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(r"""(?:^|[\s"])hidden(?![^\s=/])""", re.IGNORECASE)
SAME_PAGE = 0.8


def _furniture_names(attributes: str) -> list[str]:
    return [name for value in _NAMES.findall(attributes) for name in value.strip("\"'").split() if _FURNITURE_NAME.fullmatch(name)]


def _unseen(attributes: str) -> bool:
    return bool(_UNSEEN.search(attributes) or _HIDDEN.search(_QUOTED.sub('""', attributes)))


def page_blocks(page: str | None) -> list[str]:
    """The text blocks of the page's articles or, where none is marked, of the whole page, without furniture, scripts, forms, adverts and comments.

    An article counts whatever lies around it, except in a comment section or among other texts."""
    return [text for text, _ in numbered_blocks(page)]


def numbered_blocks(page: str | None) -> list[tuple[str, int]]:
    """The page's text blocks, each with the number of its outermost marked article, from 1; 0 where none is marked."""
    page = page or ""
    open_elements: list[tuple[str, bool, int, bool]] = []  # name, inside furniture, number of the article, among other texts
    blocks: list[tuple[str, int]] = []
    line: list[str] = []
    dropped = apart = False
    main = articles = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            blocks.append((text, main))
        line.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        if not dropped and token.start() > at:
            line.append(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                line.append(" ")
            if name in VOID or not (token["end"] or _furniture_names(token["attributes"]) or _unseen(token["attributes"])) and not dropped:
                continue
        else:
            flush() if name not in ("td", "th") else line.append(" ")
        if token["end"]:
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    break
                if name in LOOSE and open_elements[i][0] not in LOOSE:
                    break
        elif name not in VOID and not token["attributes"].endswith("/"):
            if name in LOOSE and name not in INLINE and open_elements and open_elements[-1][0] == name:
                open_elements.pop()
            names = _furniture_names(token["attributes"])
            article = main
            if name in MAIN:
                outside = dropped and apart
                if not main:
                    article = articles = articles + 1
            else:
                outside = dropped or name != "body" and (name in FURNITURE or (name == "header" and not main) or bool(names) or _unseen(token["attributes"]))
            others = name in APART or name != "body" and any(map(_OTHER_TEXTS.search, names))
            open_elements.append((name, outside, article, apart or others))
        dropped, main, apart = open_elements[-1][1:] if open_elements else (False, 0, False)
    if not dropped:
        line.append(page[at:])
    flush()
    return [block for block in blocks if block[1]] or blocks


def unshared(lines: list[str], other: list[str], common: Collection[str] = ()) -> list[str]:
    """``lines`` without those in a longest common subsequence with ``other``; see ``own_places``."""
    return [lines[i] for i in own_places(lines, other, common, list(map(len, lines)))]


def own_places(lines: Sequence[Hashable], other: Sequence[Hashable], common: Collection[Hashable], sizes: Sequence[int]) -> list[int]:
    """Places of the ``lines`` that are not in a longest common subsequence with ``other``.

    Pages that share most of their text may be versions of one page; then only lines in
    ``common``, those of the whole host, are deleted.
    """
    places = defaultdict(list)
    for i, text in enumerate(other):
        places[text].append(i)
    ends: list[int] = []
    tails: list[tuple] = []
    for i, text in enumerate(lines):
        for place in reversed(places.get(text, ())):
            length = bisect_left(ends, place)
            link = (i, tails[length - 1] if length else None)
            if length == len(ends):
                ends.append(place)
                tails.append(link)
            else:
                ends[length], tails[length] = place, link
    shared, link = set(), tails[-1] if tails else None
    while link:
        shared.add(link[0])
        link = link[1]
    if sum(sizes[i] for i in shared) >= SAME_PAGE * sum(sizes):
        shared = {i for i in shared if lines[i] in common}
    return [i for i in range(len(lines)) if i not in shared]


def foreign_places(articles: Sequence[int], own: Collection[int]) -> list[int]:
    """Places of the lines that don't belong to the page's text, given its ``own`` lines and each line's article.

    An article with a line of its own is kept whole; where none has one, all are kept."""
    if any(articles):
        whole = {articles[i] for i in own} or set(articles)
        return [i for i, article in enumerate(articles) if article not in whole]
    return sorted(set(range(len(articles))).difference(own))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            pages = [numbered_blocks(page.as_py()) for page in part.column(2)]
            blocks = pa.array([[text for text, _ in page] for page in pages], pa.list_(pa.string()))
            articles = pa.array([[article for _, article in page] for page in pages], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), blocks, articles], ["page_id", "url", "blocks", "articles"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        foreign = [foreign_places(r["articles"], own_places(r["lines"], r["near"] or [], set(r["common"] or []), r["sizes"])) for r in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(foreign, pa.list_(pa.int32()))], ["_row", "foreign"])


def _host_lines(pages: DataFrame) -> DataFrame:
    """``_row`` and ``common``: the page's lines that stand at three or more addresses of its host."""
    lines = pages.select("_row", "host", F.xxhash64("address").alias("address"), F.explode(F.array_distinct("lines")).alias("line"))
    often = lines.select("host", "address", "line").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where("n > 2")
    return lines.join(small_side(saved(often.drop("n"), "host-lines")), ["host", "line"]).groupBy("_row").agg(F.collect_list("line").alias("common"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each page; blocks are joined by two line breaks.

    ``pages`` has ``page_id``, ``url`` and ``html``; null or empty pages have an empty text. Every
    page is compared with the page before it by host and path, or the one after for a host's first
    page; pages with equal URLs are neighbours. Pages without a marked article come before the
    others of their host, as only they still hold menus to compare.
    """
    key = pages.schema["page_id"].dataType.simpleString()
    parsed = python_rows(pages.select("page_id", "url", "html"), _parsed, f"page_id {key}, url string, blocks array<string>, articles array<int>")
    parsed = saved(parsed.withColumn("_row", F.monotonically_increasing_id()), "parsed")
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://|[?#].*$", "")
    # Lines are compared by their hashes, so that no text is moved.
    hashes, sizes = F.transform("blocks", lambda block: F.xxhash64(block)), F.transform("blocks", lambda block: F.length(block))
    marked = F.coalesce(F.get("articles", F.lit(0)) > 0, F.lit(False))
    placed = parsed.select("_row", "page_id", address.alias("address"), marked.alias("marked"), "articles", hashes.alias("lines"), sizes.alias("sizes"))
    order = ["host", "marked", "address", "page_id"]
    ranged = in_order(placed.withColumn("host", F.substring_index("address", "/", 1)), order, "pages")
    beside = Window.partitionBy("_range", "host").orderBy(*order[1:])
    # A range's first and last page have neighbours in other ranges.
    own, place = F.struct("host", "lines"), F.struct(*order, "_row")
    ranges = Window.orderBy("_range")
    borders = ranged.groupBy("_range").agg(F.min_by(own, place).alias("first"), F.max_by(own, place).alias("last"))
    borders = borders.select("_range", F.lag("last").over(ranges).alias("before"), F.lead("first").over(ranges).alias("after"))
    sides = [F.lag("lines").over(beside), *[F.when(F.col(f"{side}.host") == F.col("host"), F.col(f"{side}.lines")) for side in ("before", "after")]]
    near = F.coalesce(sides[0], sides[1], F.lead("lines").over(beside), sides[2])
    compared = ranged.join(F.broadcast(borders), "_range").join(_host_lines(ranged), "_row", "left").select("_row", "articles", "lines", "sizes", "common", near.alias("near"))
    foreign = saved(python_rows(compared, _compared, "_row long, foreign array<int>").where(F.size("foreign") > 0), "foreign")
    kept = F.filter("blocks", lambda _, i: ~F.array_contains("foreign", i))
    text = F.array_join(F.when(F.col("foreign").isNull(), F.col("blocks")).otherwise(kept), "\n\n")
    return parsed.join(small_side(foreign), "_row", "left").select("page_id", "url", text.alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each page and its length."""
    return main_text(load(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
