"""Main text of web pages.

What a site repeats is found by differencing: each page is paired with the page of the same host that shares most of its URL
path, their text lines are aligned by longest common subsequence, and the shared lines are deleted. Copies and near copies of
a page say nothing about what the site repeats, so the nearest page with other content is taken. Deleted lines are then checked
against the page's own markup: those of the element it marks as its article come back, since a story may quote another one.
Menus, adverts, forms, notices and reader comments never count as text, whether they differ from page to page or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scalehouse.llm.storage import saved
from scalehouse.llm.url_filter import host_and_path
from scalehouse.llm.words import text_slices

#: Elements that end the running text block.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header "
    "hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements without content or an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
DROPPED = frozenset("script style noscript template head nav footer aside form button select textarea iframe object svg canvas menu dialog".split())
#: Names in class, id or role that mark adverts and what readers wrote, also when an article element carries them.
NOT_ARTICLE = frozenset("ad ads advert adverts advertisement sponsored comment comments comment-list comment-body disqus disqus_thread reply replies".split())
#: Other names that mark parts around the article.
AROUND = NOT_ARTICLE | frozenset(
    "sponsor promo banner cookie cookies cookie-banner consent notice notices popup modal sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead "
    "share sharing social related newsletter subscribe".split()
)
#: Elements whose content belongs to them alone. In any other dropped element, such as a form or a layout, an article is still the article.
CLOSED = frozenset("script style noscript template head nav footer aside iframe object svg canvas menu dialog".split())
#: Share of a page's characters from which another page that holds them is a near copy of it.
COPIED = 0.8
#: Whether text counts, doesn't count unless an article holds it, or never counts.
KEPT, SKIPPED, CLOSED_OFF = range(3)


class _Lines(HTMLParser):
    """Collects the text blocks of a page, and which of them lie in its article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, state, in the article
        self.text: list[str] = []
        self.lines: list[tuple[str, bool]] = []

    def _end_block(self) -> None:
        if self.text:
            line = " ".join("".join(self.text).split())
            if line:
                self.lines.append((line, bool(self.open) and self.open[-1][2]))
            self.text = []

    def _close(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            if self.open and any(t == "p" for t, _, _ in self.open[-8:]):
                self._close("p")
        if tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        _, state, article = self.open[-1] if self.open else ("", KEPT, False)
        names = {n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()}
        if tag in ("article", "main"):
            article = True
            state = CLOSED_OFF if state == CLOSED_OFF or (tag == "article" and names & NOT_ARTICLE) else KEPT
        elif tag in CLOSED or names & NOT_ARTICLE:
            state = CLOSED_OFF
        elif tag in DROPPED or (tag == "header" and not article) or (names & AROUND and tag not in ("html", "body")):
            state = max(state, SKIPPED)
        self.open.append((tag, state, article))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][1] == KEPT:
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def page_lines(html: str | None) -> tuple[list[str], list[int]]:
    """The text blocks of a page outside dropped elements in order, and the positions of those in its article."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    return [line for line, _ in page.lines], [k for k, (_, inside) in enumerate(page.lines) if inside]


def text_lines(html: str | None) -> list[str]:
    """What a page's markup alone tells: the blocks of its article if it marks one, else all outside dropped elements."""
    lines, article = page_lines(html)
    return [lines[k] for k in article] or lines


def _steps(lines: list[int], other: list[int]) -> Iterator[int]:
    """For each number of leading lines, a bit per line of ``other``: 0 where the longest common subsequence grows."""
    places: dict[int, int] = {}
    for k, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << k
    v = full = (1 << len(other)) - 1
    yield v
    for line in lines:
        u = v & places.get(line, 0)
        v = ((v + u) | (v - u)) & full
        yield v


def _common(lines: list[int], other: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``lines`` with each beginning of ``other``."""
    for v in _steps(lines, other):
        pass
    bits = np.unpackbits(np.frombuffer(v.to_bytes(len(other) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(other)]
    return np.append(0, np.cumsum(1 - bits.astype(np.int64)))


def unshared(lines: list[int], other: list[int], table: int = 1 << 28) -> list[int]:
    """Positions in ``lines`` outside the longest common subsequence with ``other``.

    Looking up the alignment takes a bit for each pair of lines. Pages with more than ``table`` pairs are halved first, where
    the two halves' common subsequences add up to the longest one.
    """
    if len(lines) > 1 and len(lines) * len(other) > table:
        half = len(lines) // 2
        cut = int((_common(lines[:half], other) + _common(lines[half:][::-1], other[::-1])[::-1]).argmax())
        return unshared(lines[:half], other[:cut], table) + [half + k for k in unshared(lines[half:], other[cut:], table)]
    rows = list(_steps(lines, other))
    i, j, shared = len(lines), len(other), set()
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif rows[i - 1] >> (j - 1) & 1:
            i, j = i - 1, j - 1
            shared.add(i)
        else:
            i -= 1
    return [k for k in range(len(lines)) if k not in shared]


def own_lines(sizes: list[int], hashes: list[int], article: list[int], others: list[list[int]]) -> list[int] | None:
    """Positions of a page's lines that aren't shared with the first of the ``others`` that is no near copy, or lie in its article.

    None if there is no such page to compare with.
    """
    total = sum(sizes)
    for other in others:
        if other != hashes:
            rest = unshared(hashes, other)
            if total - sum(sizes[k] for k in rest) < COPIED * total:
                return sorted({*rest, *article})
    return None


def _parse(pages: DataFrame) -> DataFrame:
    """Every page's lines with their lengths and hashes, and the positions of those in its article."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            parsed = [page_lines(h) for h in batch["html"].to_pylist()]
            lines = [page for page, _ in parsed]
            columns = {
                "lines": pa.array(lines, pa.list_(pa.string())),
                "sizes": pa.array([[len(x) for x in page] for page in lines], pa.list_(pa.int32())),
                "hashes": pa.array([[xxhash.xxh3_64_intdigest(x) >> 1 for x in page] for page in lines], pa.list_(pa.int64())),
                "article": pa.array([article for _, article in parsed], pa.list_(pa.int32())),
            }
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], *columns.values()], names=["page_id", "url", *columns])

    schema = "page_id long, url string, lines array<string>, sizes array<int>, hashes array<long>, article array<int>"
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)


def _compared(outlines: DataFrame) -> DataFrame:
    """Which lines remain of each page after comparing it with the nearest page of its host that has other content.

    One row (page_id, hashes, kept) per page for which that differs from what its markup alone tells. Every folder of a host
    keeps up to four pages as references, found by grouped minima and maxima: the first and last by path and by a hash of the
    content. A page is compared with those from its deepest folder first.
    """
    host, path = host_and_path(F.col("url"))
    parts = F.split(path, "/")
    placed = outlines.where(F.size("hashes") > 0).withColumn("by_path", F.struct(path.alias("path"), "page_id", "hashes")).withColumn("by_content", F.struct(F.xxhash64("hashes").alias("content"), "hashes"))
    folders = placed.select("page_id", "by_path", "by_content", F.posexplode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.concat_ws("/", host, F.slice(parts, 1, k)))).alias("depth", "folder"))
    ends = folders.groupBy("folder").agg(F.array(*(end(order).getField("hashes") for order in ("by_path", "by_content") for end in (F.min, F.max))).alias("ends"))
    levels = folders.select("page_id", "depth", "folder").join(ends, "folder").groupBy("page_id").agg(F.sort_array(F.collect_list(F.struct("depth", "ends")), asc=False).alias("levels"))
    nearest = levels.select("page_id", F.array_distinct(F.flatten("levels.ends")).alias("others"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page in batch.to_pylist():
                kept = own_lines(page["sizes"], page["hashes"], page["article"], page["others"])
                if kept is not None and kept != (page["article"] or [*range(len(page["hashes"]))]):
                    found.append({"page_id": page["page_id"], "hashes": page["hashes"], "kept": kept})
            yield pa.RecordBatch.from_pylist(found, pa.schema({"page_id": pa.int64(), "hashes": pa.list_(pa.int64()), "kept": pa.list_(pa.int32())}))

    compared = placed.join(nearest, "page_id").select("page_id", "sizes", "hashes", "article", "others")
    return compared.mapInArrow(run, "page_id long, hashes array<long>, kept array<int>").dropDuplicates(["page_id", "hashes"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    Blocks are joined by a line break and have single spaces. Null or empty pages, and pages without text, get an empty text.
    Only hashes of the lines are compared and shuffled; where all pages keep what their markup tells, their text never moves.
    """
    parsed = _parse(pages)
    compared = saved(_compared(saved(parsed.drop("lines"), "page-outlines")), "page-differences")
    told = F.when(F.size("article") > 0, F.transform("article", lambda k: F.get("lines", k))).otherwise(F.col("lines"))
    lines = F.when(F.col("kept").isNotNull(), F.transform("kept", lambda k: F.get("lines", k))).otherwise(told)
    texts = parsed.join(compared, ["page_id", "hashes"], "left").select("page_id", "url", F.array_join(lines, "\n").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
