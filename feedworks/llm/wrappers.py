"""Main text of web pages, by a wrapper inferred from the pages of each host.

A page is a stream of text blocks, each named by the elements around it.  Runs and repeated groups
are folded, and the streams of a host's pages are aligned one after another: what matches becomes
a slot, what is missing on some pages becomes optional.  The outcome is a regular expression
without alternatives that describes every page of the host.  What a slot looks like over all its
pages (its place, how much of it is links, whether its text ever changes) decides whether it
holds the article, and a page's text is read from those slots.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.shared import stored

#: Elements that begin and end a block of text, those whose content is no text, and those that can stand in a page's head.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
                   "h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
HIDDEN = frozenset("script style noscript template head title button select textarea iframe svg object".split())
IN_HEAD = frozenset("head title style script noscript template meta link base".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold something other than the article, and whole class names, ids and roles that say so.
ASIDE = frozenset("nav aside footer form menu dialog".split())
ASIDE_NAMES = re.compile(
    "ads?|advert|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|dialog|footer|gdpr|login|masthead|menu|"
    "modal|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|respond|share|sharing|sidebar|signup|social|sponsor|sponsored|"
    "subscribe|toolbar|widget|contentinfo|complementary|search|"
    "(site|page|main|top|bottom|left|right|primary|secondary)[-_]?(footer|nav|navigation|menu|sidebar|banner)|"
    "(ads?|advert|banner|sidebar|widget|footer)[-_](area|box|banner|block|container|slot|unit|wrapper)|comments?[-_](area|form|list|section|thread)|"
    "cookie[-_](banner|bar|consent|notice)|(social|share)[-_](bar|buttons|icons|links)|related[-_](articles|links|posts|stories)|newsletter[-_](form|signup)")
#: Names of page headers, which are part of the article inside it.
HEADER_NAMES = re.compile("header|(site|page|main|top)[-_]?header")
ARTICLES = ("article", "main")
#: Different pages that must show the same text in a slot before it counts as part of the site's frame.
FRAME_PAGES = 5
#: Bytes of wrappers that may be sent to every executor; more are joined by host.
SENT_BYTES = 64 << 20


class _Blocks(HTMLParser):
    """Collects (name, text, characters inside links) for every block of text that no menu, form, advert or the like holds.

    The name lists the elements around the block, and starts with ``+`` inside an article.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, label, and whether its text is left out
        self.hidden = 0
        self.parts: list[str] = []
        self.linked = self.in_link = 0
        self.found: list[tuple[str, str, int]] = []

    def within_article(self) -> bool:
        return any(label in ARTICLES for _, label, _ in self.open)

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.found.append(("+" * self.within_article() + " ".join(label for _, label, _ in self.open), text, self.linked))
            self.parts, self.linked = [], 0

    def left_out(self, tag: str, names: list[str]) -> bool:
        if tag in HIDDEN or tag in ASIDE:
            return True
        if tag in ("html", "body", *ARTICLES):  # what these are called says nothing about their text
            return False
        if any(map(ASIDE_NAMES.fullmatch, names)):
            return True
        return (tag == "header" or any(map(HEADER_NAMES.fullmatch, names))) and not self.within_article()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.in_link = 1
        elif tag == "br":
            self.parts.append(" ")
        if tag not in IN_HEAD and (head := next((i for i, o in enumerate(self.open) if o[0] == "head"), None)) is not None:
            self.close_to(head)  # the end tag of a head may be left out
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()]
        left_out = self.left_out(tag, names)
        if tag in BLOCKS or tag in HIDDEN:
            self.end_block()
            self.in_link = 0
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):  # these end an open one of their kind
                inner = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] in (tag, "ul", "ol", "table", "div", "article", "section")), None)
                if inner is not None and self.open[inner][0] == tag:
                    self.close_to(inner)
            elif self.open and self.open[-1][0] == "p":
                self.close_to(len(self.open) - 1)
        elif not left_out and not (self.open and self.open[-1][0] not in BLOCKS and self.open[-1][0] not in HIDDEN):
            return  # of elements within a line, only those left out matter, and what they hold
        if tag in EMPTY:
            return
        kind = next((re.sub("[0-9]+", "", n) for k, v in attrs if k == "class" and v for n in v.lower().split()), "")
        main = tag in ARTICLES or "main" in names
        self.open.append((tag, "main" if main else f"{tag}.{kind}" if kind else tag, left_out))
        self.hidden += left_out

    def close_to(self, at: int) -> None:
        self.hidden -= sum(left_out for _, _, left_out in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = 0
        block = tag in BLOCKS or tag in HIDDEN
        if block:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_to(at)
                break
            if not block and self.open[at][0] in BLOCKS:
                break  # a stray end tag within a line ends nothing around it

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += self.in_link * len(data)


def page_blocks(html: str | None) -> list[tuple[str, str, int]]:
    """Blocks of text in page order: the elements around each, its text, and its linked characters."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=6).digest())


# A slot is [name, optional, repeated, different pages (digests of up to FRAME_PAGES), characters, linked characters,
# digest of its text (None once it changes)].

def _fold(blocks: list[tuple[str, str, int]]) -> list[list]:
    """Slots of one page; a group of up to four blocks that repeats becomes one repeated group."""
    slots: list[list] = []
    page = _digest("\n".join(text for _, text, _ in blocks))
    for name, text, linked in blocks:
        slots.append([name, False, False, [page], len(text), linked, _digest(text)])
        for size in range(1, 5):
            group, before = slots[-size:], slots[-2 * size:-size]
            if len(before) == size and [s[0] for s in group] == [s[0] for s in before]:
                for a, b in zip(before, group):
                    a[2], a[4], a[5], a[6] = True, a[4] + b[4], a[5] + b[5], None
                del slots[-size:]
                break
    return slots


def _common(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence; what both begin and end with needs no comparison of all pairs."""
    start, most = 0, min(len(a), len(b))
    while start < most and a[start] == b[start]:
        start += 1
    end = 0
    while end < most - start and a[-1 - end] == b[-1 - end]:
        end += 1
    n, m = len(a) - start - end, len(b) - start - end
    longest = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n - 1, -1, -1):
        for j in range(m - 1, -1, -1):
            longest[i][j] = longest[i + 1][j + 1] + 1 if a[start + i] == b[start + j] else max(longest[i + 1][j], longest[i][j + 1])
    pairs, i, j = [(k, k) for k in range(start)], 0, 0
    while i < n and j < m:
        if a[start + i] == b[start + j]:
            pairs.append((start + i, start + j))
            i, j = i + 1, j + 1
        elif longest[i + 1][j] >= longest[i][j + 1]:
            i += 1
        else:
            j += 1
    return pairs + [(len(a) - k, len(b) - k) for k in range(end, 0, -1)]


def align(a: list[list], b: list[list]) -> list[list]:
    """One wrapper for the pages of both: common slots merge, others become optional."""
    ends = (0, 0)
    merged: list[list] = []
    for i, j in [*_common([s[0] for s in a], [s[0] for s in b]), (len(a), len(b))]:
        merged += [[s[0], True, *s[2:]] for s in [*a[ends[0]:i], *b[ends[1]:j]]]
        if i < len(a):
            x, y = a[i], b[j]
            pages = sorted({*x[3], *y[3]})[:FRAME_PAGES]
            merged.append([x[0], x[1] or y[1], x[2] or y[2], pages, x[4] + y[4], x[5] + y[5], x[6] if x[6] == y[6] else None])
        ends = (i + 1, j + 1)
    return merged


def article_slots(wrapper: list[list]) -> list[tuple[bool, bool]]:
    """Whether each slot holds text of its own, and whether that may be an article where no element says so.

    A slot with the same text on several different pages belongs to the site's frame, and so do, outside
    articles, slots of mostly links.
    """
    own = [s[6] is None or len(s[3]) < FRAME_PAGES for s in wrapper]
    return [(ok, ok and 2 * s[5] <= s[4]) for ok, s in zip(own, wrapper)]


@lru_cache(maxsize=256)
def _slots(wrapper: str) -> tuple[list[str], list[tuple[bool, bool]]]:
    slots = json.loads(wrapper)
    return [s[0] for s in slots], article_slots(slots)


def extract(html: str | None, wrapper: str) -> str:
    """The article of a page: its blocks are matched to the wrapper's slots in order.

    If the page has text within an article or main element, that is the article, less what the wrapper knows as
    frame; an article that is frame throughout is kept.  Pages of one host may follow several templates, so each
    page decides for itself.
    """
    names, kinds = _slots(wrapper)
    at, marked, others = 0, [], []
    for name, text, _ in page_blocks(html):
        slot = next((i for i in range(at, len(names)) if names[i] == name), None)
        if slot is None:  # a repeated group begins again
            slot = names.index(name)
        at = slot
        own, elsewhere = kinds[slot]
        if name.startswith("+"):
            marked.append((own, text))
        elif elsewhere:
            others.append(text)
    if any(own for own, _ in marked):
        marked = [(own, text) for own, text in marked if own]
    return "\n".join([text for _, text in marked] or others)


def _inferred(read):
    """One wrapper for each host among a task's rows (host, part), aligned as they come by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[list]] = {}
        for batch in batches:
            for host, part in zip(batch.column("host").to_pylist(), batch.column("part").to_pylist()):
                slots = read(part)
                known[host] = align(known[host], slots) if host in known else slots
        yield pa.record_batch([pa.array(list(known), pa.string()), pa.array([json.dumps(w) for w in known.values()], pa.string())],
                              names=["host", "part"])
    return run


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper (JSON) of each host, from rows (host, html).

    Every task first aligns the pages it holds, so what is shuffled and meets by host is one
    wrapper from each task, however many pages a host has.  Pages and wrappers are aligned in the order of
    their content, so it does not matter how they arrive.
    """
    partial = pages.select("host", F.col("html").alias("part")).sortWithinPartitions("host", F.xxhash64("part")).mapInArrow(_inferred(lambda html: _fold(page_blocks(html))), "host string, part string")
    return partial.repartition("host").sortWithinPartitions("host", "part").mapInArrow(_inferred(json.loads), "host string, part string").toDF("host", "wrapper")


def page_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html).

    White space within a block becomes one space, and blocks are joined by a line break.
    Returns page_id, url and text, which is empty for a page without an article (or null html).
    Pages without a readable host share one wrapper.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(*row) for row in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist())]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z]+://([^/?#]+)", 1), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = stored(host_wrappers(rows), "wrappers")
    kind = pages.schema["page_id"].dataType.simpleString()
    small = wrappers.agg(F.coalesce(F.sum(F.length("wrapper")), F.lit(0))).first()[0] <= SENT_BYTES
    return rows.join(F.broadcast(wrappers) if small else wrappers, "host").mapInArrow(run, f"page_id {kind}, url string, text string")
