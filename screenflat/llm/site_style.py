"""Main text of web pages by a site style tree.

Pages of one host share a template.  Their element trees are merged: a branch
of the merged tree is the path of block elements, with classes, down to a block
of text.  A branch matters if it differs from page to page.  Its content
importance falls with the number of pages that carry the same text there, its
presentation importance with how alike its numbers of blocks are (both as
entropies, in units of the host's pages).  Branches of low importance are
removed from every page, together with what tags declare to be menus, headers,
footers, sidebars or forms.

An element that a whole name (class, id or role) calls a sidebar, advert,
comments and the like is removed with all it holds, on hosts of any size, unless
it holds an ``article`` or ``main`` or, on pages without these, most of the text.
An ``article`` so named is itself such an element, as single comments often are.
Headings are exempt: their ids name their topic.  Where such a word is only part of a
name, as in "no-sidebar" or "comments-open", it halves the importance of a branch
and removes nothing by itself.  Names on ``html`` and ``body`` say nothing about
the text inside.

A branch can mix both kinds, such as the paragraphs of an article and a note
below each of them.  So a single text of a branch is removed too if at least
half of the host's pages carry it there and its own importance is low.  Headings,
list items and table cells are exempt from this, as equal ones are often content
("Ingredients", "yes"); those of an ``article`` or ``main`` without names stay in
any case.

If a page has an ``article`` or ``main``, nothing outside it is text.  Pages with
equal blocks count as one page: copies of an article do not make it a template.

Defined cases: a null or blank page has no text; a host of fewer than
``LEAST_PAGES`` pages goes by tags and names alone; pages without a host form
one; if all text of a page is of low importance, it stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenflat.llm.storage import keep, whole_row

LEAST_PAGES = 5
LEAST_IMPORTANCE = 0.3
PRESENTATION_WEIGHT = 0.1
# What is left of the importance of a branch whose names speak of other things
# than main text; text that differs on every page must stay above the limit.
NAMED_SHARE = 0.5
# Parts that the pages of one host are dealt to when branches are removed.
HOST_PARTS = 32
# Lists of low branches and texts up to this size go to every task whole.
SENT_CHARACTERS = 10_000_000

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
_NEVER_TEXT = frozenset(
    "head title script style noscript template nav menu aside footer form button select textarea iframe object svg canvas dialog".split()
)
# Words in class, id or role that hint at something else than main text.
_NOISE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer gdpr login menu modal nav navbar navigation newsletter notice notification pagination popup promo promotion related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose texts often recur as content.
_PARTS = _HEADINGS | frozenset("li dt dd td th caption".split())
# Start tags that end an open element of the same kind.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_WORD = re.compile(r"[a-z]+")
_DIGITS = re.compile(r"\d+")


class _Page(HTMLParser):
    """Blocks of text in page order: (branch, text, noise, named, main, plain, part, aside)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, bool, bool, bool, bool, bool, int]] = []
        self._text: list[str] = []
        # Of each open element: tag, hash of its branch, noise, named as such, inside main text, no classes since there, inside one of _PARTS,
        # number of the innermost element that a name sets aside.
        self._open: list[tuple[str, int, bool, bool, bool, bool, bool, int]] = [("", 0, False, False, False, False, False, 0)]
        # Of each element set aside (0: the page): the one around it, and whether it holds main text.
        self._asides: list[tuple[int, bool]] = [(0, False)]

    def removed(self) -> list[bool]:
        """Whether each element set aside is removed."""
        sizes = [0] * len(self._asides)
        for b in self.blocks:
            sizes[b[7]] += 0 if b[2] else len(b[1])
        holds = [main for _, main in self._asides]
        for k in range(len(sizes) - 1, 0, -1):  # inner ones first
            around = self._asides[k][0]
            sizes[around] += sizes[k]
            holds[around] |= holds[k]
        found = [False]
        for k in range(1, len(sizes)):
            most = not holds[0] and 2 * sizes[k] > sizes[0]
            found.append(found[self._asides[k][0]] or not (holds[k] or most))
        return found

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            self.blocks.append((self._open[-1][1], text, *self._open[-1][2:]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag in _VOID and tag not in _BLOCKS:
            self._text.append(" ")
            return
        block = tag in _BLOCKS
        if block:
            self._end_block()
            for k in range(len(self._open) - 1, 0, -1):
                other = self._open[k][0]
                if other in _ENDS.get(tag, ()):
                    del self._open[k:]
                    break
                if other in _BLOCKS:
                    break
        if tag in _VOID:
            return
        _, branch, noise, named, main, plain, part, aside = self._open[-1]
        names = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden")}
        label = " ".join(names.get(k, "") for k in ("class", "id", "role"))
        noise = noise or tag in _NEVER_TEXT or tag == "header" and not main or "hidden" in names
        named = named or not _NOISE_WORDS.isdisjoint(_WORD.findall(label))
        apart = tag not in _HEADINGS and not _NOISE_WORDS.isdisjoint(label.split())
        if tag in ("html", "body"):
            named = apart = False
        if apart:
            self._asides.append((aside, False))
            aside = len(self._asides) - 1
        if (tag in ("article", "main") or names.get("role") == "main") and not apart:
            self._asides[aside] = (self._asides[aside][0], True)
            main = plain = True
            named = part = False
        elif label.strip():
            plain = False
        part = part or tag in _PARTS
        if block or label.strip():
            branch = xxhash.xxh64_intdigest(f"{branch}/{tag}.{_DIGITS.sub('0', label.strip())}") >> 1
        self._open.append((tag, branch, noise, named, main, plain, part, aside))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                break
            if tag not in _BLOCKS and self._open[k][0] in _BLOCKS:
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # A slash does not close an element that has content, except in SVG.
        if tag not in _VOID and tag not in _BLOCKS:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        self._text.append(data)


def page_blocks(html: str | None) -> list[tuple[int, str, bool, bool, bool]]:
    """The blocks of a page that can be main text: (branch, text, named, part,
    settled).  Parts are headings, list items and cells; settled ones are those
    of an article, without names."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page._end_block()
    removed = page.removed()
    found = [b for b in page.blocks if not (b[2] or removed[b[7]])]
    if any(b[4] for b in found):
        found = [b for b in found if b[4]]
    return [(branch, text, named, part, part and plain) for branch, text, _, named, _, plain, part, _ in found]


_BLOCK = "struct<branch: long, text: string, named: boolean, part: boolean, settled: boolean, alike: int>"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    flags = [(name, pa.bool_()) for name in ("named", "part", "settled")]
    kind = pa.list_(pa.struct([("branch", pa.int64()), ("text", pa.string()), *flags, ("alike", pa.int32())]))
    for batch in batches:
        rows = []
        for html in batch.column("html").to_pylist():
            found = page_blocks(html)
            alike = Counter(b[0] for b in found)
            rows.append([{"branch": b, "text": t, "named": n, "part": p, "settled": s, "alike": alike[b]} for b, t, n, p, s in found])
        yield pa.RecordBatch.from_arrays([batch.column("page"), batch.column("host"), pa.array(rows, kind)], names=["page", "host", "blocks"])


def low_parts(pages: DataFrame) -> DataFrame:
    """host and key of each branch, and of each text of a branch, that is of low
    importance; ``pages`` has host and blocks.  Keys are hashes of the branch, or
    of branch and text."""
    same = F.xxhash64(F.transform("blocks", lambda b: F.struct(b["branch"], b["text"])))
    filled = pages.filter(F.size("blocks") > 0).select("host", same.alias("same"), "blocks")
    sizes = filled.select("host", "same").distinct().groupBy("host").agg(F.count("*").alias("pages")).filter(F.col("pages") >= LEAST_PAGES)
    # One row for each text of a branch on each distinct page.
    each = filled.select("host", "same", F.inline("blocks")).filter("not settled")
    each = each.select("host", "same", F.xxhash64("branch").alias("branch"), F.xxhash64("branch", "text").alias("text"), "alike", "named", "part").distinct()
    # A text on k of m pages has entropy log k / log m; equal numbers of blocks likewise.
    texts = each.groupBy("host", "branch", "text", "named", "part").agg(F.count("*").alias("k"))
    layouts = each.select("host", "branch", "alike", "same").distinct().groupBy("host", "branch", "alike").agg(F.count("*").alias("k"))
    log_mean = lambda name: (F.sum(F.col("k") * F.log("k")) / F.sum("k")).alias(name)
    content = texts.groupBy("host", "branch", "named").agg(log_mean("same_text"))
    layout = layouts.groupBy("host", "branch").agg(log_mean("same_layout"))
    share = lambda entropy: 1 - F.least(entropy / F.log("pages"), F.lit(1.0))
    weight = F.when(F.col("named"), NAMED_SHARE).otherwise(1.0)
    importance = PRESENTATION_WEIGHT * share(F.col("same_layout")) + (1 - PRESENTATION_WEIGHT) * share(F.col("same_text"))
    branches = content.join(layout, ["host", "branch"]).join(sizes, "host").filter(weight * importance < LEAST_IMPORTANCE)
    # Fewer pages are less than half of any host that is weighed.
    repeated = texts.filter((2 * F.col("k") >= LEAST_PAGES) & ~F.col("part")).join(sizes, "host")
    repeated = repeated.filter((2 * F.col("k") >= F.col("pages")) & (weight * share(F.log("k")) < LEAST_IMPORTANCE))
    return branches.select("host", F.col("branch").alias("key")).union(repeated.select("host", "text"))


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any other columns) without html as the struct
    ``page``, with text: the blocks of main text joined by line breaks."""
    others = whole_row(pages.drop("html"))
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(others.alias("page"), host.alias("host"), "html")
    parsed = keep(rows.mapInArrow(_parse, f"page {rows.schema['page'].dataType.simpleString()}, host string, blocks array<{_BLOCK}>"), "page-blocks")
    low = keep(low_parts(parsed).groupBy("host").agg(F.collect_set("key").alias("low")), "low-parts")
    size = low.agg(F.sum(F.length("host") + 8 * F.size("low"))).first()[0] or 0
    if size <= SENT_CHARACTERS:
        dealt = parsed.join(F.broadcast(low), "host", "left")
    else:
        # A host may hold a third of all pages: its pages go to many tasks,
        # each with a copy of the host's short list.
        low = low.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        part = (F.monotonically_increasing_id() % HOST_PARTS).cast("int")
        dealt = parsed.withColumn("part", part).join(low, ["host", "part"], "left")
    listed = lambda *key: F.coalesce(F.array_contains("low", F.xxhash64(*key)), F.lit(False))
    kept = F.filter("blocks", lambda b: b["settled"] | ~(listed(b["branch"]) | listed(b["branch"], b["text"])))
    texts = lambda blocks: F.array_join(F.transform(blocks, lambda b: b["text"]), "\n")
    return dealt.select("page", F.when(F.size(kept) > 0, texts(kept)).otherwise(texts(F.col("blocks"))).alias("text"))
