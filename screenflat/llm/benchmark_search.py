"""Passages of benchmark items inside documents, by Wu-Manber search.

An item's windows are its runs of ``WINDOW`` words; a shorter item is one
window.  A search table serves all windows of one length at once:

* A shift table tells, for every pair of words, how far a window can lie from
  it at least.  The search reads a text from window end to window end and
  jumps over the places where none can end; a word that no item has is always
  jumped over by a whole window.
* Where a window may end, the pair's bucket names the windows that end with it,
  by a hash of all their words.
* A window found there counts once its words have been compared one by one.

A task searches many places side by side, each in its own stretch of text.
The tables hold the items, never the documents.  Items beyond ``TABLE_WORDS``
words are dealt to several tables, and each table searches all documents.

Defined cases: a null or wordless text has no hits, a null or wordless item no
windows; an item without an id marks words but isn't listed; items with equal
ids count as one.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenflat.llm.repeated_text import joined_ranges
from screenflat.llm.storage import keep, whole_row

WINDOW = 10
# Item words in one table, which takes some 50 bytes for each.
TABLE_WORDS = 2_000_000
# Items are dealt to tables in pieces of so many windows.
_PIECE = 4096
_LANE = 256
_BATCH_BYTES = 1 << 22
_SLOTS = 20
# Letters in lower case, and a space for every other ASCII sign but digits.
_SIGNS = bytes(ord(chr(b).lower()) if chr(b) in string.ascii_letters + string.digits or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_SIGNS).split()


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _pair(ids: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """The table slot of the last two words (or the only one) of a window."""
    last = ids[end].astype(np.uint64)
    both = _mix(ids[end - 1].astype(np.uint64), last) if length > 1 else _mix(last, last)
    return (both >> np.uint64(64 - _SLOTS)).astype(np.int64)


def _window_hash(ids: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    found = np.zeros(len(start), np.uint64)
    for k in range(length):
        found = _mix(found, ids[start + k].astype(np.uint64))
    return found


@dataclass
class _Windows:
    """All windows of one length, in the order of their hashes."""

    length: int
    shifts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int) -> _Windows:
        block = min(2, length)
        shifts = np.full(1 << _SLOTS, length - block + 1, np.int8)
        for far in range(length - block, -1, -1):
            shifts[_pair(ids, starts + length - 1 - far, length)] = far
        hashes = _window_hash(ids, starts, length)
        order = np.argsort(hashes, kind="stable")
        return cls(length, shifts, hashes[order], starts[order], items[order])

    def ends(self, text: np.ndarray) -> np.ndarray:
        """Places of ``text`` where a window may end."""
        at = np.arange(self.length - 1, len(text), _LANE)
        stop, found = np.minimum(at + _LANE, len(text)), []
        while len(at):
            shift = self.shifts[_pair(text, at, self.length)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.concatenate(found) if found else np.array([], np.int64)

    def search(self, text: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows in ``text``, each with the number of its item."""
        start = self.ends(text) - self.length + 1
        hashes = _window_hash(text, start, self.length)
        first, last = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        count = last - first
        start = np.repeat(start, count)
        window = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(start))
        equal = np.ones(len(start), bool)
        for k in range(self.length):
            equal &= text[start + k] == ids[self.starts[window] + k]
        return start[equal], self.items[window[equal]]


class SearchTable:
    """The windows of some items' words, given as (item id, words, window length)."""

    def __init__(self, pieces: list[tuple[str | None, list[bytes], int]]):
        self.vocabulary: dict[bytes, int] = {}
        number = lambda w: self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
        self.ids = np.array([number(w) for _, found, _ in pieces for w in found], np.int32)
        names = sorted({name for name, _, _ in pieces if name is not None})
        self.names = [*names, None]
        places = {name: i for i, name in enumerate(self.names)}
        by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
        at = 0
        for name, found, length in pieces:
            by_length.setdefault(length, []).append((np.arange(at, at + len(found) - length + 1), places[name]))
            at += len(found)
        self.windows = [
            _Windows.of(self.ids, np.concatenate([s for s, _ in x]), np.repeat([i for _, i in x], [len(s) for s, _ in x]), length)
            for length, x in sorted(by_length.items())
        ]

    def search(self, texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each text its number of words, the word ranges that windows
        cover, and the items they come from."""
        words = [_words(t) for t in texts]
        known = self.vocabulary.get
        # An unknown word after each text keeps windows apart.
        ids = np.array([i for found in words for i in (*(known(w, 0) for w in found), 0)], np.int32)
        sizes = np.array([len(found) + 1 for found in words])
        begins = np.cumsum(sizes) - sizes
        hit = np.zeros(len(ids) + 1, np.int64)
        pairs = []
        for windows in self.windows:
            start, item = windows.search(ids, self.ids)
            np.add.at(hit, start, 1)
            np.add.at(hit, start + windows.length, -1)
            pairs.append(np.unique((np.searchsorted(begins, start, "right") - 1) * len(self.names) + item))
        edges = np.flatnonzero(np.diff(np.cumsum(hit) > 0, prepend=False))
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for a, b in edges.reshape(-1, 2).tolist():
            row = int(np.searchsorted(begins, a, "right")) - 1
            spans[row].append((a - int(begins[row]), b - int(begins[row])))
        items: list[list[str]] = [[] for _ in texts]
        for pair in np.unique(np.concatenate(pairs)).tolist() if pairs else []:
            row, item = divmod(pair, len(self.names))
            if self.names[item] is not None:
                items[row].append(self.names[item])
        return [(len(w), s, i) for w, s, i in zip(words, spans, items, strict=True)]


def _batches(texts: list[str | None]):
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= _BATCH_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _search_tables(items: DataFrame, table_words: int):
    """Tables over the windows of ``items`` (item_id, text), one at a time."""

    @F.arrow_udf("array<struct<words: array<binary>, length: int>>")
    def cut(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            words = _words(text)
            length = min(WINDOW, len(words))
            found.append([{"words": words[i : i + _PIECE + length - 1], "length": length} for i in range(0, len(words) - length + 1, _PIECE)] if words else [])
        return pa.array(found, pa.list_(pa.struct([("words", pa.list_(pa.binary())), ("length", pa.int32())])))

    rows = items.select(F.col("item_id").cast("string").alias("item"), cut("text").alias("pieces")).select("item", F.inline("pieces"))
    pieces = keep(rows.distinct(), "item-pieces")
    tables = math.ceil((pieces.agg(F.sum(F.size("words"))).first()[0] or 0) / table_words)
    for k in range(tables):
        part = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(tables)) == k)
        yield SearchTable([(r.item, [bytes(w) for w in r.words], r.length) for r in part.toLocalIterator()])


def find_items(docs: DataFrame, items: DataFrame, table_words: int = TABLE_WORDS) -> DataFrame:
    """For each row of ``docs`` (text and any other columns): ``doc`` (the
    row), ``n_words``, ``spans`` (the ranges of words that windows of
    ``items`` (item_id, text) cover, in order) and ``items`` (the ids, as
    text, of the items with a window there, in order)."""
    context = docs.sparkSession.sparkContext
    tables = [context.broadcast(t) for t in _search_tables(items, table_words)] or [context.broadcast(SearchTable([]))]

    def searched(table) -> Column:
        @F.arrow_udf("struct<n_words: long, spans: array<struct<begin: long, stop: long>>, items: array<string>>")
        def search(texts: pa.Array) -> pa.Array:
            found = [x for part in _batches(texts.to_pylist()) for x in table.value.search(part)]
            n_words, spans, named = zip(*found, strict=True) if found else ((), (), ())
            each = np.array([s for x in spans for s in x], np.int64).reshape(-1, 2)
            ends = np.cumsum([0, *(len(x) for x in spans)]).astype(np.int32)
            ranges = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(each[:, 0]), pa.array(each[:, 1])], names=["begin", "stop"]))
            return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), ranges, pa.array(named, pa.list_(pa.string()))], names=["n_words", "spans", "items"])

        return search(F.col("doc.text"))

    rows = docs.select(whole_row(docs).alias("doc"))
    if len(tables) == 1:
        return rows.select("doc", searched(tables[0]).alias("found")).select("doc", "found.*")
    # Each table's finds are joined by row, without the texts.
    rows = keep(rows.withColumn("row", F.monotonically_increasing_id()), "searched-rows")
    each = keep(rows.select("row", searched(tables[0]).alias("found")), "finds")
    for table in tables[1:]:
        each = each.unionByName(keep(rows.select("row", searched(table).alias("found")), "finds"))
    merged = each.groupBy("row").agg(
        F.first("found.n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("found.spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
    )
    spans = F.when(F.size("spans") > 0, joined_ranges(F.col("spans"))).otherwise(F.col("spans"))
    return rows.join(merged.withColumn("spans", spans), "row").drop("row")
