"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when some string of ``length`` bytes that covers it also starts
anywhere else, in the same text or another one.  Every copy goes, the first
included; matches never cross texts, and they are judged on the input.

Repeated intervals are found by refining groups of suffixes, on ever more of
their bytes, instead of sorting all suffixes:

1. Anchors stand for runs of neighbouring string starts.  They are chosen by
   the bytes around them, so that equal strings have equal anchors.
2. Anchors are grouped by the core that all their strings share (256 of 400 bytes).  An
   anchor alone in its group has no repeat; that settles most of a corpus.
3. Anchors whose whole surroundings agree repeat in full.
4. The rest, where repeats begin, end or are edited, goes through the same two
   steps in blocks of eight strings, and what is still open string by string.

Groups are told apart by 64-bit hashes, so rows stay small and no group of
copies is ever gathered in one task.

Defined cases: a null text counts as empty, a text shorter than ``length``
keeps all its bytes, and rows repeated with the same id and text, null ids
included, are copies of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenflat.llm.storage import keep, whole_row

LENGTH = 400
_GRAM = 32
_BLOCK = 8
_LEAST_REACH = 128
# Texts are hashed in buffers of about this many bytes, longer ones in parts.
_BUFFER = 1 << 18
_LOW = np.uint64(0xFFFFFFFF)
_BYTE_CODES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two strings, one after the other, from the hash of each."""
    x = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class _Strings:
    """How strings of ``length`` bytes are told apart.

    ``core`` is the largest power of two that leaves room for many strings per
    anchor.  An anchor is the gram of least hash among the first ``reach`` ones
    of a string; the core that starts there then lies within the string."""

    length: int

    def __post_init__(self) -> None:
        if self.length < _GRAM + _LEAST_REACH:
            raise ValueError(f"strings must have {_GRAM + _LEAST_REACH} bytes or more")

    @property
    def core(self) -> int:
        return 1 << (self.length - _LEAST_REACH).bit_length() - 1

    @property
    def reach(self) -> int:
        return self.length - self.core + 1

    def hashes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all grams and all cores, by start."""
        level, size, grams = _BYTE_CODES[data], 1, None
        while size < self.core:
            level = _mix(level[:-size], level[size:])
            size *= 2
            if size == _GRAM:
                grams = level
        return grams, level

    def span(self, cores: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of strings from one core to a whole run long, from cores that
        cover them."""
        last, found = start + length - self.core, cores[start]
        for at in range(self.core, self.length + self.reach - 1 - self.core, self.core):
            found = _mix(found, cores[np.minimum(start + at, last)])
        return _mix(found, cores[last])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :])


def _buffers(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined parts of texts: (bytes, each part's text number, its offset in
    that text, its end in the buffer).  Parts of one text overlap so that each
    string start lies in exactly one part."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, _BUFFER):
            part = text[at : at + _BUFFER + length - 1]
            parts.append((i, at, part))
            size += len(part)
            if size >= _BUFFER:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    numbers, offsets, data = zip(*parts, strict=True)
    return np.frombuffer(b"".join(data), np.uint8), np.array(numbers), np.array(offsets), np.cumsum([len(x) for x in data])


def _anchors(strings: _Strings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of string starts with the same anchor; ``lead`` is the distance
    from the first start to the anchor."""
    length = strings.length

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, numbers, offsets, ends in _buffers(batch.column("body").to_pylist(), length):
                grams, cores = strings.hashes(data)
                places = np.arange(len(grams), dtype=np.uint64)
                anchor = (_sliding_min(grams & ~_LOW | places, strings.reach) & _LOW).astype(np.int64)[: len(data) - length + 1]
                part = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(anchor)]
                inside = np.arange(len(anchor)) + length <= ends[part]
                new = np.diff(anchor, prepend=-1) != 0
                new[1:] |= inside[1:] & ~inside[:-1]
                first = np.flatnonzero(new & inside)
                stop = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside) + 1
                part, count, lead = part[first], stop - first, anchor[first] - first
                begin = np.append(0, ends[:-1])[part]
                whole = _mix(strings.span(cores, first, count - 1 + length), (lead * 1024 + count).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").take(pa.array(numbers[part])), pa.array(first - begin + offsets[part]), pa.array(count.astype(np.int32)),
                        pa.array(lead.astype(np.int32)), pa.array(cores[anchor[first]].view(np.int64)), pa.array(whole.view(np.int64)),
                    ],
                    names=["row", "start", "n", "lead", "core", "whole"],
                )

    return find


def _blocks(strings: _Strings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs cut into blocks of up to eight strings, at equal distances from
    the anchor, with the hash of every string."""
    length = strings.length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, runs = batch.column("body").to_pylist(), batch.column("runs").to_pylist()
            each = [(i, r["start"], r["n"], r["lead"], r["asked"]) for i, found in enumerate(runs) for r in found]
            for at in range(0, len(each), 500):
                row, start, n, lead, asked = (np.array(x) for x in zip(*each[at : at + 500], strict=True))
                # From the last block's far end, which can lie before the run's start, to the end of its last string.
                stretches = [bodies[i][s : s + k - 1 + length] for i, s, k in zip(row, start, n, strict=True)]
                begin = np.cumsum([0, *(len(x) for x in stretches)])[:-1]
                cores = strings.hashes(np.frombuffer(b"".join(stretches), np.uint8))[1]
                run = np.repeat(np.arange(len(n)), n)
                step = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
                place, distance = begin[run] + step, lead[run] - step
                string = strings.span(cores, place, length)
                first = np.flatnonzero((step == 0) | (distance % _BLOCK == _BLOCK - 1))
                count = np.diff(first, append=len(run))
                near = distance[first] // _BLOCK * _BLOCK  # the block's least distance, also where the run stops short of it
                core = _mix(strings.span(cores, place[first] + distance[first] - near, length - _BLOCK + 1), near.astype(np.uint64))
                whole = _mix(strings.span(cores, place[first], count - 1 + length), (distance[first] * 1024 + count).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").take(pa.array(row[run[first]])), pa.array(start[run[first]] + step[first]), pa.array(count.astype(np.int32)),
                        pa.array(asked[run[first]]), pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.append(first, len(run)).astype(np.int32)), pa.array(string.view(np.int64))),
                    ],
                    names=["row", "start", "n", "asked", "core", "whole", "strings"],
                )

    return cut


def _refine(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle runs of strings by the bytes that all strings of a run share
    (``core``) and by all that they cover (``whole``).

    Returns the runs that repeat in full, and those to look at more closely:
    runs found once whose core is found elsewhere, with one example (not
    ``asked``) of each repeated run of the same core."""
    # Counts are written before rows are joined to them: a join by itself can
    # split a core that very many rows share, one that follows a count can't.
    cores = keep(runs.groupBy("core").agg(F.count("*").alias("found")).filter("found > 1").select("core"), "shared-cores")
    shared = keep(runs.join(cores, "core", "left_semi"), "shared-runs")
    copies = keep(shared.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("example")), "copies")
    counted = keep(shared.join(copies, ["core", "whole"]), "counted-runs")
    single = counted.filter("copies = 1")
    example = counted.filter((F.col("copies") > 1) & (F.struct("row", "start") == F.col("example"))).withColumn("asked", F.lit(False))
    open_cores = single.filter("asked").select("core").distinct()
    return counted.filter("copies > 1 and asked"), single.unionByName(example).join(open_cores, "core", "left_semi")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The byte ranges of each text of ``docs`` (doc_id, text) that strings of
    ``length`` bytes found twice cover.

    Returns row (a hash of id and text) and spans, an array of (begin, stop)
    in order, apart from each other; texts without any are left out."""
    bodies = docs.select(_row_key().alias("row"), F.col("text").cast("binary").alias("body")).filter(F.octet_length("body") >= length)
    anchors = keep(bodies.mapInArrow(_anchors(_Strings(length)), "row long, start long, n int, lead int, core long, whole long"), "anchors")
    in_full, unsettled = _refine(anchors.withColumn("asked", F.lit(True)))
    runs = unsettled.groupBy("row").agg(F.collect_list(F.struct("start", "n", "lead", "asked")).alias("runs"))
    blocks = keep(
        bodies.join(runs, "row").mapInArrow(_blocks(_Strings(length)), "row long, start long, n int, asked boolean, core long, whole long, strings array<long>"), "blocks"
    )
    blocks_in_full, unsettled = _refine(blocks)
    strings = keep(unsettled.select("row", "start", "asked", F.posexplode("strings").alias("step", "string")), "strings")
    found = strings.groupBy("string").agg(F.count("*").alias("found")).filter("found > 1")
    one_by_one = strings.filter("asked").join(found, "string", "left_semi").select("row", (F.col("start") + F.col("step")).alias("begin"), F.lit(1).alias("n"))
    ranges = in_full.unionByName(blocks_in_full, allowMissingColumns=True).select("row", F.col("start").alias("begin"), "n").unionByName(one_by_one)
    return (
        ranges.groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("begin", (F.col("begin") + F.col("n") - 1 + length).alias("stop")))).alias("found"))
        .select("row", joined_ranges(F.col("found")).alias("spans"))
    )


def joined_ranges(found: Column) -> Column:
    """Overlapping or adjoining ranges, given in order, as one range each."""
    span = "struct<begin: bigint, stop: bigint>"

    def add(state: Column, x: Column) -> Column:
        grows = x["begin"] <= state["last"]["stop"]
        return F.struct(
            F.when(grows, state["done"]).otherwise(F.concat(state["done"], F.array(state["last"]))).alias("done"),
            F.struct(
                F.when(grows, state["last"]["begin"]).otherwise(x["begin"]).alias("begin"),
                F.greatest(x["stop"], F.when(grows, state["last"]["stop"])).alias("stop"),
            ).alias("last"),
        )

    first = F.struct(F.array().cast(f"array<{span}>").alias("done"), found[0].cast(span).alias("last"))
    return F.aggregate(found, first, add, lambda s: F.concat(s["done"], F.array(s["last"])))


def without_ranges(body: Column, spans: Column) -> Column:
    """The bytes of ``body`` outside ``spans``, in order."""
    rest = F.aggregate(
        spans,
        F.struct(F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("at")),
        lambda s, x: F.struct(
            F.concat(s["kept"], F.substring(body, (s["at"] + 1).cast("int"), (x["begin"] - s["at"]).cast("int"))).alias("kept"),
            x["stop"].alias("at"),
        ),
    )
    return F.transform(
        F.array(rest), lambda s: F.concat(s["kept"], F.substring(body, (s["at"] + 1).cast("int"), F.octet_length(body)))
    )[0]


def remove_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each row of ``docs`` (doc_id, text and any other columns): ``doc``
    (the row), ``body`` (the text's bytes), ``spans`` (its repeated ranges,
    null if none) and ``kept`` (the bytes that stay)."""
    rows = docs.select(whole_row(docs).alias("doc"), _row_key().alias("row"))
    found = rows.join(repeated_ranges(docs, length), "row", "left")
    body = F.coalesce("doc.text", F.lit("")).cast("binary")
    return found.select("doc", body.alias("body"), "spans").withColumn(
        "kept", F.when(F.col("spans").isNull(), F.col("body")).otherwise(without_ranges(F.col("body"), F.col("spans")))
    )


def whole_characters(body: Column, spans: Column) -> Column:
    """``spans`` without the characters that they cover in part only."""

    def within(at: Column) -> Column:
        byte = F.substring(body, (at + 1).cast("int"), 1)
        return (byte >= F.lit(b"\x80")) & (byte < F.lit(b"\xc0"))

    def forward(at: Column) -> Column:
        return at + F.when(~within(at), 0).when(~within(at + 1), 1).when(~within(at + 2), 2).otherwise(3)

    def back(at: Column) -> Column:
        return at - F.when(~within(at), 0).when(~within(at - 1), 1).when(~within(at - 2), 2).otherwise(3)

    return F.transform(spans, lambda x: F.struct(forward(x["begin"]).alias("begin"), back(x["stop"]).alias("stop")))
