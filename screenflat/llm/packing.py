"""Packing of tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut.  The pieces are dealt into groups of
bounded size, and each group is packed by itself: best fit, longest first, and
then a local search.  The search empties the lightest sequences by moving
pieces into gaps and by exchanging one piece for one or two others that fill a
fuller sequence better; each step increases the sum of squared fills.  A group
leaves about one sequence part-filled, so groups of thousands cost next to
nothing against packing all at once.

Defined cases: a null text counts as empty; an empty text is the end mark
alone; equal rows are packed as separate documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenflat.llm.storage import keep
from screenflat.llm.tokens import ByteTokens

LENGTH = 2048
END = np.array([0], "<u4").tobytes()
_GROUP = 16_384


def _pieces(folder: str, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(folder)
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = tokens.encode(text or "") + END
                total = len(ids) // 4
                edges = [0, *range(total % length or length, total, length), total] if total > length else [0, total]
                found += [(row, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            row, *rest = zip(*found, strict=True) if found else [()] * 5
            columns = [batch.column("doc_id").take(pa.array(row, pa.int64())), *(pa.array(x, t) for x, t in zip(rest, _PIECE_TYPES, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


_PIECE_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH) -> DataFrame:
    """Each document's tokens with the end mark 0, cut into pieces of
    ``length``; only the first piece of a longer document may be shorter."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_pieces(tokenizer_dir or os.environ["TOKENIZER_DIR"], length), "doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """The bin of each piece: the fullest that has room, longest piece first."""
    bins = np.empty(len(sizes), np.int64)
    by_gap: list[list[int]] = [[] for _ in range(length + 1)]
    gaps, made = 0, 0  # gaps: a bit for each gap that some bin has
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            b = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, b, made = length, made, made + 1
        bins[i] = b
        by_gap[gap - size].append(b)
        gaps |= 1 << (gap - size)
    return bins


def _local_search(sizes: np.ndarray, bins: np.ndarray, length: int) -> np.ndarray:
    """Empty light bins into others as far as moves and exchanges allow."""
    fill = np.bincount(bins, sizes).astype(np.int64)
    for light in np.argsort(fill, kind="stable"):
        # A bin can only go if the others have room for all it holds.
        room = np.where((fill < length) & (fill > 0), length - fill, 0)
        if room.sum() - room[light] < fill[light]:
            break
        trial, level = bins.copy(), fill.copy()
        while level[light] and _improve(sizes, trial, level, int(light), length):
            pass
        if level[light]:
            break
        bins, fill = trial, level
    return np.unique(bins, return_inverse=True)[1]


def _improve(sizes: np.ndarray, bins: np.ndarray, fill: np.ndarray, light: int, length: int) -> bool:
    """One step that takes tokens out of ``light`` and leaves the least gap."""
    own = np.flatnonzero(bins == light)
    gap = np.where(fill >= fill[light], length - fill, -1)
    gap[light] = -1
    best = (length + 1, None)
    for i in own:  # move
        left = np.where(gap >= sizes[i], gap - sizes[i], length + 1)
        b = int(left.argmin())
        if left[b] < best[0]:
            best = (int(left[b]), ([i], [], b))
    if best[1] is None:  # one for one, then two for one
        reach = gap[bins]
        pairs = [(i,) for i in own] + [(i, j) for x, i in enumerate(own[:64]) for j in own[x + 1 : 64]]
        for given in pairs:
            grown = sizes[list(given)].sum() - sizes
            left = np.where((grown > 0) & (reach >= grown), reach - grown, length + 1)
            k = int(left.argmin())
            if left[k] < best[0]:
                best = (int(left[k]), (list(given), [k], int(bins[k])))
            if best[0] == 0:
                break
    if best[1] is None:
        return False
    given, taken, b = best[1]
    moved = sizes[given].sum() - sizes[taken].sum()
    bins[given], bins[taken] = b, light
    fill[b] += moved
    fill[light] -= moved
    return True


def pack_sizes(sizes: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A bin number for each size, from 0, with no bin over ``length``."""
    return _local_search(sizes, _best_fit(sizes, length), length) if len(sizes) else np.empty(0, np.int64)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` (length and any other columns) with sequence_id and offset."""
    pieces = keep(pieces, "pieces")
    groups = -(-pieces.count() // _GROUP)

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins = pack_sizes(rows["length"].to_numpy(), length)
        rows = rows.drop(columns="_group").assign(sequence_id=(int(key[0]) << 32) + bins)
        return rows.assign(offset=rows.groupby("sequence_id")["length"].cumsum() - rows["length"])

    dealt = pieces.withColumn("_group", F.monotonically_increasing_id() % F.lit(max(groups, 1)))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(place, f"{kinds}, sequence_id long, offset long")
