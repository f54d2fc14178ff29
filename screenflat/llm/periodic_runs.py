"""Periodic runs of words: stretches that repeat one phrase over and over.

A run is a stretch of words with smallest period q (words q apart are equal)
that no neighbouring word extends.  Every run holds a Lyndon word of length q,
under one of the two orders of the words, as the longest one at its place.  So
the runs of a text come from two lists of longest Lyndon words:

1. The first phase of Baier's suffix sorter groups places by their longest
   Lyndon word.  It gives the lengths of these words without sorting suffixes.
   It runs once on the order of the words and once on the reverse order.
2. Each Lyndon word that comes twice in a row is extended both ways as far as
   words one period apart agree.

Both steps skip words that can't lie in a run of ``LEAST_PERIODS`` periods and
``LEAST_LENGTH`` words: in such a run, any three words in a row occur at least
three times in the text.

Texts are handled one by one, so only a single text must fit in a task.
Defined cases: a null, empty or blank text has no words and no runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_PERIODS = 4
LEAST_LENGTH = 6
_TEXTS = 256  # texts whose words are numbered together
_OPEN = -2


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Places are kept in groups with equal Lyndon words so far, in the words'
    order.  From the highest group down, each group's word is appended to the
    nearest lower place on the left; places that gain equally often from one
    group form a new group right above their old one."""
    places: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        places.setdefault(symbol, []).append(i)
    members = [places[s] for s in sorted(places)]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = [0] * len(symbols)
    for g, found in enumerate(members):
        for i in found:
            group[i] = g
    length, lower = [1] * len(symbols), [_OPEN] * len(symbols)
    g = len(members) - 1
    while g >= 0:
        gains: dict[int, int] = {}
        size = 0
        for i in members[g]:
            if group[i] != g:
                continue
            size = length[i]
            p = i - 1
            while p >= 0 and lower[p] != _OPEN:
                p = lower[p]
            lower[i] = p
            if p >= 0:
                gains[p] = gains.get(p, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for p, times in gains.items():
            length[p] += times * size
            moved.setdefault((-times, group[p]), []).append(p)
        for times, old in sorted(moved):
            new, top = len(members), above[old]
            members.append(moved[times, old])
            below.append(old)
            above.append(top)
            above[old] = below[top] = new
            for p in members[new]:
                group[p] = new
        g = below[g]
    return length


def _agree(data: bytes, a: int, b: int, most: int, step: int) -> int:
    """How many symbols agree from places a and b on, going right (step 1) or
    left (step -1), up to ``most``."""

    def same(done: int, more: int) -> bool:
        lo = done if step > 0 else -done - more + 1
        return data[4 * (a + lo) : 4 * (a + lo + more)] == data[4 * (b + lo) : 4 * (b + lo + more)]

    done, size = 0, 1
    while done + size <= most and same(done, size):
        done, size = done + size, 2 * size
    while size:
        if done + size <= most and same(done, size):
            done += size
        size //= 2
    return done


def periodic_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs with at least ``LEAST_PERIODS``
    periods and ``LEAST_LENGTH`` symbols, by start, then period."""
    n, data, found = len(symbols), symbols.astype("<i4").tobytes(), set()
    for ranks in (symbols, -symbols):
        periods = np.array(lyndon_lengths(ranks.tolist()))
        again = np.arange(n) + periods
        roots = np.flatnonzero((again < n) & (symbols[np.minimum(again, n - 1)] == symbols))
        stops: dict[int, int] = {}
        for i, q in zip(roots.tolist(), periods[roots].tolist(), strict=True):
            if i + 2 * q <= stops.get(q, 0):
                continue  # within the last run of this period
            start = i - _agree(data, i - 1, i + q - 1, i, -1)
            stops[q] = stop = i + q + _agree(data, i, i + q, n - i - q, 1)
            if stop - start >= max(LEAST_LENGTH, LEAST_PERIODS * q):
                found.add((start, stop - start, q))
    return sorted(found)


def _stretches(ids: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Where runs may lie: words within three that occur three times in a text."""
    if len(ids) < LEAST_LENGTH:
        return []
    mixed = ids.astype(np.uint64)
    for more in (ids[1:], ids[2:], text[2:]):
        mixed = (mixed[: len(more)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ more.astype(np.uint64)
        mixed ^= mixed >> np.uint64(29)
    # Threes that share a slot only add stretches to look at.
    slots = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(42)).astype(np.int64)
    often = (np.bincount(slots)[slots] >= 3) & (text[2:] == text[:-2])
    inside = np.zeros(len(ids) + 1, bool)
    for k in range(3):
        inside[k : k + len(often)] |= often
    edge = np.diff(inside[:-1].astype(np.int8), prepend=0, append=0) != 0
    edge[1:-1] |= inside[1:-1] & (text[1:] != text[:-1])
    cuts = np.flatnonzero(edge)
    return [(a, b) for a, b in zip(cuts.tolist(), cuts[1:].tolist(), strict=False) if inside[a] and b - a >= LEAST_LENGTH]


def _runs_of_texts(texts: list[str | None]) -> list[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Number of words, runs and collapsed text of each text."""
    words = [(t or "").encode().split() for t in texts]  # on bytes: ASCII white space only
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for found in words for w in found], np.int64)
    sizes = np.array([len(found) for found in words])
    text, begin = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes) - sizes
    runs: list[list[tuple[int, int, int]]] = [[] for _ in words]
    for a, b in _stretches(ids, text):
        at = a - int(begin[text[a]])
        runs[text[a]] += [(start + at, length, q) for start, length, q in periodic_runs(ids[a:b])]
    return [(len(w), r, b" ".join(_collapsed(w, r))) for w, r in zip(words, runs, strict=True)]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    if not runs:
        return words
    stays = np.ones(len(words), bool)
    for start, length, q in runs:
        stays[start + q : start + length] = False
    return [words[i] for i in np.flatnonzero(stays)]


def word_runs(text: Column) -> Column:
    """A struct for each text: ``n_words``; ``runs``, an array of (start,
    length, period) in words, by start, then period; and ``collapsed``, the
    words joined by one space without those after the first period of a run."""

    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def find(texts: pa.Array) -> pa.Array:
        found = [x for at in range(0, len(texts), _TEXTS) for x in _runs_of_texts(texts[at : at + _TEXTS].to_pylist())]
        n_words, runs, collapsed = zip(*found, strict=True) if found else ((), (), ())
        each = np.array([r for x in runs for r in x], np.int64).reshape(-1, 3)
        ends = np.cumsum([0, *(len(x) for x in runs)]).astype(np.int32)
        parts = pa.StructArray.from_arrays([pa.array(each[:, k]) for k in range(3)], names=["start", "length", "period"])
        columns = [pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), parts), pa.array(collapsed, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, names=["n_words", "runs", "collapsed"])

    return find(text)
