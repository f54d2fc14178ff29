"""Periodic runs, manifest proofs and benchmark search against brute force on
small rows, odd ones included.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from screenflat.llm import benchmark_search, merkle_manifest, periodic_runs


def _lyndon_length(s: list[int]) -> int:
    return max(j for j in range(1, len(s) + 1) if all(s[:j] < s[k:j] for k in range(1, j)))


def _runs(s: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(s) // 4 + 1):
        start = 0
        for i in range(q, len(s) + 1):
            if i == len(s) or s[i] != s[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((a, n, q) for (a, n), q in found.items())


def test_lyndon_lengths_match_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        s = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(1, 25))]
        assert periodic_runs.lyndon_lengths(s) == [_lyndon_length(s[i:]) for i in range(len(s))]


def test_word_runs_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "a", "ab " * 5, "ab " * 6, "é\x1fx " * 9, "so so so so so so it it it it it it", "a b " * 3000 + "c"]
    for _ in range(200):
        phrase = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
        texts.append(" ".join(phrase[: rng.randrange(9)] + phrase * rng.randrange(1, 9) + phrase[::-1] * rng.randrange(6)))
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[4], None), (3, texts[3], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    for r in docs.withColumn("found", periodic_runs.word_runs(F.col("text"))).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = _runs(words)
        dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert r.found.n_words == len(words) and [tuple(x) for x in r.found.runs] == runs
        assert r.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert docs.limit(0).select(periodic_runs.word_runs(F.col("text"))).collect() == []


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 2}, {**{f"s{i}": 1 + i % 3 for i in range(18)}, None: 4200, "é": 256, "": 257}])
def test_manifest_matches_brute_force(spark, sizes):
    rows = [(i if i else None, s, f"t{i}") for s, n in sizes.items() for i in range(n)] + [(5, "a", "copy"), (5, "a", "copy")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, proof string")
    leaves = docs.withColumn("leaf", merkle_manifest.row_digest(*(F.col(c) for c in docs.columns)))
    by_source: dict = {}
    for r in rows:
        leaf = _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
        by_source.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, leaf))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_levels([x[2] for x in sorted(by_source[s])]) for s in names]
    top = _levels([t[-1][0] for t in trees])
    expected = []
    for k, tree in enumerate(trees):
        for i, leaf in enumerate(tree[0]):
            proof = []
            for levels, at in ((tree, i), (top, k)):
                for nodes in levels[:-1]:
                    first = at // 16 * 16
                    proof.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 16])))
                    at //= 16
            expected.append((leaf, tree[-1][0], top[-1][0], proof))
    found = merkle_manifest.with_proofs(leaves)
    found = found.withColumn("again", merkle_manifest.root_from(F.col("row.leaf"), F.col("proof"))).collect()
    assert all(r.again == r.root for r in found)
    assert sorted((r.row.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in found) == sorted(expected)


def test_manifest_of_an_empty_table(spark):
    assert merkle_manifest.with_proofs(spark.createDataFrame([], "doc_id long, source string, leaf string")).collect() == []


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("table_words", [benchmark_search.TABLE_WORDS, 40])
def test_benchmark_search_matches_brute_force(spark, table_words):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice(["Ab", "b,", "C3", "é", "Éa"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 11, 30]))) for i in range(4, 12)]
    items = [x for x in items if len(_words(x[1])) != 1] + [(1, "zz"), (2, None), (3, "?!"), (None, "only marks"), (12, items[0][1]), items[0]]
    rows = [(i, " ".join([text(rng.randrange(40)), rng.choice(items)[1] or "", text(9)]), "clash") for i in range(80)]
    rows += [(None, None, None), (90, "", ""), (91, "zz", None), (91, "zz", None), (92, "ONLY Marks, " + text(9000), "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    windows: dict = {}
    for name, words in ((i, _words(t)) for i, t in items):
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(name)
    expected = []
    for doc in rows:
        words, hit, named = _words(doc[1]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    named |= windows[tuple(words[k : k + size])]
                    hit |= set(range(k, k + size))
        expected.append(str((doc, len(words), sorted(hit), sorted(str(n) for n in named if n is not None))))
    found = benchmark_search.find_items(docs, spark.createDataFrame(items, "item_id long, text string"), table_words).collect()
    assert sorted(str((tuple(r.doc), r.n_words, [i for s in r.spans for i in range(s.begin, s.stop)], r["items"])) for r in found) == sorted(expected)


def test_benchmark_search_without_items(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    (found,) = benchmark_search.find_items(docs, items).collect()
    assert (found.n_words, found.spans, found["items"]) == (2, [], [])
    assert benchmark_search.find_items(docs.limit(0), items).collect() == []
