"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A text's words (A-Z in lower case) form overlapping shingles.  Each bit of its
64-bit fingerprint is set if most shingles' hashes set it, so texts with few
differences get fingerprints with few differing bits.

Two fingerprints within ``max_distance`` (3 or less) differ by at most one bit
in one of their two halves.  Each half therefore has a table; every
fingerprint looks up the small Hamming ball around each of its halves, and the
whole distance of what it finds is checked.  Only distinct fingerprints are
looked up: any number of equal texts costs one.

Defined cases: a null or wordless text has fingerprint zero, which links like
any other; a text with fewer words than a shingle is one shingle; a null id
never names a group that also has another id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenflat.llm.storage import keep

_HALF = 32


def _fingerprint(text: str | None, words: int) -> int:
    found = (text or "").encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False)) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The 64-bit SimHash of a text's shingles of ``words`` words."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, words) for t in texts], dtype="int64")

    return simhash(text)


def close_pairs(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b) of the distinct values of ``prints.fingerprint`` that
    differ in 1 to ``max_distance`` bits, each pair at least once."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    x = F.col("fingerprint")
    halves = F.array(*(F.shiftrightunsigned(x, _HALF * i).bitwiseAND(0xFFFFFFFF) for i in (0, 1)))
    table = prints.select(x.alias("b"), F.posexplode(halves).alias("half", "key"))
    # Of two halves that differ in one bit, one has it set; clearing each set
    # bit in turn finds the other, so half of the ball is enough.
    balls = F.transform(
        halves,
        lambda h, i: F.struct(
            i.alias("half"),
            F.concat(
                F.array(h),
                F.filter(F.transform(F.array(*(F.lit(1 << b).cast("long") for b in range(_HALF))), lambda m: h - h.bitwiseAND(m)), lambda k: k != h),
            ).alias("keys"),
        ),
    )
    probes = prints.select(x.alias("a"), F.inline(balls)).select("a", "half", F.explode("keys").alias("key"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return probes.join(table, ["half", "key"]).filter((F.col("a") != F.col("b")) & (distance <= max_distance)).select("a", "b")


def components(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The smallest ``id`` that each node reaches over ``pairs`` (a, b).

    ``nodes`` has node and id.  A node's label is the smallest (id, node) seen.
    Each step takes the labels of all neighbours, then the label of the node
    that the label names, so long chains shorten fast.  Returns node and id
    for the nodes that have a pair."""
    links = keep(pairs.union(pairs.select("b", "a")).distinct(), "links")
    linked = nodes.join(links.select(F.col("a").alias("node")).distinct(), "node")
    labels = keep(linked.select("node", F.struct("id", "node").alias("label")), "labels")
    while True:
        near = links.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        spread = labels.join(near, "node").select("node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        named = labels.select(F.col("node").alias("head"), F.col("label").alias("known"))
        jumped = spread.join(named, F.col("label.node") == F.col("head")).withColumn("label", F.least("label", "known"))
        after = keep(jumped.select("node", "label", (F.col("label") < F.col("was")).alias("moved")), "labels")
        labels = after.drop("moved")
        if after.filter("moved").isEmpty():
            return labels.select("node", "label.id")


def near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, fingerprint (long), component_id and the columns ``carry`` for
    every row of ``docs`` (doc_id, text): component_id is the smallest id that
    its fingerprint reaches over links of at most ``max_distance`` bits."""
    marked = keep(docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), words).alias("fingerprint"), *carry), "fingerprints")
    # Groups of rows without any id count last and stay without one.
    last = F.lit(2**63 - 1)
    distinct = keep(marked.groupBy("fingerprint").agg(F.coalesce(F.min("doc_id"), last).alias("id")), "distinct")
    groups = components(close_pairs(distinct, max_distance), distinct.withColumnRenamed("fingerprint", "node"))
    names = distinct.join(groups.withColumnsRenamed({"node": "fingerprint", "id": "reached"}), "fingerprint", "left").select(
        "fingerprint", F.nullif(F.coalesce("reached", "id"), last).alias("component_id")
    )
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id", *carry)


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with one row of each
    near-duplicate group, the one of the smallest id."""
    key = "_" * (1 + max(map(len, docs.columns)))  # longer than any name in docs
    # Two hashes with different seeds: 128 bits tell billions of rows apart.
    keyed = docs.withColumn(key, F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(1), "doc_id", "text").alias("b")))
    groups = near_duplicates(keyed, words, max_distance, carry=(key,))
    # A group without ids goes by its fingerprint.
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    stay = groups.groupBy(group.alias("group")).agg(first.alias("first")).select(F.col("first").getField(key).alias(key))
    return keyed.join(stay, key, "left_semi").dropDuplicates([key]).drop(key)
