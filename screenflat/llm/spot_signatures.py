"""Document fingerprints from spot signatures.

Common words are spread over natural text but rare in menus and lists.  Each
one is an anchor; with the chain of the next two content words it forms a
signature.  The fingerprint is the set of a text's signatures, written as their
sorted 32-bit hashes, eight hexadecimal digits each.  Likeness is the Jaccard
similarity of two sets.

Two sets can be no more alike than the smaller size over the larger.  So
likenesses are pruned by size first, and a search for near duplicates compares
only fingerprints of neighbouring size classes that share a rare signature.

Defined cases: a text without common words uses every word as an anchor; a text
without content words after an anchor has the hash of its words as its only
signature, so two empty texts are equal; null counts as empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenflat.llm.expressions import let
from screenflat.llm.storage import keep

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for was with "
    "der die und das ist von mit den "
    "le la les des et est que dans "
    "el los en y las por del una"
).split()


def signatures(text: Column) -> Column:
    """The sorted distinct signature hashes of a text."""

    def of_words(w: Column) -> Column:
        common = F.transform(w, lambda x: x.isin(COMMON_WORDS))
        spots = F.filter(F.transform(common, lambda c, i: F.when(c, i)), lambda i: i.isNotNull())
        content = F.filter(w, lambda x: ~x.isin(COMMON_WORDS))
        # Before the k-th anchor lie k other anchors; the rest is content.
        anchored = lambda s, c: F.filter(F.transform(s, lambda p, k: _chain(F.get(w, p), F.get(c, p - k), F.get(c, p - k + 1))), lambda h: h.isNotNull())
        all_words = F.filter(F.transform(w, lambda x, i: _chain(x, F.get(w, i + 1), F.get(w, i + 2))), lambda h: h.isNotNull())
        found = let(spots, lambda s: F.when(F.size(s) == 0, all_words).otherwise(let(content, lambda c: anchored(s, c))))
        whole = F.array(F.xxhash64(F.array_join(w, " ")).bitwiseAND(0xFFFFFFFF))
        return let(found, lambda f: F.when(F.size(f) == 0, whole).otherwise(F.sort_array(F.array_distinct(f))))

    return let(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), of_words)


def _chain(anchor: Column, first: Column, second: Column) -> Column:
    return F.when(second.isNotNull(), F.xxhash64(anchor, first, second).bitwiseAND(0xFFFFFFFF))


def as_text(found: Column) -> Column:
    return F.lower(F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h), 8, "0")), ""))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where their sizes alone
    show that it stays below ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    exact = let(shared, lambda n: n / (F.size(a) + F.size(b) - n))
    return F.when(small < least * large, 0.0).otherwise(exact)


def near_duplicates(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of different signature sets at least ``least``
    alike, by the smallest id of each set.

    ``prints`` has id and found (the set).  Equal sets are one.  Sizes fall
    into classes so wide that alike sets are in the same or the next one, and
    alike sets share one of their rarest signatures."""
    sets = keep(prints.groupBy("found").agg(F.min("id").alias("id")), "signature-sets")
    counts = sets.select(F.explode("found").alias("h")).groupBy("h").count()
    each = sets.select("id", F.size("found").alias("n"), F.explode("found").alias("h")).join(counts, "h")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("count", "h"))
    rare = each.withColumn("rank", rank).filter(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * least) + 1)
    size_class = F.floor(F.log("n") / -math.log(least) + 1e-9)
    keyed = keep(rare.select("id", "h", size_class.alias("size_class")), "rare-signatures")
    other = keyed.select(F.col("id").alias("b"), "h", F.explode(F.array(F.col("size_class"), F.col("size_class") + 1, F.col("size_class") - 1)).alias("size_class"))
    pairs = keyed.withColumnRenamed("id", "a").join(other, ["h", "size_class"]).filter("a < b").select("a", "b").distinct()
    left, right = sets.select(F.col("id").alias("a"), F.col("found").alias("x")), sets.select(F.col("id").alias("b"), F.col("found").alias("y"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", likeness(F.col("x"), F.col("y"), least).alias("likeness"))
    return compared.filter(F.col("likeness") >= least)


def with_next(docs: DataFrame, rows_per_part: int = 5_000) -> DataFrame:
    """doc_id, text and found (its signatures) of ``docs``, with next_text and
    next_found: those of the next row by descending doc_id, for the last row
    those of the first.

    Rows are dealt into ranges of ids; the first row of each range is also
    sent to the range before it, so every range is complete in itself.  The
    number of ranges is limited to 100,000."""
    lowest = F.lit(-(2**63))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    key = F.struct(F.coalesce("doc_id", lowest).alias("id"), F.xxhash64("text").alias("hash"))
    parts = max(1, min(100_000, math.ceil(rows.count() / rows_per_part)))
    edges = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] if parts > 1 else None
    edges = sorted(set(edges or [-(2**63)]))
    steps = [1 << k for k in reversed(range(len(edges).bit_length()))]
    below = lambda at, step: F.when(F.get(F.lit(edges).cast("array<bigint>"), at + step - 1) < F.coalesce("doc_id", lowest), at + step).otherwise(at)
    placed = rows.withColumn("key", key).withColumn("part", F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), below))
    firsts = placed.groupBy("part").agg(F.max("key").alias("first")).collect()
    firsts.sort(key=lambda r: -r.part)
    visits = docs.sparkSession.createDataFrame([(r.part, r.first, firsts[i - 1].part) for i, r in enumerate(firsts)], "home int, first struct<id: long, hash: long>, visited int")
    guests = placed.join(F.broadcast(visits), (F.col("part") == F.col("home")) & (F.col("key") == F.col("first"))).dropDuplicates(["home"])
    sent = placed.withColumn("guest", F.lit(False)).unionByName(guests.select("doc_id", "text", "key", F.col("visited").alias("part"), F.lit(True).alias("guest")))
    order = Window.partitionBy("part").orderBy("guest", F.desc("key"))
    read = sent.repartition("part").withColumn("found", signatures(F.col("text")))
    following = read.withColumns({"next_text": F.lead("text").over(order), "next_found": F.lead("found").over(order)})
    return following.filter("not guest").select("doc_id", "text", "found", "next_text", "next_found")
