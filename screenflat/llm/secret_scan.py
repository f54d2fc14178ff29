"""Secrets in texts, by patterns and by character Markov models.

Fixed patterns find assignments to telling names, access keys and long
hexadecimal strings.  Other secrets look like nothing but noise: two models of
which character follows which, one of random strings and one of ordinary
identifiers, are compared by the log-likelihood ratio of each long string.
Both are trained from labelled samples; by default keys drawn at random and what
the patterns find are random, while slugs of the texts' words, UUIDs, times and
grouped numbers are ordinary.

Spans are (kind, begin, stop) in code points, stop exclusive.  Model spans have
the kind ``random`` and never overlap pattern spans.  Defined cases: a null
text has no spans; without any labelled strings nothing counts as random.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenflat.llm.expressions import let
from screenflat.llm.storage import whole_row

_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
_VALUE = r"[A-Za-z0-9+/_.=-]+"
PATTERNS = {
    "assign": rf"""{_NAMES}["']?\x20*[:=]\x20*["']?{_VALUE}""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
_VALUE_AT_END = rf"""^{_NAMES}["']?\x20*[:=]\x20*["']?({_VALUE})$"""
LEAST_VALUE = 6
# Strings that a model judges: long enough to tell, with letters and digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
# Texts whose strings train the model of ordinary identifiers, and strings
# of either label that training uses at most.
SAMPLE_TEXTS = 2_000
SAMPLE_STRINGS = 50_000
# Keys drawn for training, and as many identifiers of each odd-looking kind.
DRAWN_STRINGS = 4_000
# Log-likelihood ratio per character from which a string counts as random.
LEAST_RATIO = 0.5
_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
_SPANS = "array<struct<kind: string, begin: int, stop: int>>"


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Spans of all matches, leftmost first, with the matched string."""
    empty = F.array().cast("array<struct<kind: string, begin: int, stop: int, string: string>>")

    def place(gaps: Column, found: Column) -> Column:
        # A match begins after all gaps and matches before it.
        add = lambda done, m: F.struct(
            F.concat(done["all"], F.array(F.struct(
                F.lit(kind).alias("kind"), (done["at"] + F.length(gaps[F.size(done["all"])])).alias("begin"),
                (done["at"] + F.length(gaps[F.size(done["all"])]) + F.length(m)).alias("stop"), m.alias("string"),
            ))).alias("all"),
            (done["at"] + F.length(gaps[F.size(done["all"])]) + F.length(m)).alias("at"),
        )
        return F.aggregate(found, F.struct(empty.alias("all"), F.lit(0).alias("at")), add, lambda done: done["all"])

    def located(found: Column) -> Column:
        return F.when(F.size(found) == 0, empty).otherwise(let(F.split(text, pattern, -1), lambda gaps: place(gaps, found)))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def pattern_spans(text: Column) -> Column:
    """Matches of the fixed patterns, by pattern."""
    whole = F.coalesce(text, F.lit(""))
    long_value = lambda m: F.length(F.regexp_extract(m["string"], _VALUE_AT_END, 1)) >= LEAST_VALUE
    return F.concat(F.filter(_matches(whole, PATTERNS["assign"], "assign"), long_value), *(_matches(whole, PATTERNS[k], k) for k in ("access", "hex")))


def _drawn_strings(spark: SparkSession) -> DataFrame:
    """string and random: keys in mixed letters, against identifiers that look
    odd but are ordinary: UUIDs, times, and numbers in groups."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    part = lambda start, size: F.substring("digest", start, size)
    digits = lambda start, size: F.translate(part(start, size), "abcdef", "012345")
    time = F.timestamp_seconds(F.conv(part(1, 8), 16, 10).cast("long"))
    ordinary = [
        F.concat_ws("-", *(part(start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))),
        F.date_format(time, "yyyy-MM-dd'T'HH-mm-ss'Z'"),
        F.concat_ws("-", F.lit("ISBN-978"), digits(1, 1), digits(2, 2), digits(4, 6), digits(10, 1)),
    ]
    keys = F.substring(F.base64(F.unhex("digest")), F.lit(1), F.lit(20) + (F.col("id") % 20).cast("int"))
    labelled = [F.struct(keys.alias("string"), F.lit(1).alias("random")), *(F.struct(x.alias("string"), F.lit(0).alias("random")) for x in ordinary)]
    return spark.range(DRAWN_STRINGS).withColumn("digest", digest).select(F.inline(F.array(*labelled)))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """string and random (1 or 0), a training sample: values and keys that the
    patterns find in ``docs.text``, slugs of the texts' own words, and drawn
    strings of either kind.  Hexadecimal secrets are left to their pattern, as
    their characters are those of ordinary ids."""
    value = lambda m: F.when(m["kind"] == "assign", F.regexp_extract(m["string"], _VALUE_AT_END, 1)).otherwise(m["string"])
    secrets = docs.select(F.explode(F.transform(pattern_spans(F.col("text")), value)).alias("string"))
    secrets = secrets.filter((F.length("string") >= 16) & ~F.col("string").rlike("^[0-9a-f]+$"))
    secrets = secrets.distinct().orderBy(F.xxhash64("string"), "string").limit(SAMPLE_STRINGS)
    texts = docs.select(F.xxhash64("text").alias("draw")).orderBy("draw").limit(SAMPLE_TEXTS).agg(F.max("draw").alias("last"))
    sampled = docs.join(F.broadcast(texts), F.xxhash64("text") <= F.col("last")).select(F.regexp_extract_all("text", F.lit("[A-Za-z0-9]{2,20}"), F.lit(0)).alias("words"))
    # Four words at a time, with a number at the end of some.
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(4))
    mark = lambda i: F.element_at(F.array(*map(F.lit, "-_/+")), (F.floor(i / 4) % 4 + 1).cast("int"))
    slug = lambda i: F.concat(F.array_join(F.slice("words", i, 4), "-"), mark(i), (i * 7919 % 2030).cast("string"))
    slugs = sampled.select(F.explode(F.transform(starts, slug)).alias("string"))
    slugs = slugs.distinct().orderBy(F.xxhash64("string"), "string").limit(SAMPLE_STRINGS)
    return secrets.withColumn("random", F.lit(1)).unionByName(slugs.withColumn("random", F.lit(0))).unionByName(_drawn_strings(docs.sparkSession))


def _codes(string: Column) -> Column:
    """Each character's place in the alphabet, from 1; 0 for any other."""
    return F.transform(F.split(string, ""), lambda c: F.instr(F.lit(_ALPHABET), c))


def train_models(labelled: DataFrame) -> list[float]:
    """Log-ratio of the two models' probabilities for each pair of characters,
    row by row of the first one.  ``labelled`` has string and random."""
    pairs = labelled.select("random", _codes(F.col("string")).alias("c")).select(
        "random", F.explode(F.transform(F.slice("c", 2, F.greatest(F.size("c") - 1, F.lit(0))), lambda x, i: F.get("c", i) * 100 + x)).alias("pair")
    )
    counts = {(r.random, r.pair): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    n = len(_ALPHABET) + 1
    if not {1, 0} <= {label for label, _ in counts}:
        return [0.0] * (n * n)

    # A pair seldom seen falls back on how common its second character is.
    firsts: Counter = Counter()
    seconds: Counter = Counter()
    for (label, pair), found in counts.items():
        firsts[label, pair // 100] += found
        seconds[label, pair % 100] += found
        seconds[label, None] += found

    def log_probability(label: int, a: int, b: int) -> float:
        common = (seconds[label, b] + 0.5) / (seconds[label, None] + 0.5 * n)
        return math.log((counts.get((label, a * 100 + b), 0) + n * common) / (firsts[label, a] + n))

    return [log_probability(1, a, b) - log_probability(0, a, b) for a in range(n) for b in range(n)]


def randomness(string: Column, model: list[float]) -> Column:
    """Log-likelihood ratio per character pair; above 0 for random strings."""
    n = len(_ALPHABET) + 1
    table = F.lit(model)
    total = lambda c: F.aggregate(
        F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))),
        F.struct(F.lit(0.0).alias("sum"), c[0].alias("last")),
        lambda s, x: F.struct((s["sum"] + F.get(table, s["last"] * n + x)).alias("sum"), x.alias("last")),
        lambda s: s["sum"] / F.greatest(F.size(c) - 1, F.lit(1)),
    )
    return let(_codes(string), total)


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """``docs`` (text and any other columns) as the struct ``doc``, with its
    spans in order of begin, then kind as listed above."""
    rows = docs.select(whole_row(docs).alias("doc"))
    text = F.coalesce("doc.text", F.lit(""))

    def with_random(base: Column) -> Column:
        free = lambda m: ~F.exists(base, lambda b: (b["begin"] < m["stop"]) & (m["begin"] < b["stop"]))
        noisy = F.filter(_matches(text, CANDIDATE, "random"), lambda m: free(m) & (randomness(m["string"], model) >= LEAST_RATIO))
        rank = lambda m: F.array_position(F.array(*map(F.lit, (*PATTERNS, "random"))), m["kind"])
        ordered = F.array_sort(F.transform(F.concat(base, noisy), lambda m: F.struct(m["begin"], rank(m), m["kind"], m["stop"])))
        return F.transform(ordered, lambda m: F.struct(m["kind"].alias("kind"), m["begin"].alias("begin"), m["stop"].alias("stop"))).cast(_SPANS)

    return rows.withColumn("spans", let(pattern_spans(F.col("doc.text")), with_random))


def spans_text(spans: Column) -> Column:
    """Spans as kind:begin:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["stop"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch of secret characters replaced by a mark."""
    step = lambda s, x: F.struct(
        F.concat(
            s["text"], F.when(x["begin"] >= s["at"], F.concat(F.substring(text, s["at"] + 1, x["begin"] - s["at"]), F.lit(mark))).otherwise("")
        ).alias("text"),
        F.greatest(s["at"], x["stop"]).alias("at"),
    )
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return let(F.aggregate(spans, start, step), lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
