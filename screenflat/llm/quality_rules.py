"""Document statistics and robust rejection of outliers.

Besides fixed rules, a document is rejected if its statistics lie far from
those of its language and source.  Mean and covariance of each group come from
the three quarters of its rows that fit best (minimum covariance determinant),
so odd rows cannot hide themselves by stretching the estimate.  Starting from
medians, concentration steps alternate between the distances of all rows and
the estimate from the nearest of them.  Distances are Mahalanobis distances of
the transformed statistics.

All rows take part, through aggregates that combine before the shuffle; the
quantiles in between are mergeable summaries with a rank error below 0.01 %.
Groups of few rows use the estimate from all rows of their language, or of the
corpus if the language has few rows as well; rows then count in several groups.

Defined cases: a null text has no words; null languages and sources are groups
of their own; documents that the fixed rules reject are not judged further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenflat.llm.expressions import NOT_WHITE, let, words
from screenflat.llm.storage import keep

LEAST_WORDS = 50
SMALLEST_GROUP = 200
KEPT_SHARE = 0.75
CONCENTRATION_STEPS = 3
# Squared distance beyond which a row is rejected.  Real statistics have longer
# tails than a normal distribution, so it lies far outside its quantiles.
CUTOFF = 160.0
_MEDIAN_OF_CHI_SQUARE_4 = 3.357
# Least standard deviation of each statistic, about the size of a difference
# that means nothing; many groups have statistics that are mostly zero.
_FEATURES = {"size": 0.3, "word_length": 0.05, "symbols": 0.02, "repeats": 0.05}
_N = len(_FEATURES)
_INDEX_BITS = 26


def _repeated_words(found: Column) -> Column:
    """Words inside 3-word windows that occur twice or more."""
    mask = (1 << _INDEX_BITS) - 1

    def count(hashes: Column) -> Column:
        # Sorted by hash, with the place in the low bits; equal windows meet.
        ordered = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(~mask).bitwiseOR(i.cast("long"))))

        def places(order: Column) -> Column:
            def same(a: Column, b: Column) -> Column:
                at = lambda x: F.get(hashes, F.get(order, x).bitwiseAND(mask).cast("int"))
                return F.coalesce(at(a) == at(b), F.lit(False))

            return F.sort_array(F.transform(F.filter(order, lambda x, i: same(i, i - 1) | same(i, i + 1)), lambda x: x.bitwiseAND(mask)))

        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
        cover = lambda s, p: F.struct((s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"), p.alias("last"))
        return F.aggregate(let(ordered, places), start, cover, lambda s: s["n"])

    windows = F.transform(F.slice(found, 3, F.greatest(F.size(found) - 2, F.lit(0))), lambda w, i: F.xxhash64(F.get(found, i), F.get(found, i + 1), w))
    return F.when(F.size(found) < 4, F.lit(0).cast("long")).otherwise(let(windows, count))


def text_statistics(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(NOT_WHITE))
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )


def _features() -> Column:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return F.array(
        F.log1p("n_words"), F.log1p(share("word_chars", "n_words")), F.sqrt(share("n_symbols", "word_chars")), F.sqrt(share("n_repeat_words", "n_words"))
    )


def _distance() -> Column:
    """Squared Mahalanobis distance of x from mean, by the triangular factor
    of the covariance, whose rows lie one after the other in ``root``."""
    solved: list[Column] = []
    terms = F.lit(0.0)
    x, mean, root = F.col("x"), F.col("mean"), F.col("root")
    for i in range(_N):
        rest = x[i] - mean[i]
        for j, y in enumerate(solved):
            rest = rest - root[i * _N + j] * y
        solved.append(rest / root[i * _N + i])
        terms = terms + solved[-1] * solved[-1]
    return terms


def _triangular_root(covariance: list[list[Column]]) -> Column:
    """Cholesky factor; diagonal entries get the square of the least standard
    deviation on top, so it exists for any group."""
    root = [[F.lit(0.0)] * _N for _ in range(_N)]
    for i, floor in enumerate(_FEATURES.values()):
        for j in range(i + 1):
            rest = covariance[i][j]
            for k in range(j):
                rest = rest - root[i][k] * root[j][k]
            root[i][j] = F.sqrt(F.greatest(rest, F.lit(0.0)) + floor**2) if i == j else rest / root[j][j]
    return F.array(*(x for row in root for x in row))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and covariance root of the rows of each group."""
    moments = [F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(_N)]
    moments += [F.covar_pop(F.col("x")[i], F.col("x")[j]).alias(f"c{i}{j}") for i in range(_N) for j in range(i + 1)]
    covariance = [[F.col(f"c{max(i, j)}{min(i, j)}") for j in range(_N)] for i in range(_N)]
    found = rows.groupBy("part").agg(*moments)
    return keep(found.select("part", F.array(*(F.col(f"m{i}") for i in range(_N))).alias("mean"), _triangular_root(covariance).alias("root")), "estimates")


def outlier_distances(rows: DataFrame) -> DataFrame:
    """``rows`` (part: the group, x: its transformed statistics) with the
    squared robust distance from the centre of the group."""
    spread = lambda i: F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 10_000).alias(f"q{i}")
    start = rows.groupBy("part").agg(*(spread(i) for i in range(_N)))
    deviation = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(floor)) for i, floor in enumerate(_FEATURES.values())]
    diagonal = F.array(*(deviation[i] if i == j else F.lit(0.0) for i in range(_N) for j in range(_N)))
    estimate = keep(start.select("part", F.array(*(F.col(f"q{i}")[1] for i in range(_N))).alias("mean"), diagonal.alias("root")), "estimates")
    for _ in range(CONCENTRATION_STEPS):
        far = rows.join(estimate, "part").withColumn("distance", _distance())
        cut = far.groupBy("part").agg(F.percentile_approx("distance", KEPT_SHARE, 10_000).alias("cut"))
        estimate = _estimate(far.join(cut, "part").filter("distance <= cut"))
    far = rows.join(estimate, "part").withColumn("distance", _distance()).drop("mean", "root")
    # The nearest rows look tighter than the group is; the median sets it right.
    middle = far.groupBy("part").agg(F.percentile_approx("distance", 0.5, 10_000).alias("middle"))
    return far.join(middle, "part").withColumn("distance", F.col("distance") / F.greatest(F.col("middle") / _MEDIAN_OF_CHI_SQUARE_4, F.lit(1.0))).drop("middle")


def judge_quality(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text, lang, source): its statistics,
    base_failed, distance (null if base_failed) and kept."""
    read = docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("s")).select("doc_id", "lang", "source", "s.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = keep(read.withColumn("base_failed", failed), "statistics")
    judged = stats.filter("not base_failed").withColumn("x", _features())
    names = F.struct("lang", "source")
    sizes = judged.groupBy(names.alias("names")).count()
    langs = sizes.groupBy(F.col("names.lang").alias("of")).agg(F.sum("count").alias("n"), F.min("count").alias("least"))
    smallest = langs.agg(F.min("n")).first()[0] or 0
    # The groups whose estimate a row counts in; ``own`` is the one that judges it.
    source, lang, corpus = F.concat(F.lit("source "), F.to_json("names")), F.concat(F.lit("language "), F.to_json(F.struct("names.lang"))), F.lit("corpus")
    large, large_lang = F.col("count") >= SMALLEST_GROUP, F.col("n") >= SMALLEST_GROUP
    groups = F.array(F.when(large, source), F.when(large_lang & (F.col("least") < SMALLEST_GROUP), lang), F.when(F.lit(smallest < SMALLEST_GROUP), corpus))
    parts = sizes.join(langs, F.col("names.lang").eqNullSafe(F.col("of"))).select(
        F.to_json("names").alias("name"), F.array_compact(groups).alias("parts"), F.when(large, source).when(large_lang, lang).otherwise(corpus).alias("own")
    )
    grouped = keep(judged.withColumn("name", F.to_json(names)).join(parts, "name").drop("name"), "judged")
    far = outlier_distances(grouped.withColumn("part", F.explode("parts")).drop("parts")).filter("part = own").drop("part", "own", "x")
    return (
        far.unionByName(stats.filter("base_failed"), allowMissingColumns=True)
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    )
