"""Global ranking without funnelling all rows through one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per ranking bucket; each bucket is numbered by one task.
DEFAULT_BUCKET_ROWS = 1_000_000


def global_row_number(
    df: DataFrame, order_col: str, rank_col: str = "rank", bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Add ``rank_col``: ``row_number() OVER (ORDER BY order_col)``, computed in
    parallel.

    Rows are cut into value ranges at approximate quantiles of ``order_col``
    (``count / bucket_rows`` ranges), each range is numbered by its own task,
    and the ranges' row counts are prefix-summed into offsets.  Only the range
    boundaries (one per ``bucket_rows`` rows) reach the driver.
    """
    n = df.count()
    buckets = max(1, math.ceil(n / bucket_rows))
    if buckets == 1:
        # At most ``bucket_rows`` rows: one task is the right size.
        return df.withColumn(rank_col, F.row_number().over(Window.orderBy(order_col)).cast("bigint"))
    probabilities = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(order_col, probabilities, 1.0 / (4 * buckets))))
    bound_array = F.array(*[F.lit(b) for b in bounds])
    bucket = F.size(F.filter(bound_array, lambda b: b <= F.col(order_col)))
    keyed = df.withColumn("_rank_bucket", bucket)
    counts = keyed.groupBy("_rank_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    offsets = counts.select(
        "_rank_bucket",
        F.coalesce(
            F.sum("_bucket_rows").over(
                Window.orderBy("_rank_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_rank_bucket").orderBy(order_col))
    ranked = keyed.withColumn("_local", local).join(F.broadcast(offsets), "_rank_bucket")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_rank_bucket", "_local", "_offset"
    )


def row_number_within(
    df: DataFrame,
    key: str,
    order_cols: list[str],
    day_col: str,
    rank_col: str = "seq",
    split_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """``row_number() OVER (PARTITION BY key ORDER BY order_cols)`` that does
    not put a huge key into one task.

    ``day_col`` must not decrease along ``order_cols`` (the order starts with
    it, or with a time whose day it is).  Keys with more than ``split_rows``
    rows are cut into ranges of consecutive days, numbered per range, and
    offset by the row counts of earlier ranges.  The list of such keys and
    their range counts is bounded by ``2 * N / split_rows`` rows.
    """
    day = F.to_date(F.col(day_col))
    stats = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(day).alias("_d0"), F.max(day).alias("_d1"))
        .where(F.col("_n") > split_rows)
    )
    hot = stats.collect()  # bounded: N / split_rows keys
    if not hot:
        w = Window.partitionBy(key).orderBy(*order_cols)
        return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    spark = df.sparkSession
    hot_df = spark.createDataFrame(
        [(r[key], math.ceil(r["_n"] / split_rows), r["_d0"], (r["_d1"] - r["_d0"]).days + 1) for r in hot],
        f"{key} {df.schema[key].dataType.simpleString()}, _b int, _d0 date, _span int",
    )
    keyed = df.join(F.broadcast(hot_df), key, "left").withColumn(
        "_range",
        F.when(F.col("_b").isNull(), F.lit(0))
        .otherwise(F.floor(F.datediff(day, F.col("_d0")) * F.col("_b") / F.col("_span")))
        .cast("int"),
    )
    counts = keyed.where(F.col("_b").isNotNull()).groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        key,
        "_range",
        F.coalesce(
            F.sum("_c").over(Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy(key, "_range").orderBy(*order_cols))
    numbered = keyed.withColumn("_local", local).join(F.broadcast(offsets), [key, "_range"], "left")
    return numbered.withColumn(
        rank_col, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int")
    ).drop("_b", "_d0", "_span", "_range", "_local", "_offset")
