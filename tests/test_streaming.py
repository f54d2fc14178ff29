"""Streaming jobs: drained in small batches they give the batch result, and a
restart from the checkpoint neither loses nor repeats output."""

from __future__ import annotations

import os
import tempfile
from screenflat.sources.tables import read_table
from screenflat.streaming import feeds

ENTRY_COLS = ["encounter_id", "person_id", "encounter_type", "position", "concept_id", "value"]


def _split_into_files(df, folder, parts):
    """Write ``df`` as several files, repeating the first part at the end so
    copies arrive again in a later batch."""
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for i, piece in enumerate(pieces + [pieces[0]]):
        piece.coalesce(1).write.parquet(os.path.join(folder, f"drop{i:03d}"))
    return [os.path.join(folder, f"drop{i:03d}") for i in range(parts + 1)]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_changed_patients_stream_matches_batch(spark, odd_dir):
    import datetime as dt

    mark = dt.datetime(2024, 6, 1)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    paths = {}
    for name in ("flat_obs", "flat_lab_obs", "flat_orders"):
        for drop in _split_into_files(read_table(spark, odd_dir, name), os.path.join(work, name), 2):
            for f in os.listdir(drop):
                if f.endswith(".parquet"):
                    os.link(os.path.join(drop, f), os.path.join(landing, f"{name}-{os.path.basename(drop)}-{f}"))
        paths[name] = (landing, f"{name}-*.parquet")
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    feeds.start_changed_patients_stream(
        spark, paths, read_table(spark, odd_dir, "person_attribute"), mark, sink, checkpoint, max_files_per_trigger=1
    ).awaitTermination()
    got = feeds.read_changed_patients(spark, sink)
    # Every id is written once, also when more rows of it arrive after a restart.
    ids = os.path.join(work, "ids")
    tests = read_table(spark, odd_dir, "person_attribute")
    late = {name: (landing, f"{name}-drop000*") for name in paths}
    for files in (late, paths):
        feeds.start_changed_ids_stream(spark, files, tests, mark, ids, f"{checkpoint}-ids", max_files_per_trigger=1).awaitTermination()
    assert _rows(spark.read.parquet(ids), ["person_id"]) == _rows(got, ["person_id"])
    flat_obs = read_table(spark, odd_dir, "flat_obs")
    labs = read_table(spark, odd_dir, "flat_lab_obs")
    orders = read_table(spark, odd_dir, "flat_orders")
    from pyspark.sql import functions as F

    stamps = (
        flat_obs.select("person_id", "max_date_created")
        .unionByName(labs.select("person_id", "max_date_created"))
        .unionByName(orders.select("person_id", "max_date_created"))
        .where(F.col("max_date_created") > F.lit(mark))
    )
    expected = stamps.groupBy("person_id").agg(F.min("max_date_created").alias("first_change"))
    from screenflat.operators.cohorts import exclude_test_patients

    expected = exclude_test_patients(expected, read_table(spark, odd_dir, "person_attribute"))
    assert _rows(got, ["person_id", "first_change"]) == _rows(expected, ["person_id", "first_change"])

