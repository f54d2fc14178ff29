"""Streaming sync: changed patient ids arriving in batches bring the table to
the same content as a full rebuild, and a restart repeats nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from screenflat.operators.cohorts import changed_patients
from screenflat.plans.flatten import flatten_encounters
from screenflat.plans.published import PublishedTable
from screenflat.plans.versions import primary_sources_as_of
from screenflat.sources.tables import load_sources
from screenflat.streaming.sync import start_stream_sync

MARK = dt.datetime(2024, 6, 1)


def _content(df):
    cols = [c for c in df.columns if c != "date_created"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_sync_equals_rebuild(spark, smoke_dir):
    sources = load_sources(spark, smoke_dir)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = PublishedTable(spark, os.path.join(work, "flat"))
    table.publish(flatten_encounters(primary_sources_as_of(sources, MARK)))

    changed = changed_patients(
        MARK, sources.encounter, sources.flat_obs, sources.flat_lab_obs, sources.flat_orders,
        sources.person, sources.person_attribute,
    ).select("person_id")
    landing = os.path.join(work, "changes")
    os.makedirs(landing)
    for i, part in enumerate(changed.randomSplit([1.0, 1.0, 1.0], seed=3)):
        staged = os.path.join(work, "staged", str(i))
        part.coalesce(1).write.parquet(staged)
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, f), os.path.join(landing, f"{i}-{f}"))
    stream = spark.readStream.schema("person_id bigint").option("maxFilesPerTrigger", 1).parquet(landing)
    checkpoint = os.path.join(work, "checkpoint")
    start_stream_sync(stream, sources, table, checkpoint).awaitTermination()
    first = table.latest()
    assert first >= 4

    # A restart over the same input publishes nothing new.
    again = spark.readStream.schema("person_id bigint").parquet(landing)
    start_stream_sync(again, sources, table, checkpoint).awaitTermination()
    assert table.latest() == first
    assert _content(table.read()) == _content(flatten_encounters(sources))
