"""Incremental maintenance: a sync after the watermark equals a full rebuild,
a second sync changes nothing, builds publish snapshots and log runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from screenflat.plans.flatten import flatten_encounters
from screenflat.plans.incremental import build_flat_table, sync_rows
from screenflat.plans.published import PublishedTable
from screenflat.plans.versions import primary_sources_as_of
from screenflat.sources.tables import SOURCE_SCHEMAS, load_sources

MARK = dt.datetime(2024, 6, 1)
BUILT, SYNCED = dt.datetime(2024, 6, 1, 1), dt.datetime(2024, 6, 30)


def _content(df):
    cols = [c for c in df.columns if c != "date_created"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _with_log(spark, sources, mark):
    log = spark.createDataFrame(
        [(BUILT, mark, "flat_cervical_screening_v1.1", 10)], SOURCE_SCHEMAS["flat_log"]
    )
    return sources.with_(flat_log=log)


def test_sync_equals_rebuild(spark, smoke_dir):
    sources = load_sources(spark, smoke_dir)
    # The table as built from the sources known at the mark.
    before = flatten_encounters(primary_sources_as_of(sources, MARK), run_ts=BUILT)
    synced, changed = sync_rows(_with_log(spark, sources, MARK), before, run_ts=SYNCED)
    rebuilt = flatten_encounters(sources, run_ts=SYNCED)
    assert _content(synced) == _content(rebuilt)
    # Rows of unchanged patients keep their build time.
    stamps = synced.join(changed, "person_id", "left_anti").select("date_created").distinct().collect()
    assert all(r["date_created"] == BUILT for r in stamps)


def test_sync_with_empty_log_rebuilds_everyone(spark, smoke_dir):
    sources = load_sources(spark, smoke_dir)
    empty = sources.with_(flat_log=spark.createDataFrame([], SOURCE_SCHEMAS["flat_log"]))
    stale = flatten_encounters(sources, run_ts=BUILT).where(F.col("encounter_type") == 69)
    synced, _ = sync_rows(empty, stale, run_ts=SYNCED)
    assert _content(synced) == _content(flatten_encounters(sources, run_ts=SYNCED))


def _new_table(spark, flat_log=None):
    table = PublishedTable(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "flat"))
    if flat_log is not None:
        table.keep_log(flat_log)
    return table


def test_build_publishes_and_logs(spark, smoke_dir):
    sources = load_sources(spark, smoke_dir)
    table = _new_table(spark, sources.flat_log)
    full = build_flat_table(sources, table, run_ts=BUILT)
    first = table.read()
    assert first.count() == flatten_encounters(sources, run_ts=BUILT).count()
    assert table.run_log().count() == sources.flat_log.count() + 1
    last = table.run_log().where(F.col("date_created") == F.lit(BUILT)).first()
    assert last["date_updated"] == full.high_water
    # A partial build replaces only its cohort and logs no mark.
    cohort = first.select("person_id").distinct().limit(3)
    build_flat_table(sources, table, cohort, run_ts=SYNCED)
    assert _content(table.read()) == _content(first)
    plog = table.run_log().where(F.col("date_created") == F.lit(SYNCED)).first()
    assert plog["date_updated"] is None


def test_building_in_slices_equals_building_at_once(spark, smoke_dir):
    from screenflat.operators.cohorts import backfill_slice, pending_patients

    sources = load_sources(spark, smoke_dir)
    everyone = sources.flat_obs.select("person_id").unionByName(sources.flat_lab_obs.select("person_id")).distinct()
    pending = pending_patients(everyone, sources.person_attribute).cache()
    slices = backfill_slice(pending, -(-pending.count() // 3)).cache()  # three slices
    table = _new_table(spark)
    for number in sorted(r["slice_no"] for r in slices.select("slice_no").distinct().collect()):
        cohort = slices.where(F.col("slice_no") == number).select("person_id")
        build_flat_table(sources, table, cohort, run_ts=BUILT)
    assert _content(table.read()) == _content(flatten_encounters(sources, run_ts=BUILT))


def test_second_sync_changes_nothing(spark, smoke_dir):
    sources = load_sources(spark, smoke_dir)
    before = flatten_encounters(primary_sources_as_of(sources, MARK), run_ts=BUILT)
    once, _ = sync_rows(_with_log(spark, sources, MARK), before, run_ts=SYNCED)
    once = spark.createDataFrame(once.collect(), once.schema)
    latest = sources.flat_obs.agg(F.max("max_date_created")).first()[0]
    # Other feeds may carry stamps after the observation table's mark, so a
    # few patients can be recomputed again; their rows must come out the same.
    twice, _ = sync_rows(_with_log(spark, sources, latest), once, run_ts=SYNCED)
    assert _content(twice) == _content(once)


def test_backdated_encounter_repairs_neighbour_links(spark):
    from tests.fixtures import T, obs_row, worked_example

    base = worked_example(spark)
    mark = T(2024, 5, 1)
    # A made-up screening dated between 101 and 102, entered after the mark.
    late = obs_row(106, T(2024, 1, 20, 9), 69, 2, "!!5096=2024-05-05!!", created=T(2024, 5, 20))
    later = base.with_(flat_obs=base.flat_obs.unionByName(spark.createDataFrame([late], base.flat_obs.schema)))
    before = flatten_encounters(base, run_ts=BUILT)
    synced, changed = sync_rows(_with_log(spark, later, mark), before, run_ts=SYNCED)
    assert [r["person_id"] for r in changed.collect()] == [1]
    assert _content(synced) == _content(flatten_encounters(later, run_ts=SYNCED))
    row_102 = synced.where("encounter_id = 102").first()
    assert row_102["prev_clinical_datetime_cervical_cancer_screening"] == T(2024, 1, 20, 9)
    assert row_102["prev_clinical_rtc_date_cervical_cancer_screening"] == T(2024, 5, 5)
