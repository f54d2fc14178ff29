"""Jobs around table maintenance checked by brute force on the smoke tables:
rows rewritten by a sync, the counts a build reports, and the shadow diff."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from screenflat import jobs
from screenflat.operators.cohorts import pending_patients
from screenflat.plans import incremental
from screenflat.plans.flatten import flatten_encounters
from screenflat.plans.published import PublishedTable
from screenflat.plans.versions import primary_sources_as_of
from screenflat.sources.tables import load_sources, read_table

BUILT, RUN = dt.datetime(2024, 6, 1, 1), dt.datetime(2024, 6, 30)


def _rows(df):
    return sorted(tuple(r) for r in df.drop("date_created").collect())


def _table(spark, sources, rows):
    table = PublishedTable(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "flat"))
    table.keep_log(sources.flat_log)
    table.publish(rows)
    return table


def test_rows_written_since_are_the_changed_patients_rows(spark, smoke_dir):
    sources = load_sources(spark, smoke_dir)
    table = _table(spark, sources, flatten_encounters(sources, run_ts=BUILT))
    run = incremental.sync_flat_table(sources, table, run_ts=RUN)
    got = incremental.rows_written_since(table.read(), BUILT)
    # The log that the sync published holds the mark for the next one.
    assert table.run_log().agg(F.max("date_updated")).first()[0] >= run.high_water
    changed = {r["person_id"] for r in jobs.changed_patients(spark, smoke_dir).collect()}
    full = flatten_encounters(load_sources(spark, smoke_dir), run_ts=RUN).toPandas()
    expected = sorted(full[full.person_id.isin(changed)].encounter_id)
    assert sorted(r["encounter_id"] for r in got.collect()) == expected
    # Only these rows were written.
    rows, patients = table.written(run.version)
    assert sorted(r["encounter_id"] for r in rows.collect()) == expected
    assert {r["person_id"] for r in patients.collect()} == changed


def test_run_log_append(spark, smoke_dir):
    log, before = jobs.run_log_append(spark, smoke_dir), read_table(spark, smoke_dir, "flat_log")
    mark = read_table(spark, smoke_dir, "flat_obs").agg(F.max("max_date_created")).first()[0]
    new = (dt.datetime(2024, 6, 30, 1), mark, "flat_cervical_screening_v1.1", 1200)
    assert log.schema.simpleString() == before.schema.simpleString()
    assert sorted(map(str, map(tuple, log.collect()))) == sorted(map(str, [*map(tuple, before.collect()), new]))


def test_run_counts(spark, smoke_dir):
    counts = jobs.run_counts(spark, smoke_dir).first()
    tests = {r["person_id"] for r in jobs.test_patient_ids(spark, smoke_dir).collect()}
    cohort = {r["person_id"] for r in read_table(spark, smoke_dir, "build_queue").collect()} - tests
    people = {r["person_id"] for r in read_table(spark, smoke_dir, "person").collect()}
    timeline = jobs.patient_timeline_order(spark, smoke_dir).toPandas()
    flat = flatten_encounters(load_sources(spark, smoke_dir), run_ts=RUN).toPandas()
    assert counts["patients_to_update"] == len(cohort)
    assert counts["timeline_rows"] == int(timeline.person_id.isin(cohort & people).sum())
    assert counts["rows_written"] == int(flat.person_id.isin(cohort).sum())


def test_shadow_diff(spark, smoke_dir):
    got = {r["encounter_id"]: r for r in jobs.screening_shadow_build_diff(spark, smoke_dir).collect()}
    sources = load_sources(spark, smoke_dir)
    primary = flatten_encounters(primary_sources_as_of(sources, dt.datetime(2024, 6, 1)), run_ts=RUN)
    shadow = flatten_encounters(sources, run_ts=RUN)
    cols = [c for c in shadow.columns if c not in ("date_created", "encounter_id")]
    p = {r["encounter_id"]: r for r in primary.collect()}
    s = {r["encounter_id"]: r for r in shadow.collect()}
    expected = {}
    for eid in set(p) | set(s):
        if eid not in s:
            expected[eid] = ("primary_only", [])
        elif eid not in p:
            expected[eid] = ("shadow_only", [])
        else:
            diff = [c for c in cols if p[eid][c] != s[eid][c]]
            if diff:
                expected[eid] = ("changed", diff)
    assert set(got) == set(expected)
    for eid, (side, diff) in expected.items():
        assert (got[eid]["side"], list(got[eid]["changed_columns"])) == (side, diff)
    assert all(got[e]["person_id"] == (s[e] if e in s else p[e])["person_id"] for e in got)


def test_pending_patients_get_their_rows_back(spark, smoke_dir):
    sources = load_sources(spark, smoke_dir)
    pending = pending_patients(sources.build_queue, sources.person_attribute)
    full = flatten_encounters(sources, run_ts=BUILT)
    before = incremental.delete_patient_rows(full, pending)
    table = _table(spark, sources, before)
    assert table.waiting(pending, "stopped").count() == pending.count()
    incremental.sync_flat_table(sources, table, run_ts=RUN, queue="stopped")
    assert before.count() < full.count()
    assert _rows(table.read()) == _rows(full)
    assert table.waiting(pending, "stopped").isEmpty()


def test_queue_build_in_slices_goes_on_after_a_stop(spark, smoke_dir):
    sources = load_sources(spark, smoke_dir)
    queue = pending_patients(sources.build_queue, sources.person_attribute)
    size = -(-queue.count() // 3)
    full = flatten_encounters(sources, run_ts=BUILT)
    table = _table(spark, sources, incremental.delete_patient_rows(full, queue))
    stopped = {}

    def check(number, patients):
        if number == 2:
            stopped[number] = {r["person_id"] for r in patients.collect()}
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        incremental.build_queued_patients(sources, table, slice_size=size, workers=3, check=check, run_ts=RUN)
    # The stopped slice's patients have no rows yet and still wait.
    assert {r["person_id"] for r in table.waiting(queue, "build_queue").collect()} == stopped[2]
    assert table.read().where(F.col("person_id").isin(list(stopped[2]))).isEmpty()
    assert incremental.build_queued_patients(sources, table, slice_size=size, run_ts=RUN) == [1]
    assert _rows(table.read()) == _rows(full)
    assert incremental.build_queued_patients(sources, table, slice_size=size, run_ts=RUN) == []
    marks = [r["date_updated"] for r in table.run_log().where(F.col("date_created") == F.lit(RUN)).collect()]
    assert marks == [None] * 3
