"""Keeping the flat table current: builds, syncs and the run log.

A build recomputes a cohort of patients; a sync finds the patients whose
sources changed after the last logged watermark and recomputes their whole
history, which also repairs their neighbours' links after a backdated or
deleted encounter.

Runs write only their patients' rows, and publish them together with their
run-log row (see ``screenflat.plans.published``).  The watermark is captured
before the sources are read and in force only once the rows are, so a failed or
replayed run is harmless.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenflat.operators.cohorts import (
    TABLE_VERSION,
    backfill_slice,
    changed_patients,
    exclude_test_patients,
    pending_patients,
    source_high_water_mark,
    watermark_value,
)
from screenflat.plans.flatten import flatten_encounters
from screenflat.plans.published import PublishedTable, Run
from screenflat.sources.tables import Sources

def delete_patient_rows(target: DataFrame, cohort: DataFrame) -> DataFrame:
    """All target rows except those of the cohort's patients."""
    return target.join(cohort.select("person_id"), "person_id", "left_anti").select(*target.columns)


def upsert_encounters(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Target rows replaced by ``rows`` on ``encounter_id``; an encounter that
    moved to another patient ends up once, under its new patient."""
    kept = target.join(rows.select("encounter_id"), "encounter_id", "left_anti").select(*target.columns)
    return kept.unionByName(rows)


def replace_patients(target: DataFrame, cohort: DataFrame, rows: DataFrame) -> DataFrame:
    """The cohort's rows in ``target`` replaced by ``rows``."""
    return upsert_encounters(delete_patient_rows(target, cohort), rows)


def backdated_arrivals(flat_obs: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Distinct encounters that arrived after the watermark but took place at
    or before it, with the whole days between the two."""
    if watermark is None:
        return flat_obs.sparkSession.createDataFrame(
            [],
            "encounter_id bigint, person_id bigint, encounter_type int, encounter_datetime timestamp_ntz, "
            "max_date_created timestamp_ntz, lag_days int",
        )
    from screenflat.functions.dates import instant, whole_days

    w = instant(watermark)

    rows = flat_obs.where((F.col("max_date_created") > w) & (F.col("encounter_datetime") <= w))
    return rows.select(
        "encounter_id",
        "person_id",
        "encounter_type",
        "encounter_datetime",
        "max_date_created",
        whole_days(F.col("encounter_datetime"), F.col("max_date_created")).alias("lag_days"),
    ).distinct()


def run_counts(sources: Sources, cohort: DataFrame, timeline: DataFrame, written: DataFrame) -> DataFrame:
    """Patients to update, timeline rows of cohort patients with a person
    record, and flat rows written for the cohort."""
    with_person = cohort.join(sources.person.select("person_id"), "person_id", "left_semi")
    timeline_rows = timeline.join(with_person, "person_id", "left_semi")
    names = ("patients_to_update", "timeline_rows", "rows_written")

    def one(df: DataFrame, name: str) -> DataFrame:
        count = df.agg(F.count(F.lit(1)).alias(name))
        return count.select(*[F.col(n) if n == name else F.lit(None).cast("bigint").alias(n) for n in names])

    parts = one(cohort, names[0]).unionByName(one(timeline_rows, names[1])).unionByName(one(written, names[2]))
    return parts.agg(*[F.max(n).alias(n) for n in names])


@dataclass(frozen=True)
class RunResult:
    """A finished run: the version it published and its run-log values."""

    version: int
    started: dt.datetime
    high_water: dt.datetime | None


def _run(started: dt.datetime, mark: dt.datetime | None, version: str) -> Callable[[], Run]:
    """The log row of a run that begins now, made when its rows are written."""
    began = time.monotonic()
    return lambda: Run(started, mark, version, int(time.monotonic() - began))


def build_flat_table(
    sources: Sources,
    table: PublishedTable,
    cohort: DataFrame | None = None,
    profile: str = "current",
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    version: str = TABLE_VERSION,
    mark: dt.datetime | None = None,
) -> RunResult:
    """Recompute a cohort (or everyone when ``cohort`` is None) and publish its
    rows together with the run's log row.

    A full build logs ``mark``, by default the high-water mark captured before
    the sources are read; a partial one logs none, so it can't hide other
    patients' changes.
    """
    started = run_ts or dt.datetime.now()
    high_water = mark or source_high_water_mark(sources.flat_obs).first()["high_water_mark"]
    run = _run(started, high_water if cohort is None else None, version)
    if cohort is not None:
        cohort = exclude_test_patients(cohort.select("person_id").distinct(), sources.person_attribute)
    rows = flatten_encounters(sources, profile, as_of, started, cohort)
    return RunResult(table.publish(rows, cohort, run), started, high_water)


def sync_rows(
    sources: Sources,
    target: DataFrame,
    profile: str = "current",
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    version: str = TABLE_VERSION,
) -> tuple[DataFrame, DataFrame]:
    """The synced table and the changed cohort, as lazy DataFrames.

    With no logged watermark every patient is rebuilt.
    """
    changed = patients_to_sync(sources, version)
    rows = flatten_encounters(sources, profile, as_of, run_ts, changed)
    return replace_patients(target, changed, rows), changed


def patients_to_sync(
    sources: Sources, version: str = TABLE_VERSION, pending: DataFrame | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Patients changed since the last logged mark (and not after ``until``),
    and those still pending."""
    watermark = watermark_value(sources.flat_log, version)
    return changed_patients(
        watermark,
        sources.encounter,
        sources.flat_obs,
        sources.flat_lab_obs,
        sources.flat_orders,
        sources.person,
        sources.person_attribute,
        pending,
        until,
    ).select("person_id")


def sync_flat_table(
    sources: Sources,
    table: PublishedTable,
    profile: str = "current",
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    version: str = TABLE_VERSION,
    queue: str | None = None,
    mark: dt.datetime | None = None,
) -> RunResult:
    """Recompute every patient changed since the last mark in the table's log,
    and publish their rows together with the new mark.

    ``mark`` is the new one, by default the high-water mark captured before
    the sources are read; with a given mark, later changes are left to the next
    sync.  With ``queue``, the patients still waiting in ``sources.build_queue``
    under that name are recomputed too, and leave it.

    Only these patients' rows are written.  A run that stops leaves table, log
    and queue as they were, so the next one does its work.
    """
    started = run_ts or dt.datetime.now()
    high_water = mark or source_high_water_mark(sources.flat_obs).first()["high_water_mark"]
    run = _run(started, high_water, version)
    waiting = table.waiting(pending_patients(sources.build_queue, sources.person_attribute), queue) if queue else None
    changed = patients_to_sync(sources.with_(flat_log=table.run_log()), version, waiting, mark)
    cohort = table.stage(changed, "patients")
    rows = flatten_encounters(sources, profile, as_of, started, cohort)
    return RunResult(table.publish(rows, cohort, run, queue), started, high_water)


def build_queued_patients(
    sources: Sources,
    table: PublishedTable,
    queue: str = "build_queue",
    slice_size: int = 100_000,
    slices: int | None = None,
    workers: int = 1,
    check: Callable[[int, DataFrame], None] | None = None,
    profile: str = "current",
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    version: str = TABLE_VERSION,
) -> list[int]:
    """Rebuild the patients waiting in ``sources.build_queue``, slice by slice
    in the order of their ids.  Returns the slices that were published.

    The sources of all slices are read once and staged by slice.  ``workers``
    slices are built at the same time, each patient in one slice only, up to
    ``slices`` in this run.  Publishing a slice takes its patients off the queue
    and logs a run without a mark.  ``check`` gets a slice's number and patients
    before that; if it raises, the slice isn't published and its patients go on
    waiting.  The first such error is raised when the other slices are done.
    """
    started = run_ts or dt.datetime.now()
    left = table.waiting(pending_patients(sources.build_queue, sources.person_attribute), queue)
    ranked = table.stage(backfill_slice(left, slice_size).select("person_id", "slice_no"), "slices")
    found = ranked.agg(F.max("slice_no")).first()[0] or 0
    chosen = range(1, min(found, slices or found) + 1)
    ranked = ranked.where(F.col("slice_no") <= len(chosen))
    staged = {
        name: table.stage(getattr(sources, name).join(ranked, "person_id").hint("rebalance", "slice_no"), name, "slice_no")
        for name in ("flat_obs", "flat_lab_obs")
    }

    def build(number: int) -> int:
        run = _run(started, None, version)
        of_slice = {name: rows.where(F.col("slice_no") == number).drop("slice_no") for name, rows in staged.items()}
        cohort = ranked.where(F.col("slice_no") == number).select("person_id")
        rows = flatten_encounters(sources.with_(**of_slice), profile, as_of, started, cohort)
        if check:
            check(number, cohort)
        table.publish(rows, cohort, run, queue)
        return number

    with ThreadPoolExecutor(workers) as pool:
        builds = [pool.submit(build, number) for number in chosen]
    return [b.result() for b in builds]


def rows_written_since(flat: DataFrame, ts: dt.datetime) -> DataFrame:
    """Rows rewritten after ``ts``, for downstream consumers."""
    return flat.where(F.col("date_created") > F.lit(ts)).select(
        "encounter_id", "person_id", "date_created"
    )


# Reference SQL (DuckDB) over the source tables.
BACKDATED_ARRIVALS_SQL = """
WITH wm AS (
  SELECT max(date_updated) AS w FROM flat_log
  WHERE lower(rtrim(table_name)) = 'flat_cervical_screening_v1.1'
)
SELECT DISTINCT encounter_id, person_id, encounter_type, encounter_datetime, max_date_created,
       CAST(floor(date_diff('second', encounter_datetime, max_date_created) / 86400) AS INTEGER) AS lag_days
FROM flat_obs, wm
WHERE max_date_created > wm.w AND encounter_datetime <= wm.w
"""
