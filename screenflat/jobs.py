"""Runnable jobs: each takes a Spark session and the folder holding the
source tables, and returns the job's result as a DataFrame.

The parameters a job uses (run date, periods, cut-offs, watermarks) are
keyword arguments with the defaults of the programme's reporting calendar.
Jobs that must leave something behind (quarantine tables, shadow tables,
streaming sinks) write under the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenflat.operators import cohorts as co
from screenflat.operators.rules import DYSPLASIA_FORM, PATHOLOGY_FORM, PROGRAMME_FORMS, SCREENING_FORM
from screenflat.plans import care, incremental, indicators, lookups, observations, orders, quality, reports, research, risk, timelines, versions
from screenflat.plans.flatten import flatten_encounters, gathered_fields
from screenflat.plans.published import PublishedTable, Run
from screenflat.session import new_run_dir
from screenflat.sources.tables import load_sources, read_table, stream_source
from screenflat.streaming import feeds, sync

# The day reports are made for.
AS_OF = dt.date(2024, 6, 30)
# The time stamped on rows of a build run for reports (any fixed time will do).
RUN_TS = dt.datetime(2024, 6, 30, 0, 0, 0)
# The reporting cut-over: the latest mark logged before the current data.
SYNC_CUTOFF = dt.datetime(2024, 6, 1, 0, 0, 0)


def _flat(spark: SparkSession, root: str, **kw) -> DataFrame:
    return flatten_encounters(load_sources(spark, root), as_of=AS_OF, run_ts=RUN_TS, **kw)


# --- the flat table -----------------------------------------------------------


def flatten_screening_encounters(spark: SparkSession, root: str, profile: str = "current") -> DataFrame:
    """The flat table: one decoded, linked row per programme encounter."""
    return flatten_encounters(load_sources(spark, root), profile, as_of=AS_OF, run_ts=RUN_TS)


def legacy_flat_encounters(spark: SparkSession, root: str) -> DataFrame:
    """The flat table under the first version's rules (74 columns)."""
    return flatten_screening_encounters(spark, root, "legacy")


def form_scoped_flat_encounters(spark: SparkSession, root: str) -> DataFrame:
    """The flat table under the form-scoped shadow rules (88 columns)."""
    return flatten_screening_encounters(spark, root, "form_scoped")


def flat_table_build_snapshot(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Build the table for all patients, publish it with its log row; return
    the published table with its decoded fields gathered in one column."""
    s, table = load_sources(spark, root), PublishedTable(spark, new_run_dir(spark, "flat_table_build_snapshot"))
    table.keep_log(s.flat_log)
    incremental.build_flat_table(s, table, as_of=as_of)
    return gathered_fields(table.read())


def legacy_profile_fields(spark: SparkSession, root: str) -> DataFrame:
    """The first version's fields of every programme encounter."""
    return observations.profile_fields(read_table(spark, root, "flat_obs"), "legacy")


def form_scoped_profile_fields(spark: SparkSession, root: str) -> DataFrame:
    """The form-scoped fields of every programme encounter."""
    return observations.form_scoped_profile_fields(read_table(spark, root, "flat_obs"))


def stream_sync_flat_table(spark: SparkSession, root: str, watermark: dt.datetime = SYNC_CUTOFF) -> DataFrame:
    """Publish the table as it stood at ``watermark``, then let a stream of
    changed patient ids (the patients changed after it, landing as files)
    refresh it version by version; return the latest one."""
    s, run = load_sources(spark, root), new_run_dir(spark, "stream_sync_flat_table")
    table, landing = PublishedTable(spark, os.path.join(run, "flat")), os.path.join(run, "changes")
    table.publish(flatten_encounters(versions.primary_sources_as_of(s, watermark), as_of=AS_OF, run_ts=watermark))
    changed = co.changed_patients(
        watermark, s.encounter, s.flat_obs, s.flat_lab_obs, s.flat_orders, s.person, s.person_attribute
    )
    changed.select("person_id").write.parquet(landing)
    changes = spark.readStream.schema("person_id bigint").parquet(landing)
    sync.start_stream_sync(changes, s, table, os.path.join(run, "checkpoint"), as_of=AS_OF).awaitTermination()
    return table.read()


# --- observations -------------------------------------------------------------


def observation_entries(spark: SparkSession, root: str) -> DataFrame:
    return observations.observation_entries(read_table(spark, root, "flat_obs"))


def concept_values_per_encounter(spark: SparkSession, root: str) -> DataFrame:
    return observations.concept_values_per_encounter(read_table(spark, root, "flat_obs"))


def concept_observation_times(spark: SparkSession, root: str) -> DataFrame:
    return observations.concept_observation_times(read_table(spark, root, "flat_obs"))


def screening_form_fields(spark: SparkSession, root: str) -> DataFrame:
    return observations.form_fields(read_table(spark, root, "flat_obs"), SCREENING_FORM)


def dysplasia_form_fields(spark: SparkSession, root: str) -> DataFrame:
    return observations.form_fields(read_table(spark, root, "flat_obs"), DYSPLASIA_FORM)


def pathology_form_fields(spark: SparkSession, root: str) -> DataFrame:
    return observations.form_fields(read_table(spark, root, "flat_obs"), PATHOLOGY_FORM)


def screening_method_codes(spark: SparkSession, root: str) -> DataFrame:
    return observations.screening_method_codes(read_table(spark, root, "flat_obs"))


def encounters_with_observation(
    spark: SparkSession, root: str, concept: int = 9434, answer: int | None = 703, forms=(SCREENING_FORM,)
) -> DataFrame:
    return observations.encounters_with_observation(read_table(spark, root, "flat_obs"), concept, answer, forms)


def observation_decode_rejects(spark: SparkSession, root: str) -> DataFrame:
    rejects = observations.observation_decode_rejects(read_table(spark, root, "flat_obs"))
    return quality.write_quarantine(rejects, new_run_dir(spark, "observation_decode_rejects"))


def unknown_answer_codes(spark: SparkSession, root: str) -> DataFrame:
    return observations.unknown_answer_codes(read_table(spark, root, "flat_obs"))


def unread_form_concepts(spark: SparkSession, root: str) -> DataFrame:
    return observations.unread_form_concepts(read_table(spark, root, "flat_obs"))


def observation_entries_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming unpack over the observation table until it is
    drained, and return what the sink received."""
    run = new_run_dir(spark, "observation_entries_stream")
    sink, checkpoint = os.path.join(run, "sink"), os.path.join(run, "checkpoint")
    folder, files = stream_source(spark, root, "flat_obs")
    query = feeds.start_observation_entries_stream(spark, folder, sink, checkpoint, max_files_per_trigger, file_glob=files)
    query.awaitTermination()
    return spark.read.parquet(sink)


# --- timeline -----------------------------------------------------------------


def form_encounter_scan(spark: SparkSession, root: str) -> DataFrame:
    return timelines.form_encounter_scan(read_table(spark, root, "flat_obs"))


def lab_timeline_rows(spark: SparkSession, root: str) -> DataFrame:
    return timelines.lab_timeline_rows(read_table(spark, root, "flat_lab_obs"))


def _linked(spark: SparkSession, root: str) -> DataFrame:
    return timelines.linked_rows(
        read_table(spark, root, "flat_obs"),
        read_table(spark, root, "flat_lab_obs"),
        read_table(spark, root, "person_attribute"),
    )


def patient_timeline_order(spark: SparkSession, root: str) -> DataFrame:
    return timelines.patient_timeline_order(_linked(spark, root))


def encounter_neighbour_links(spark: SparkSession, root: str) -> DataFrame:
    return timelines.encounter_neighbour_links(_linked(spark, root))


def clinical_neighbour_links(spark: SparkSession, root: str) -> DataFrame:
    return timelines.clinical_neighbour_links(_linked(spark, root))


def clinical_context_carry_forward(spark: SparkSession, root: str) -> DataFrame:
    return timelines.clinical_context_carry_forward(_linked(spark, root))


def patient_age_as_of(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return timelines.patient_age_as_of(read_table(spark, root, "person"), as_of)


# --- cohorts and incremental maintenance --------------------------------------


def test_patient_ids(spark: SparkSession, root: str) -> DataFrame:
    return co.test_patient_ids(read_table(spark, root, "person_attribute"))


def backfill_slice(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    pending = co.pending_patients(read_table(spark, root, "build_queue"), read_table(spark, root, "person_attribute"))
    return co.backfill_slice(pending, n)


def source_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return co.source_high_water_mark(read_table(spark, root, "flat_obs"))


def last_sync_watermark(spark: SparkSession, root: str, version: str = co.TABLE_VERSION) -> DataFrame:
    return co.last_sync_watermark(read_table(spark, root, "flat_log"), version)


def changed_patients(spark: SparkSession, root: str, version: str = co.TABLE_VERSION) -> DataFrame:
    s = load_sources(spark, root)
    watermark = co.watermark_value(s.flat_log, version)
    return co.changed_patients(
        watermark, s.encounter, s.flat_obs, s.flat_lab_obs, s.flat_orders, s.person, s.person_attribute
    )


def changed_patients_stream(
    spark: SparkSession, root: str, watermark: dt.datetime = SYNC_CUTOFF, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the streaming change detection until its sources are drained: one
    stream writes each patient's id once, the other keeps the first changes."""
    run = new_run_dir(spark, "changed_patients_stream")
    paths = {name: stream_source(spark, root, name) for name in ("flat_obs", "flat_lab_obs", "flat_orders")}
    starts = {"ids": feeds.start_changed_ids_stream, "first-changes": feeds.start_changed_patients_stream}
    tests = read_table(spark, root, "person_attribute")
    streams = [
        start(spark, paths, tests, watermark, os.path.join(run, name), os.path.join(run, f"{name}-checkpoint"), max_files_per_trigger)
        for name, start in starts.items()
    ]
    for stream in streams:
        stream.awaitTermination()
    ids = spark.read.schema("person_id bigint").parquet(os.path.join(run, "ids"))
    return ids.join(feeds.read_changed_patients(spark, os.path.join(run, "first-changes")), "person_id")


def run_log_append(
    spark: SparkSession,
    root: str,
    started: dt.datetime = dt.datetime(2024, 6, 30, 1, 0, 0),
    seconds: int = 1200,
    version: str = co.TABLE_VERSION,
    full: bool = True,
) -> DataFrame:
    """The run log after a finished run: its row, with the source high-water
    mark, is published together with the table."""
    s, table = load_sources(spark, root), PublishedTable(spark, new_run_dir(spark, "run_log_append"))
    mark = co.source_high_water_mark(s.flat_obs).first()["high_water_mark"] if full else None
    table.keep_log(s.flat_log)
    rows = flatten_encounters(s, as_of=AS_OF, run_ts=started)
    table.publish(rows, run=lambda: Run(started, mark, version, seconds))
    return table.run_log()


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    cohort = co.pending_patients(s.build_queue, s.person_attribute)
    # Copies of an encounter share its id, so ids are enough to count them once.
    forms = s.flat_obs.where(F.col("encounter_type").isin(list(PROGRAMME_FORMS)))
    timeline, labs = (rows.select("person_id", "encounter_id").distinct() for rows in (forms, s.flat_lab_obs))
    timeline = timeline.unionByName(labs)
    written = flatten_encounters(s, as_of=AS_OF, run_ts=RUN_TS, cohort=cohort)
    return incremental.run_counts(s, cohort, timeline, written)


def backdated_arrivals(spark: SparkSession, root: str, version: str = co.TABLE_VERSION) -> DataFrame:
    watermark = co.watermark_value(read_table(spark, root, "flat_log"), version)
    return incremental.backdated_arrivals(read_table(spark, root, "flat_obs"), watermark)


# --- reports over the flat table ----------------------------------------------


def screening_counts_by_location_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.screening_counts_by_location_month(_flat(spark, root))


def via_results_by_location_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.via_results_by_location_month(_flat(spark, root))


def screened_women_by_hiv_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.screened_women_by_hiv_status(_flat(spark, root))


def screen_and_treat_same_visit(spark: SparkSession, root: str) -> DataFrame:
    return reports.screen_and_treat_same_visit(_flat(spark, root))


def positive_via_followup(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    return reports.positive_via_followup(_flat(spark, root), days)


def pathology_result_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.pathology_result_distribution(_flat(spark, root))


def pathology_turnaround_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.pathology_turnaround_days(_flat(spark, root))


def screening_age_bands(spark: SparkSession, root: str) -> DataFrame:
    return reports.screening_age_bands(_flat(spark, root))


def approx_women_by_location_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_women_by_location_month(_flat(spark, root))


def approx_rtc_interval_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_rtc_interval_quantiles(_flat(spark, root))


def patient_screening_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.patient_screening_summary(_flat(spark, root))


def missed_appointments(
    spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 6, 30), grace_days: int = 30
) -> DataFrame:
    return reports.missed_appointments(_flat(spark, root), cutoff, grace_days)


def screening_recall_list(spark: SparkSession, root: str, cutoff: dt.date = AS_OF) -> DataFrame:
    return care.screening_recall_list(_flat(spark, root), cutoff)


def positive_via_care_cascade(spark: SparkSession, root: str) -> DataFrame:
    return care.positive_via_care_cascade(_flat(spark, root))


def screening_indicator_report(spark: SparkSession, root: str) -> DataFrame:
    return indicators.screening_indicator_report(_flat(spark, root), read_table(spark, root, "person"))


def biopsy_vs_prior_findings(spark: SparkSession, root: str) -> DataFrame:
    return indicators.biopsy_vs_prior_findings(_flat(spark, root))


def time_to_treatment_curve(spark: SparkSession, root: str, until: dt.date = AS_OF) -> DataFrame:
    return indicators.time_to_treatment_curve(_flat(spark, root), until)


def screening_nowcast(spark: SparkSession, root: str, until: dt.date = AS_OF) -> DataFrame:
    return indicators.screening_nowcast(_flat(spark, root), read_table(spark, root, "flat_obs"), until)


def missed_appointment_risk(
    spark: SparkSession,
    root: str,
    learn_until: dt.datetime = dt.datetime(2022, 1, 1),
    cutoff: dt.datetime = dt.datetime(2024, 6, 30),
) -> DataFrame:
    """The predicted chance of missing each appointment from ``learn_until`` on.
    The appointments are written first, so the flat table is built once."""
    path = new_run_dir(spark, "missed_appointment_risk")
    risk.appointments(_flat(spark, root)).write.parquet(path)
    return risk.missed_appointment_risk(spark.read.parquet(path), learn_until, cutoff)


def research_extract(spark: SparkSession, root: str) -> DataFrame:
    return research.research_extract(_flat(spark, root))


# --- orders and results -------------------------------------------------------


def encounter_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.encounter_orders(read_table(spark, root, "flat_obs"), read_table(spark, root, "flat_orders"))


def ordered_test_results(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    return orders.ordered_test_results(s.flat_obs, s.flat_orders, s.flat_lab_obs)


def viral_load_at_screening(spark: SparkSession, root: str) -> DataFrame:
    return orders.viral_load_at_screening(_flat(spark, root), read_table(spark, root, "flat_lab_obs"))


# --- lookups ------------------------------------------------------------------


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    """The flat history of every patient waiting in the build queue."""
    queue = read_table(spark, root, "build_queue")
    return lookups.patient_history(_flat(spark, root, cohort=queue), queue)


def encounters_in_period(
    spark: SparkSession,
    root: str,
    start: dt.datetime = dt.datetime(2023, 1, 1),
    end: dt.datetime = dt.datetime(2024, 1, 1),
    locations=(1, 2, 3),
    forms=(SCREENING_FORM,),
) -> DataFrame:
    return lookups.encounters_in_period(_flat(spark, root), start, end, locations, forms)


def appointments_due(
    spark: SparkSession,
    root: str,
    start: dt.datetime = dt.datetime(2024, 7, 1),
    end: dt.datetime = dt.datetime(2024, 8, 1),
    locations=None,
) -> DataFrame:
    return lookups.appointments_due(_flat(spark, root), start, end, locations)


def latest_encounter_as_of(
    spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 1, 1), locations=None
) -> DataFrame:
    return lookups.latest_encounter_as_of(_flat(spark, root), cutoff, locations)


# --- data quality -------------------------------------------------------------


def unmatched_location_encounters(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    report = quality.unmatched_location_encounters(s.flat_obs, s.person, s.person_attribute, s.clinic_location)
    return quality.write_quarantine(report, new_run_dir(spark, "unmatched_location_encounters"))


def encounters_without_person(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    report = quality.encounters_without_person(s.flat_obs, s.flat_lab_obs, s.person)
    return quality.write_quarantine(report, new_run_dir(spark, "encounters_without_person"))


def duplicate_source_rows(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    return quality.duplicate_source_rows(s.flat_obs, s.flat_lab_obs, s.encounter, s.flat_orders)


# --- versions -----------------------------------------------------------------


def profile_code_comparison(spark: SparkSession, root: str) -> DataFrame:
    return versions.profile_code_comparison(load_sources(spark, root))


def screening_shadow_build_diff(spark: SparkSession, root: str, cutoff: dt.datetime = SYNC_CUTOFF) -> DataFrame:
    """Write the primary table (sources as of ``cutoff``) and, beside it, a
    shadow build over the full sources; report where they differ."""
    s = load_sources(spark, root)
    run = new_run_dir(spark, "screening_shadow_build_diff")
    primary_path, shadow_path = os.path.join(run, "primary"), os.path.join(run, "shadow")
    primary = flatten_encounters(versions.primary_sources_as_of(s, cutoff), as_of=AS_OF, run_ts=RUN_TS)
    primary.write.parquet(primary_path)
    shadow = flatten_encounters(s, as_of=AS_OF, run_ts=RUN_TS)
    shadow.write.parquet(shadow_path)
    return versions.table_diff(spark.read.parquet(primary_path), spark.read.parquet(shadow_path))
