"""The paths that spread hot keys over many tasks give the same rows as the
plain ones: split timelines, split numbering, parallel global ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from screenflat.operators.ranking import global_row_number, row_number_within
from screenflat.operators.timeline import link_timeline, timeline_cuts
from screenflat.plans.flatten import flatten_encounters
from screenflat.plans.timelines import rtc_timeline
from screenflat.sources.tables import load_sources, read_table
from tests.fixtures import T, location_row, make_sources, obs_row, person_row

LINK_COLS = [
    "person_id", "encounter_id", "encounter_type", "seq", "n_rows",
    "prev_encounter_datetime", "prev_encounter_type", "next_encounter_datetime", "next_encounter_type",
    "prev_clinical_datetime", "prev_clinical_location_id", "prev_clinical_rtc_date",
    "next_clinical_datetime", "next_clinical_location_id", "next_clinical_rtc_date",
    "clinical_datetime", "clinical_location_id", "clinical_rtc_date",
]


def _sorted(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_split_timeline_equals_plain(spark, odd_dir):
    timeline = rtc_timeline(read_table(spark, odd_dir, "flat_obs"), read_table(spark, odd_dir, "flat_lab_obs"))
    plain = link_timeline(timeline, "screening_rtc_date")
    split = link_timeline(timeline, "screening_rtc_date", split_rows=7)
    assert _sorted(plain, LINK_COLS) == _sorted(split, LINK_COLS)


def test_fields_travel_as_one_column(spark, odd_dir):
    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    flat = flatten_encounters(load_sources(spark, odd_dir))
    widths = [n.output().size() for n in nodes(flat._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Window"]
    assert widths and max(widths) < 40 < len(flat.columns)


def test_one_day_of_one_patient_is_cut(spark):
    """Made-up visits of one shared record, all at the same minute or near it."""
    sources = make_sources(
        spark,
        flat_obs=[obs_row(i, T(2024, 1, 10, 9, i % 3), (69, 70, 147)[i % 3], 1, f"!!5096=2024-03-{i % 28 + 1:02d}!!") for i in range(200)],
        flat_lab_obs=[(1, 1000 + i, T(2024, 1, 10, 9), 99999, "!!856=40!!", T(2024, 1, 11)) for i in range(50)],
        person=[person_row(1, dt.date(1984, 7, 1))],
        clinic_location=[location_row(1)],
    )
    timeline = rtc_timeline(sources.flat_obs, sources.flat_lab_obs)
    cuts = timeline_cuts(timeline.withColumn("_day", F.to_date("encounter_datetime")), 20).collect()
    assert len(cuts) == 1 and len(cuts[0]["_cuts"]) > 3
    assert _sorted(link_timeline(timeline, "screening_rtc_date"), LINK_COLS) == _sorted(
        link_timeline(timeline, "screening_rtc_date", split_rows=20), LINK_COLS
    )
    whole, cut = (flatten_encounters(sources, run_ts=T(2024, 6, 30), split_rows=n) for n in (1_000_000, 20))
    assert whole.count() == 200
    assert _sorted(whole, whole.columns) == _sorted(cut, whole.columns)


def test_planning_a_cohort_runs_nothing(spark, smoke_dir):
    sources = load_sources(spark, smoke_dir)
    spark.sparkContext.setJobGroup("planning", "flat rows of a cohort")
    flat = flatten_encounters(sources, cohort=sources.build_queue)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("planning")) == []
    assert flat.count() > 0
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("planning")) != []


def test_split_numbering_equals_plain(spark, smoke_dir):
    rows = read_table(spark, smoke_dir, "flat_obs").select("person_id", "encounter_id", "encounter_datetime").distinct()
    order = ["encounter_datetime", "encounter_id"]
    plain = row_number_within(rows, "person_id", order, "encounter_datetime")
    split = row_number_within(rows, "person_id", order, "encounter_datetime", split_rows=5)
    cols = ["person_id", "encounter_id", "seq"]
    assert _sorted(plain, cols) == _sorted(split, cols)


def test_global_row_number_in_ranges(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    ranked = global_row_number(df, "k", "r", bucket_rows=300)
    got = sorted((r["k"], r["r"]) for r in ranked.collect())
    assert got == [(k, k + 1) for k in range(5000)]
