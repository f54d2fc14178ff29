"""The flat table on a hand-worked example, and its output schema."""

from __future__ import annotations

import datetime as dt

from screenflat.plans.flatten import flat_schema, flatten_encounters
from tests.fixtures import T, worked_example

S = "_cervical_cancer_screening"


def test_profile_column_counts():
    assert len(flat_schema("current")) == 89
    assert len(flat_schema("legacy")) == 74
    assert len(flat_schema("form_scoped")) == 88


def test_worked_example(spark):
    flat = flatten_encounters(worked_example(spark), as_of=dt.date(2024, 6, 30), run_ts=T(2024, 6, 30))
    rows = {r["encounter_id"]: r for r in flat.collect()}
    assert sorted(rows) == [101, 102, 103]
    assert [f.name for f in flat.schema.fields] == [n for n, _ in flat_schema("current")]
    assert all(r["age"] == 39 for r in rows.values())

    r = rows[101]
    assert (r["cur_visit_type"], r["gravida"], r["hiv_status"]) == (1, 3, 2)
    assert r["screening_method"] == "9434 ## 2322"
    assert (r["via_or_via_vili_test_result"], r["hpv_test_result"]) == (2, 2)
    assert r["screening_rtc_date"] == T(2024, 2, 10)
    assert r["location_uuid"] == r["uuid"] == "loc-1"
    assert r["prev_encounter_datetime" + S] is None
    assert (r["next_encounter_datetime" + S], r["next_encounter_type" + S]) == (T(2024, 2, 12, 15), 99999)
    assert r["prev_clinical_datetime" + S] is None
    assert (r["next_clinical_datetime" + S], r["next_clinical_location_id" + S], r["next_clinical_rtc_date" + S]) == (
        T(2024, 2, 12, 8), 2, None)

    r = rows[102]
    assert (r["dysp_past_via_result"], r["dysp_cervical_lesion_size"]) == (2, 1)
    assert r["dysp_past_via_result_date"] == T(2024, 1, 10)
    assert r["dysp_rtc_date"] == T(2024, 3, 1)
    assert r["cur_visit_type"] is None and r["screening_rtc_date"] is None
    assert (r["prev_encounter_datetime" + S], r["prev_encounter_type" + S]) == (T(2024, 2, 12, 15), 99999)
    assert (r["next_encounter_datetime" + S], r["next_encounter_type" + S]) == (T(2024, 3, 5, 10), 147)
    assert (r["prev_clinical_datetime" + S], r["prev_clinical_location_id" + S], r["prev_clinical_rtc_date" + S]) == (
        T(2024, 1, 10, 9), 1, T(2024, 2, 10))
    assert (r["next_clinical_datetime" + S], r["next_clinical_location_id" + S], r["next_clinical_rtc_date" + S]) == (
        T(2024, 3, 5, 10), 1, None)

    r = rows[103]
    assert r["gynp_biopsy_cervix_result"] == 2
    assert (r["prev_encounter_datetime" + S], r["prev_encounter_type" + S]) == (T(2024, 2, 12, 8), 70)
    assert (r["next_encounter_datetime" + S], r["next_encounter_type" + S]) == (T(2024, 4, 1, 11), 69)
    assert (r["prev_clinical_datetime" + S], r["prev_clinical_location_id" + S], r["prev_clinical_rtc_date" + S]) == (
        T(2024, 2, 12, 8), 2, None)
    assert (r["next_clinical_datetime" + S], r["next_clinical_location_id" + S], r["next_clinical_rtc_date" + S]) == (
        T(2024, 4, 1, 11), 99, T(2025, 4, 1))


def test_other_profiles_build(spark):
    for profile, width in (("legacy", 74), ("form_scoped", 88)):
        flat = flatten_encounters(worked_example(spark), profile=profile, run_ts=T(2024, 6, 30))
        assert len(flat.columns) == width
        assert flat.count() == 3


def test_patients_without_person_or_with_test_flag_are_left_out(spark):
    sources = worked_example(spark)
    flagged = sources.with_(
        person_attribute=spark.createDataFrame([(1, 1, 28, "TRUE ", 0)], sources.person_attribute.schema)
    )
    assert flatten_encounters(flagged, run_ts=T(2024, 6, 30)).count() == 0
    no_person = sources.with_(person=sources.person.limit(0))
    assert flatten_encounters(no_person, run_ts=T(2024, 6, 30)).count() == 0

