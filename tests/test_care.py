"""Recall list, care cascade and viral loads against plain Python over the
flat table's rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from screenflat import jobs
from screenflat.sources.tables import read_table


@pytest.fixture(scope="module")
def screenings(spark, smoke_dir):
    rows = defaultdict(list)
    for r in jobs.flatten_screening_encounters(spark, smoke_dir).where("encounter_type = 69").collect():
        rows[r.person_id].append(r)
    return {p: sorted(rs, key=lambda r: (r.encounter_datetime, r.encounter_id)) for p, rs in rows.items()}


def test_recall_list(spark, smoke_dir, screenings):
    expected, today = {}, pd.Timestamp(2024, 6, 30)
    for person, rows in screenings.items():
        months = {2: 6, 3: 12, 4: 36}.get(rows[-1].follow_up_plan)
        due = months and pd.Timestamp(rows[-1].encounter_datetime).normalize() + pd.DateOffset(months=months)
        if due and due < today:
            expected[person] = (rows[-1].encounter_id, due.date(), (today - due).days)
    got = jobs.screening_recall_list(spark, smoke_dir).collect()
    assert expected and {r.person_id: (r.encounter_id, r.due_date, r.days_overdue) for r in got} == expected


def test_care_cascade(spark, smoke_dir, screenings):
    expected = defaultdict(Counter)
    for rows in screenings.values():
        results = [r.via_or_via_vili_test_result for r in rows]
        if 2 not in results:
            continue
        first = results.index(2)
        group = expected[rows[first].location_id, rows[first].encounter_datetime.year]
        group["n_positive"] += 1
        cure = next((i for i in range(first, len(rows)) if rows[i].treatment_method in (2, 3, 4)), None)
        if cure is None:
            continue
        group["n_treated"] += 1
        group["n_treated_same_visit"] += cure == first
        again = next((x for x in results[cure + 1 :] if x is not None), None)
        group["n_rescreened"] += again is not None
        group["n_rescreened_negative"] += again == 1
    names = ("n_positive", "n_treated", "n_treated_same_visit", "n_rescreened", "n_rescreened_negative")
    got = {(r.location_id, r.year): [r[n] for n in names] for r in jobs.positive_via_care_cascade(spark, smoke_dir).collect()}
    assert got == {k: [c[n] for n in names] for k, c in expected.items()}


def test_viral_load_at_screening(spark, smoke_dir, screenings):
    labs = defaultdict(set)
    for r in read_table(spark, smoke_dir, "flat_lab_obs").where("obs is not null").collect():
        value = re.search(r"(?:^| ## )!!856=(.*?)!!(?= ## |$)", r.obs, re.S)
        if value:
            labs[r.person_id].add((r.test_datetime, r.encounter_id, value[1]))
    expected = {}
    for person, rows in screenings.items():
        for r in rows:
            if r.hiv_status == 2:
                end = dt.datetime.combine(r.encounter_datetime.date() + dt.timedelta(days=1), dt.time())
                last = max((x for x in labs[person] if x[0] < end), default=(None, None, None))
                expected[r.encounter_id] = (last[2], last[0])
    got = {r.encounter_id: (r.viral_load, r.viral_load_datetime) for r in jobs.viral_load_at_screening(spark, smoke_dir).collect()}
    assert any(v for v, _ in expected.values()) and got == expected
