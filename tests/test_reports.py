"""Reports and lookups checked against brute-force pandas over the flat table."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from screenflat.plans import lookups, reports
from screenflat.plans.flatten import flatten_encounters
from screenflat.sources.tables import load_sources, read_table

NEXT = "next_clinical_datetime_cervical_cancer_screening"


@pytest.fixture(scope="module")
def flat_pair(spark, smoke_dir):
    import os

    root = os.path.join(os.path.dirname(smoke_dir), "sf0.01")
    flat = flatten_encounters(load_sources(spark, root), run_ts=dt.datetime(2024, 6, 30)).cache()
    return flat, flat.toPandas(), root


def _records(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r))
    return sorted(out, key=str)


def _pd_records(pdf, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
                row.append(None)
            elif isinstance(v, float):
                row.append(round(v, 9))
            elif isinstance(v, pd.Timestamp):
                row.append(v.to_pydatetime())
            elif hasattr(v, "item"):
                row.append(v.item())
            else:
                row.append(v)
        out.append(tuple(row))
    return sorted(out, key=str)


def _screenings(pdf):
    return pdf[pdf.encounter_type == 69].copy()


def test_screening_counts(flat_pair):
    flat, pdf, _ = flat_pair
    s = _screenings(pdf)
    s["month"] = s.encounter_datetime.dt.to_period("M").dt.to_timestamp().dt.date
    exp = s.groupby(["location_id", "month"]).agg(
        n_screenings=("encounter_id", "size"),
        n_women=("person_id", "nunique"),
        n_initial=("reasons_for_current_visit", lambda x: int((x == 1).sum())),
    ).reset_index()
    cols = ["location_id", "month", "n_screenings", "n_women", "n_initial"]
    assert _records(reports.screening_counts_by_location_month(flat), cols) == _pd_records(exp, cols)


def test_via_shares_sum_to_one(flat_pair):
    flat, pdf, _ = flat_pair
    got = reports.via_results_by_location_month(flat).toPandas()
    sums = got.groupby(["location_id", "month"]).share.sum()
    assert ((sums - 1).abs() < 1e-9).all()
    assert got.n.sum() == (pdf.encounter_type == 69).sum()


def test_hiv_status_and_same_visit_treatment(flat_pair):
    flat, pdf, _ = flat_pair
    s = _screenings(pdf)
    s["year"] = s.encounter_datetime.dt.year
    exp = s.groupby(["year", "hiv_status"], dropna=False).agg(
        n_screenings=("encounter_id", "size"),
        n_women=("person_id", "nunique"),
        n_via_positive=("via_or_via_vili_test_result", lambda x: int((x == 2).sum())),
    ).reset_index()
    cols = ["year", "hiv_status", "n_screenings", "n_women", "n_via_positive"]
    assert _records(reports.screened_women_by_hiv_status(flat), cols) == _pd_records(exp, cols)

    pos = s[s.via_or_via_vili_test_result == 2]
    exp = pos.groupby(["location_id", "year"]).agg(
        n_positive=("encounter_id", "size"),
        n_treated=("treatment_method", lambda x: int(x.isin([2, 3, 4]).sum())),
    ).reset_index()
    exp["treated_share"] = exp.n_treated / exp.n_positive
    cols = ["location_id", "year", "n_positive", "n_treated", "treated_share"]
    assert _records(reports.screen_and_treat_same_visit(flat), cols) == _pd_records(exp, cols)


def test_positive_via_followup_brute_force(flat_pair):
    flat, pdf, _ = flat_pair
    got = {r["encounter_id"]: r for r in reports.positive_via_followup(flat).collect()}
    pos = pdf[(pdf.encounter_type == 69) & (pdf.via_or_via_vili_test_result == 2)]
    follow = pdf[pdf.encounter_type.isin([70, 147])]
    assert set(got) == set(pos.encounter_id)
    for row in pos.itertuples():
        t = row.encounter_datetime
        cand = follow[(follow.person_id == row.person_id) & (follow.encounter_datetime > t)
                      & (follow.encounter_datetime <= t + pd.Timedelta(days=90))]
        cand = cand.sort_values(["encounter_datetime", "encounter_id"])
        g = got[row.encounter_id]
        if cand.empty:
            assert g["followup_encounter_id"] is None and g["days_to_followup"] is None
        else:
            first = cand.iloc[0]
            assert g["followup_encounter_id"] == first.encounter_id
            assert g["days_to_followup"] == (first.encounter_datetime - t).days


def test_turnaround_median_and_age_bands(flat_pair):
    flat, pdf, _ = flat_pair
    p = pdf[(pdf.encounter_type == 147) & pdf.gynp_biopsy_sample_collection_date.notna()
            & pdf.gynp_date_patient_notified_of_results.notna()].copy()
    p["year"] = p.encounter_datetime.dt.year
    p["days"] = (p.gynp_date_patient_notified_of_results.dt.normalize()
                 - p.gynp_biopsy_sample_collection_date.dt.normalize()).dt.days

    def lower_median(x):
        v = sorted(x)
        return v[math.ceil(len(v) / 2) - 1]

    exp = p.groupby(["location_id", "year"]).agg(
        n=("days", "size"), mean_days=("days", "mean"), min_days=("days", "min"),
        max_days=("days", "max"), median_days=("days", lower_median)).reset_index()
    cols = ["location_id", "year", "n", "mean_days", "min_days", "max_days", "median_days"]
    assert _records(reports.pathology_turnaround_days(flat), cols) == _pd_records(exp, cols)

    s = _screenings(pdf)
    s["year"] = s.encounter_datetime.dt.year
    s["age_band"] = (s.age // 5 * 5).astype("Int64")
    exp = s.groupby(["year", "age_band"], dropna=False).agg(
        n_screenings=("encounter_id", "size"), n_women=("person_id", "nunique")).reset_index()
    cols = ["year", "age_band", "n_screenings", "n_women"]
    assert _records(reports.screening_age_bands(flat), cols) == _pd_records(exp, cols)


def test_approximations_within_bounds(flat_pair):
    flat, pdf, _ = flat_pair
    s = _screenings(pdf)
    s["month"] = s.encounter_datetime.dt.to_period("M").dt.to_timestamp().dt.date
    exact = s.groupby(["location_id", "month"]).person_id.nunique().to_dict()
    for r in reports.approx_women_by_location_month(flat).collect():
        e = exact[(r["location_id"], r["month"])]
        if e <= 10:
            assert r["approx_n_women"] == e
        else:
            assert abs(r["approx_n_women"] - e) <= 0.1 * e

    s = s[s.screening_rtc_date.notna()].copy()
    s["days"] = (s.screening_rtc_date.dt.normalize() - s.encounter_datetime.dt.normalize()).dt.days
    groups = {k: sorted(v) for k, v in s.groupby("location_id").days}
    for r in reports.approx_rtc_interval_quantiles(flat).collect():
        vals = groups[r["location_id"]]
        n = len(vals)
        assert r["n"] == n
        for p, q in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and any(abs(rk - p * n) <= 0.01 * n + 1 for rk in ranks)


def test_patient_summary_and_missed_appointments(flat_pair):
    flat, pdf, _ = flat_pair
    s = _screenings(pdf).sort_values(["encounter_datetime", "encounter_id"])
    rows = []
    for pid, g in s.groupby("person_id"):
        via = g.via_or_via_vili_test_result
        rows.append((pid, g.encounter_datetime.min().to_pydatetime(), g.encounter_datetime.max().to_pydatetime(),
                     len(g), g.location_id.nunique(), bool((via == 2).any()),
                     None if pd.isna(via.iloc[-1]) else int(via.iloc[-1])))
    cols = ["person_id", "first_screening", "last_screening", "n_screenings", "n_locations",
            "ever_via_positive", "latest_via_result"]
    assert _records(reports.patient_screening_summary(flat), cols) == sorted(rows, key=str)

    cutoff = pd.Timestamp(2024, 6, 30)
    exp = []
    for r in _screenings(pdf).itertuples():
        rtc = r.screening_rtc_date
        if pd.isna(rtc) or not (rtc + pd.Timedelta(days=30) < cutoff):
            continue
        nxt = getattr(r, NEXT)
        if pd.isna(nxt) or nxt > rtc + pd.Timedelta(days=30):
            end = cutoff if pd.isna(nxt) or nxt > cutoff else nxt
            exp.append((r.encounter_id, (end.normalize() - rtc.normalize()).days))
    got = sorted((r["encounter_id"], r["days_late"]) for r in reports.missed_appointments(flat, cutoff.to_pydatetime()).collect())
    assert got == sorted(exp)


def test_lookups(spark, flat_pair):
    flat, pdf, root = flat_pair
    queue = read_table(spark, root, "build_queue")
    listed = {r["person_id"] for r in queue.collect()}
    hist = lookups.patient_history(flat, queue).toPandas()
    sub = pdf[pdf.person_id.isin(listed)].sort_values(["person_id", "encounter_datetime", "encounter_id"])
    sub = sub.assign(seq=sub.groupby("person_id").cumcount() + 1)
    cols = ["person_id", "seq", "encounter_id"]
    assert _pd_records(hist, cols) == _pd_records(sub, cols)

    cutoff = dt.datetime(2024, 1, 1)
    latest = lookups.latest_encounter_as_of(flat, cutoff).toPandas()
    assert latest.person_id.is_unique
    before = pdf[pdf.encounter_datetime < cutoff]
    exp = before[before[NEXT].isna() | (before[NEXT] >= cutoff)]
    assert sorted(latest.encounter_id) == sorted(exp.encounter_id)

    period = lookups.encounters_in_period(flat, dt.datetime(2023, 1, 1), cutoff, [1, 2, 3], [69]).toPandas()
    exp = pdf[(pdf.encounter_datetime >= dt.datetime(2023, 1, 1)) & (pdf.encounter_datetime < cutoff)
              & pdf.location_id.isin([1, 2, 3]) & (pdf.encounter_type == 69)]
    assert sorted(period.encounter_id) == sorted(exp.encounter_id)
