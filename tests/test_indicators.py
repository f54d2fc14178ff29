"""Indicators across visits against plain Python over the flat table's rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest

from screenflat import jobs
from screenflat.sources.tables import read_table

UNTIL = dt.date(2024, 6, 30)


@pytest.fixture(scope="module")
def flat(spark, smoke_dir):
    rows = jobs.flatten_screening_encounters(spark, smoke_dir).collect()
    return sorted(rows, key=lambda r: (r.encounter_datetime, r.encounter_id))


def test_indicator_report(spark, smoke_dir, flat):
    births = {r.person_id: r.birthdate for r in read_table(spark, smoke_dir, "person").collect()}
    expected = defaultdict(lambda: [0, set(), set(), set(), set()])
    for r in (r for r in flat if r.encounter_type == 69):
        birth, day = births[r.person_id], r.encounter_datetime.date()
        age = None if birth is None or birth > day else day.year - birth.year - ((day.month, day.day) < (birth.month, birth.day))
        values = [r.location_id, None if age is None else age // 5 * 5, r.hiv_status, r.reasons_for_current_visit]
        via = r.via_or_via_vili_test_result
        for key in itertools.product(*(("all", "unknown" if v is None else str(v)) for v in values)):
            group = expected[day.year, *key]
            group[0] += 1
            for patients, there in zip(group[1:], (True, via == 2, via == 3, via == 2 and r.treatment_method in (2, 3, 4))):
                patients |= {r.person_id} if there else set()
    got = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.screening_indicator_report(spark, smoke_dir).collect()}
    assert got == {k: (v[0], *map(len, v[1:])) for k, v in expected.items()}


def test_biopsies_against_prior_findings(spark, smoke_dir, flat):
    expected = defaultdict(list)
    for b in (r for r in flat if r.encounter_type == 147 and r.gynp_biopsy_cervix_result is not None):
        before = [r for r in flat if r.person_id == b.person_id and r.encounter_datetime <= b.encounter_datetime]
        via = next((r for r in reversed(before) if r.encounter_type == 69 and r.via_or_via_vili_test_result is not None), None)
        seen = next((r for r in reversed(before) if r.encounter_type == 70 and r.dysp_visual_impression_cervix is not None), None)
        key = (via and via.location_id, via and via.via_or_via_vili_test_result, seen and seen.dysp_visual_impression_cervix, b.gynp_biopsy_cervix_result)
        expected[key].append((b.person_id, via and (b.encounter_datetime.date() - via.encounter_datetime.date()).days))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.biopsy_vs_prior_findings(spark, smoke_dir).collect()}
    mean = lambda days: sum(days) / len(days) if days else None
    assert expected and got == {k: (len(v), len({p for p, _ in v}), mean([d for _, d in v if d is not None])) for k, v in expected.items()}


def test_time_to_treatment(spark, smoke_dir, flat):
    times, seen = defaultdict(list), {}
    for r in (r for r in flat if r.encounter_type == 69 and r.encounter_datetime.date() <= UNTIL):
        if r.via_or_via_vili_test_result == 2:
            seen.setdefault(r.person_id, [r, None])
        if r.person_id in seen and seen[r.person_id][1] is None and r.treatment_method in (2, 3, 4):
            seen[r.person_id][1] = r
    for first, cure in seen.values():
        end = cure.encounter_datetime.date() if cure else UNTIL
        times[first.hiv_status].append(((end - first.encounter_datetime.date()).days, cure is not None))
    expected = {}
    for status, found in times.items():
        share = 1.0
        for day in sorted({d for d, treated in found if treated}):
            at_risk, treated = sum(d >= day for d, _ in found), sum(x == (day, True) for x in found)
            share *= 1 - treated / at_risk
            expected[status, day] = (at_risk, treated, share)
    got = {(r.hiv_status, r.days): (r.n_at_risk, r.n_treated, r.share_untreated) for r in jobs.time_to_treatment_curve(spark, smoke_dir).collect()}
    assert expected and got.keys() == expected.keys()
    assert all(got[k][:2] == v[:2] and math.isclose(got[k][2], v[2], abs_tol=1e-12) for k, v in expected.items())


def test_nowcast(spark, smoke_dir, flat):
    entered = {r.encounter_id: r.max_date_created for r in read_table(spark, smoke_dir, "flat_obs").collect()}
    month = lambda t: 12 * t.year + t.month
    last, known, counts = month(UNTIL), Counter(), Counter()
    for r in (r for r in flat if r.encounter_type == 69):
        made = entered[r.encounter_id]
        if max(month(r.encounter_datetime), month(made)) <= last:
            known[r.location_id, r.encounter_datetime.date().replace(day=1)] += 1
            counts[last - month(r.encounter_datetime), max(0, month(made) - month(r.encounter_datetime))] += 1

    def factor(d: int) -> float:
        within = lambda most: sum(n for (age, delay), n in counts.items() if age > d and delay <= most)
        return within(d + 1) / within(d) if within(d) else 1.0

    got = {(r.location_id, r.month): r for r in jobs.screening_nowcast(spark, smoke_dir).collect()}
    assert {k: r.n_known for k, r in got.items()} == known
    for (_, day), r in got.items():
        growth = math.prod(factor(d) for d in range(last - month(day), 200))
        assert math.isclose(r.completeness, 1 / growth) and math.isclose(r.n_expected, r.n_known * growth)
