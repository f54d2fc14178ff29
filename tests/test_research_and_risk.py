"""Research extracts and appointment risks against plain Python over the flat table's rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from screenflat import jobs
from screenflat.operators.rules import CODED, profile_rules
from screenflat.plans import research, risk
from tests.conftest import data_root

# Made up for these tests.
SECRET = b"a made-up secret"


@pytest.fixture(scope="module")
def flat(spark, odd_dir):
    return jobs.flatten_screening_encounters(spark, odd_dir).checkpoint()


@pytest.fixture(scope="module")
def histories(flat):
    found = defaultdict(list)
    for r in sorted(flat.collect(), key=lambda r: (r.encounter_datetime, r.encounter_id)):
        found[r.person_id].append(r)
    return found


def pseudonym(person_id: int, secret: bytes = SECRET) -> str:
    return hmac.new(secret, str(person_id).encode(), hashlib.sha256).hexdigest()


def test_extract_releases_histories_of_groups_only(flat, histories):
    def traits(rows):
        age = rows[0].age
        return rows[0].encounter_datetime.year, None if age is None else age // 10 * 10, rows[0].location_id

    left, shown = {p: traits(rows) for p, rows in histories.items()}, {}
    for known in (3, 2, 1):
        sizes = Counter(t[:known] for t in left.values())
        for person, t in list(left.items()):
            if sizes[t[:known]] >= 5:
                shown[person] = t[:known] + (None,) * (3 - known)
                del left[person]
    listed = [r.column for r in profile_rules("current") if r.kind == CODED or r.column in ("gravida", "parity")]
    expected = {}
    for person, (year, band, place) in shown.items():
        start = histories[person][0].encounter_datetime.date()
        for seq, r in enumerate(histories[person], 1):
            codes = [f"{c}={r[c]}" for c in listed if r[c] is not None]
            expected[pseudonym(person), seq] = ((r.encounter_datetime.date() - start).days, r.encounter_type, place, year, band, codes)
    got = research.research_extract(flat, SECRET).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected
    assert len(got) == len(expected)
    assert left and {None} < {place for _, _, place in shown.values()}


def test_extracts_with_secrets_of_their_own_share_no_pseudonym(flat):
    few = flat.where(F.year("encounter_datetime") == 2020)
    one, other = ({r.pseudonym for r in research.research_extract(few).collect()} for _ in range(2))
    assert one and not one & other


@pytest.mark.parametrize("secret", [b"short", b"x" * 64, b"longer than one block " * 5])
def test_keyed_digest_is_hmac(spark, secret):
    row = spark.range(7, 8).select(research.keyed_digest(F.col("id"), secret)).first()
    assert row[0] == pseudonym(7, secret)


def test_risks_rank_missed_appointments_first(spark):
    got = jobs.missed_appointment_risk(spark, os.path.join(data_root(), "sf0.01")).collect()
    missed, kept = ([r.risk for r in got if r.missed is outcome] for outcome in (True, False))
    pairs = sum((m > k) + (m == k) / 2 for m in missed for k in kept)
    assert pairs / (len(missed) * len(kept)) >= 0.6
    assert all(0 <= r.risk <= 1 for r in got)


def test_outcomes_of_appointments(spark, flat, histories):
    since, cutoff, grace = dt.datetime(2022, 1, 1), dt.datetime(2024, 6, 30), dt.timedelta(days=30)
    expected = {}
    for r in (r for rows in histories.values() for r in rows):
        due, came = r.screening_rtc_date, r.next_clinical_datetime_cervical_cancer_screening
        if r.encounter_type == 69 and due is not None and due >= since:
            expected[r.encounter_id] = (came is None or came > due + grace) if due + grace < cutoff else None
    got = risk.missed_appointment_risk(risk.appointments(flat), since, cutoff).collect()
    assert {r.encounter_id: r.missed for r in got} == expected
    assert len(got) == len(expected)


def test_later_visits_change_no_risk(spark, flat):
    learn, until = dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1)
    cut = F.col("encounter_datetime") < F.lit(until)
    nothing = F.lit(None).cast("timestamp_ntz")
    came = "next_clinical_datetime_cervical_cancer_screening"
    earlier = flat.where(cut).withColumn(came, F.when(F.col(came) < F.lit(until), F.col(came)).otherwise(nothing))
    with_all, without = (
        {r.encounter_id: r.risk for r in risk.missed_appointment_risk(risk.appointments(rows), learn, until).collect()}
        for rows in (flat, earlier)
    )
    assert without and all(with_all[k] == pytest.approx(v, abs=1e-6) for k, v in without.items())


@pytest.mark.parametrize("outcomes, expected", [([], 0.5), ([True, True], 1.0), ([False], 0.0)])
def test_risk_without_two_outcomes_to_learn_from(spark, outcomes, expected):
    due = [(dt.datetime(2021, 1, 1), missed) for missed in outcomes] + [(dt.datetime(2023, 1, 1), True)]
    schema = "encounter_id bigint, person_id bigint, location_id int, screening_rtc_date timestamp_ntz, settled timestamp_ntz, missed boolean"
    rows = spark.createDataFrame([(i, i, 1, when, when, missed) for i, (when, missed) in enumerate(due)], schema)
    got = risk.missed_appointment_risk(rows, dt.datetime(2022, 1, 1), dt.datetime(2024, 1, 1)).collect()
    assert [(r.encounter_id, r.missed, r.risk) for r in got] == [(len(outcomes), True, expected)]
