"""Decoding edge cases, rule-table sizes and a sample of codes checked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from screenflat.functions.dates import age_on
from screenflat.operators.decode import decode_fields
from screenflat.operators.rules import CODED, PROFILES, profile_rules
from screenflat.functions import observations as ob

SCHEMA = "encounter_id bigint, encounter_type int, obs string, obs_datetimes string"


def decode(spark, rows, profile="current"):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["encounter_id"]: r for r in decode_fields(df, profile).collect()}


@pytest.mark.parametrize(
    "profile, fields, coded, rules",
    [("current", 69, 39, 188), ("legacy", 54, 32, 219), ("form_scoped", 68, 29, 140)],
)
def test_rule_table_sizes(profile, fields, coded, rules):
    table = profile_rules(profile)
    assert len(table) == fields
    assert sum(r.kind == CODED for r in table) == coded
    assert sum(len(r.answers) for r in table) == rules
    assert len({r.column for r in table}) == fields


def test_hand_checked_codes():
    by_name = {r.column: r for r in PROFILES["current"]}
    assert dict(by_name["hiv_status"].answers) == {"664": 1, "703": 2, "1067": 3}
    assert by_name["gynp_biopsy_cervix_result"].answers[3] == ("7216", 4)
    assert by_name["follow_up_plan"].answers[-1] == ("7499", 6)
    legacy = {r.column: r for r in PROFILES["legacy"]}
    assert legacy["cur_visit_type"].answers[2] == ("1246", 3)
    assert legacy["endometrium_biopsy_exam_findings"].answers[1] == ("8276", 2)


def test_numbers_dates_and_text(spark):
    # Made-up observation strings covering dirty values.
    rows = [
        (1, 69, "!!5624=3.7!! ## !!1053=abc!! ## !!7029=0000-00-00!!", None),
        (2, 69, "!!5624=300!! ## !!1053= 2!! ## !!7029=2024-01-02!! ## !!7029=2024-05-06!!", None),
        (3, 69, "!!7222=a ## b!! ## !!5096=2024-02-03 00:00:00!!", None),
        (4, 69, None, None),
        (5, 69, "", None),
        (6, 69, "!!11839=1246!! ## !!1839=12460!!", None),
        (7, 69, "!!5624=-1!! ## !!1053=2,5!! ## !!5096=2024-13-45!!", None),
    ]
    got = decode(spark, rows)
    assert (got[1]["gravida"], got[1]["parity"], got[1]["actual_scheduled_visit_date"]) == (4, None, None)
    assert (got[2]["gravida"], got[2]["parity"]) == (None, 2)
    assert got[2]["actual_scheduled_visit_date"] == dt.datetime(2024, 1, 2)
    assert got[3]["screening_assessment_notes"] == "a ## b"
    assert got[3]["screening_rtc_date"] == dt.datetime(2024, 2, 3)
    for i in (4, 5):
        assert all(v is None for k, v in got[i].asDict().items() if k not in ("encounter_id", "encounter_type"))
    assert got[6]["cur_visit_type"] is None
    assert (got[7]["gravida"], got[7]["parity"], got[7]["screening_rtc_date"]) == (-1, None, None)

    legacy = decode(spark, rows, "legacy")
    assert (legacy[1]["gravida"], legacy[2]["gravida"]) == (3, 300)
    assert legacy[3]["via_assessment_notes"] == "a"


def test_legacy_rules_read_the_packed_string(spark):
    rows = [
        (1, 69, "!!5624=none!! ## !!5624=3!!", None),  # only the first value counts
        (2, 69, "!!1915=told that !!6709=703!! before!!", None),  # an answer quoted in a note
    ]
    got = decode(spark, rows, "legacy")
    assert got[1]["gravida"] is None and got[2]["hiv_status"] == 2
    assert decode(spark, rows)[2]["hiv_status"] is None


def test_form_scope_and_prefix_rules(spark):
    rows = [(1, 70, "!!7484=11150!! ## !!6709=703!!", None)]
    assert decode(spark, rows, "form_scoped")[1]["dysplasia_cervix_impression"] == 1
    current = decode(spark, rows)
    assert current[1]["dysp_visual_impression_cervix"] is None
    assert current[1]["hiv_status"] is None
    assert decode(spark, rows, "legacy")[1]["hiv_status"] == 2


def test_first_rule_wins_whatever_the_entry_order(spark):
    rows = [(1, 147, "!!7645=7216!! ## !!7645=7424!!", None), (2, 70, "!!7477=7474!!", None)]
    got = decode(spark, rows)
    assert got[1]["gynp_biopsy_cervix_result"] == 2
    assert got[2]["dysp_cervical_lesion_size"] == 1


def test_entry_parsing_keeps_values_exactly(spark):
    # Made-up free text with separators, markers, accents and line breaks.
    text = "!!1=a ## b!! ## !!2=x!!y!! ## !!3=!! ## junk ## !!4=Ünïcode\nline !! ## !!5=end!!!"
    df = spark.createDataFrame([(text,)], "obs string")
    entries = df.select(ob.entry_list(df.obs).alias("e")).first()["e"]
    assert entries == ["1=a ## b", "2=x!!y", "3=", "4=Ünïcode\nline ", "5=end!"]


@pytest.mark.parametrize(
    "birth, age",
    [
        (dt.date(2024, 1, 30), 0),  # five whole months
        (dt.date(2023, 12, 30), 1),  # six whole months round up
        (dt.date(1984, 7, 1), 39),
        (dt.date(1984, 6, 30), 40),
        (dt.date(2025, 1, 1), -1),  # six months ahead: -0.5 rounds away from zero
        (None, None),
    ],
)
def test_age(spark, birth, age):
    df = spark.createDataFrame([(birth,)], "b date")
    assert df.select(age_on(df.b, dt.date(2024, 6, 30)).alias("a")).first()["a"] == age
