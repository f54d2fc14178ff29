"""Form fields, decode rejects and unknown answer codes checked against a
plain-Python reading of the packed strings on every distinct encounter."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from screenflat import jobs
from screenflat.operators.rules import CODED, DT, STR, TIMES, VALUES, form_rules

ENTRY = re.compile(r"!!([0-9]+=.*?)!!(?= ## |\Z)", re.S)
NUMBER = re.compile(r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")
RANGES = {"tinyint": (-128, 127), "smallint": (-32768, 32767), "int": (-(2**31), 2**31 - 1)}


def entries(packed):
    return None if packed is None else ENTRY.findall(packed)


def values(es, concept):
    p = concept + "="
    return [e[len(p):] for e in es if e.startswith(p)]


def parse_dt(text):
    if text is None or not DATE.match(text):
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def parse_num(text):
    m = NUMBER.match(text) if text is not None else None
    if not m:
        return None
    try:
        return Decimal(m.group(1))
    except InvalidOperation:
        return None


def decode(rule, obs, times):
    es, ts = entries(obs), entries(times)
    if es is None:
        return None
    vs = values(es, rule.concept)
    if rule.kind == CODED:
        for answer, code in rule.answers:
            if answer in vs:
                return str(code) if rule.type == STR else code
        return None
    if rule.kind == TIMES:
        if not vs or ts is None:
            return None
        tv = values(ts, rule.concept)
        return parse_dt(tv[0]) if tv else None
    assert rule.kind == VALUES
    if not vs:
        return None
    if rule.type == STR:
        return " ## ".join(vs)
    if rule.type == DT:
        return parse_dt(vs[0])
    n = parse_num(vs[0])
    if n is None:
        return None
    r = int(n.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    lo, hi = RANGES[rule.type]
    return r if lo <= r <= hi else None


@pytest.fixture(scope="module")
def encounters(spark, smoke_dir):
    root = os.path.join(os.path.dirname(smoke_dir), "sf0.01")
    rows = jobs.read_table(spark, root, "flat_obs").distinct().collect()
    return root, rows


@pytest.mark.parametrize("form, job", [(69, "screening_form_fields"), (70, "dysplasia_form_fields"),
                                        (147, "pathology_form_fields")])
def test_form_fields(spark, encounters, form, job):
    root, rows = encounters
    got = {r["encounter_id"]: r for r in getattr(jobs, job)(spark, root).collect()}
    rules = form_rules(form)
    mine = [r for r in rows if r["encounter_type"] == form]
    assert sorted(got) == sorted(r["encounter_id"] for r in mine)
    for r in mine:
        g = got[r["encounter_id"]]
        for rule in rules:
            assert g[rule.column] == decode(rule, r["obs"], r["obs_datetimes"]), (r["encounter_id"], rule.column)


def test_decode_rejects(spark, encounters):
    root, rows = encounters
    expected = set()
    for r in rows:
        if r["encounter_type"] not in (69, 70, 147):
            continue
        es = entries(r["obs"])
        if es is None:
            continue
        for rule in form_rules(r["encounter_type"]):
            if rule.kind != VALUES or rule.type == STR:
                continue
            vs = values(es, rule.concept)
            if not vs:
                continue
            key = (r["encounter_id"], r["encounter_type"], rule.column, int(rule.concept), vs[0])
            if rule.type == DT:
                if parse_dt(vs[0]) is None:
                    expected.add(key + ("unparsable",))
            else:
                n = parse_num(vs[0])
                if n is None:
                    expected.add(key + ("unparsable",))
                else:
                    q = int(n.quantize(Decimal(1), rounding=ROUND_HALF_UP))
                    lo, hi = RANGES[rule.type]
                    if not lo <= q <= hi:
                        expected.add(key + ("out_of_range",))
            if len(vs) > 1:
                expected.add(key + ("extra_values",))
    got = {tuple(x) for x in jobs.observation_decode_rejects(spark, root).select(
        "encounter_id", "encounter_type", "field", "concept_id", "raw_value", "reason").collect()}
    assert got == expected


def test_unknown_answer_codes(spark, encounters):
    root, rows = encounters
    n_entries, n_enc = Counter(), defaultdict(set)
    for r in rows:
        if r["encounter_type"] not in (69, 70, 147):
            continue
        es = entries(r["obs"])
        if es is None:
            continue
        for rule in form_rules(r["encounter_type"]):
            if rule.kind != CODED:
                continue
            known = {a for a, _ in rule.answers}
            for v in values(es, rule.concept):
                if v not in known:
                    key = (rule.column, int(rule.concept), v)
                    n_entries[key] += 1
                    n_enc[key].add(r["encounter_id"])
    expected = {k + (n, len(n_enc[k])) for k, n in n_entries.items()}
    got = {tuple(x) for x in jobs.unknown_answer_codes(spark, root).select(
        "field", "concept_id", "raw_value", "n_entries", "n_encounters").collect()}
    assert got == expected


def legacy_first(obs, concept):
    marker = f"!!{concept}="
    if obs is None or marker not in obs:
        return None
    tail = obs[obs.index(marker):]
    cut = tail.split(" ## ", 1)[0]
    return cut.replace(marker, "").replace("!!", "")


def decode_any(rule, obs, times, form):
    """A plain reading of any profile's rule."""
    from screenflat.operators.rules import ALWAYS_NULL, DIGITS, FIRST

    if rule.kind == ALWAYS_NULL:
        return None
    if rule.forms is not None and form not in rule.forms:
        return None
    if rule.kind == FIRST:
        text = legacy_first(obs, rule.concept)
        return parse_dt(text) if rule.type == DT else text
    if rule.kind == DIGITS:
        m = re.match(r"[0-9]+", legacy_first(obs, rule.concept) or "")
        if not m:
            return None
        number = int(m.group(0))
        return float(number) if rule.type == "float" else number
    if rule.anywhere:
        return next((code for answer, code in rule.answers if f"!!{rule.concept}={answer}!!" in (obs or "")), None)
    es, ts = entries(obs), entries(times)
    if es is None:
        return None
    vs = values(es, rule.concept)
    if rule.when_answer is not None:
        if rule.when_answer not in vs:
            return None
    elif rule.read_concept is not None and not vs:
        return None
    read = rule.read_concept or rule.concept
    if rule.kind == CODED:
        for answer, code in rule.answers:
            hit = any(v.startswith(answer) for v in vs) if rule.prefix_match else answer in vs
            if hit:
                return str(code) if rule.type == STR else code
        return None
    if rule.kind == TIMES:
        if not vs or ts is None:
            return None
        tv = values(ts, read)
        return parse_dt(tv[0]) if tv else None
    rv = values(es, read)
    if not rv:
        return None
    if rule.type == STR:
        return " ## ".join(rv)
    if rule.type == DT:
        return parse_dt(rv[0])
    n = parse_num(rv[0])
    if n is None:
        return None
    r = int(n.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    lo, hi = RANGES[rule.type]
    return r if lo <= r <= hi else None


@pytest.mark.parametrize("profile", ["legacy", "form_scoped", "current"])
def test_profiles_decode_like_a_plain_reading(spark, encounters, profile):
    from screenflat.operators.decode import decode_fields
    from screenflat.operators.rules import profile_rules

    root, rows = encounters
    mine = [r for r in rows if r["encounter_type"] in (69, 70, 147)]
    df = spark.createDataFrame(
        [(r["encounter_id"], r["encounter_type"], r["obs"], r["obs_datetimes"]) for r in mine],
        "encounter_id bigint, encounter_type int, obs string, obs_datetimes string",
    )
    got = {r["encounter_id"]: r for r in decode_fields(df, profile).collect()}
    for r in mine:
        g = got[r["encounter_id"]]
        for rule in profile_rules(profile):
            want = decode_any(rule, r["obs"], r["obs_datetimes"], r["encounter_type"])
            assert g[rule.column] == want, (profile, r["encounter_id"], rule.column, g[rule.column], want)
