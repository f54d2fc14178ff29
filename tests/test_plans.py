"""Plan shape of the flat table: pushed-down form filter, no Python UDF, no
unpartitioned window, one shuffle feeding all timeline windows; and results
that do not depend on input order or partitioning."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from screenflat.operators.decode import decode_fields
from screenflat.operators.rules import CODED, STR, VALUES, profile_rules
from screenflat.plans.flatten import flatten_encounters
from screenflat.sources.tables import load_sources

RUN = dt.datetime(2024, 6, 30)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flat_table_plan_shape(spark, smoke_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(flatten_encounters(load_sources(spark, smoke_dir), run_ts=RUN))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert re.search(r"PushedFilters: \[In\(encounter_type, \[147,69,70\]\)", plan)
    windows = re.findall(r"Window \[.*?\], \[(.*?)\]", plan)
    assert windows and all(keys.strip() for keys in windows)
    # Exchanges feeding the windows: exactly one hash exchange on the patient.
    below_window = plan[plan.index("Window ["):]
    hashed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", below_window.split("BroadcastExchange")[0])
    assert len(hashed) == 1 and hashed[0].startswith("person_id")


def test_flat_table_ignores_input_order(spark, smoke_dir):
    sources = load_sources(spark, smoke_dir)
    shuffled = sources.with_(
        flat_obs=sources.flat_obs.repartition(7, F.rand(11)),
        flat_lab_obs=sources.flat_lab_obs.repartition(3, F.rand(5)),
        person=sources.person.repartition(4),
    )

    def content(df):
        return sorted(tuple(r) for r in df.collect())

    assert content(flatten_encounters(shuffled, run_ts=RUN)) == content(flatten_encounters(sources, run_ts=RUN))


def test_coded_fields_do_not_go_through_the_entries_one_by_one(spark, smoke_dir):
    coded = [r for r in profile_rules("current") if r.kind == CODED][:2]
    plan = _plan(decode_fields(load_sources(spark, smoke_dir).flat_obs, coded, keep=["encounter_id"]))
    assert "array_contains" in plan and "lambda" not in plan


def test_numbers_and_dates_find_their_first_value_without_listing_all(spark, smoke_dir):
    typed = [r for r in profile_rules("current") if r.kind == VALUES and r.type != STR][:4]
    plan = _plan(decode_fields(load_sources(spark, smoke_dir).flat_obs, typed, keep=["encounter_id"]))
    assert "array_position" in plan and "filter(" not in plan and "Contains(" not in plan
