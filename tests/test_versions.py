"""The comparison of codes agrees with the flat tables of the profiles."""

from __future__ import annotations

from collections import Counter

from screenflat import jobs
from screenflat.plans.versions import coded_fields, table_diff


def test_compared_codes_equal_those_of_the_flat_tables(spark, smoke_dir):
    found = jobs.profile_code_comparison(spark, smoke_dir).collect()
    assert {r["field"] for r in found} == {r.column for r in coded_fields()}
    flat = {
        "current": jobs.flatten_screening_encounters(spark, smoke_dir).collect(),
        "legacy": jobs.legacy_flat_encounters(spark, smoke_dir).collect(),
        "form_scoped": jobs.form_scoped_flat_encounters(spark, smoke_dir).collect(),
    }
    for profile, rows in flat.items():
        for rule in coded_fields():
            mine = [r for r in found if r["field"] == rule.column]
            name = rule.column if profile == "current" else mine[0][f"{profile}_field"]
            if name is None:
                assert all(r[f"{profile}_value"] is None for r in mine)
                continue
            counted = Counter()
            for r in mine:
                counted[r[f"{profile}_value"]] += r["n_encounters"]
            plain = Counter(None if r[name] is None else str(r[name]) for r in rows if r["encounter_type"] in rule.forms)
            assert counted == plain, (profile, rule.column)


def test_rows_are_compared_whole_before_their_columns(spark):
    schema = "encounter_id bigint, person_id bigint, date_created string, a string, b int"
    old = spark.createDataFrame([(1, 1, "x", None, 1), (2, 1, "x", "v", None), (3, 2, "x", "v", 3)], schema)
    new = spark.createDataFrame([(1, 1, "y", None, 1), (2, 1, "y", "v", 2), (4, 2, "y", None, None)], schema)
    diff = table_diff(old, new)
    found = {r["encounter_id"]: (r["person_id"], r["side"], r["changed_columns"]) for r in diff.collect()}
    assert found == {2: (1, "changed", ["b"]), 3: (2, "primary_only", []), 4: (2, "shadow_only", [])}
    counted = diff.groupBy("side").count()._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in counted
