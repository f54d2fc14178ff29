"""Comparing table versions: the rule profiles against each other, and a
shadow build against the primary table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenflat.functions.dates import instant
from screenflat.operators.cohorts import exclude_test_rows
from screenflat.operators.decode import field_column, with_entries
from screenflat.operators.rules import ALWAYS_NULL, CODED, PROFILES, PROGRAMME_FORMS, FieldRule
from screenflat.plans.observations import ROW_KEY, drop_copies, with_row_key
from screenflat.sources.tables import Sources

OLDER_PROFILES = ("legacy", "form_scoped")


def coded_fields() -> list[FieldRule]:
    """The current profile's coded fields: those whose codes a migration translates."""
    return [r for r in PROFILES["current"] if r.kind == CODED]


def older_rule(rule: FieldRule, profile: str) -> FieldRule | None:
    """The field of an older profile that reads the same concept on the same
    form, whatever its name.  Of several, the one named alike, then a coded one,
    then the one that shares most answers."""
    forms, answers = set(rule.forms or PROGRAMME_FORMS), {a for a, _ in rule.answers}
    stem = rule.column.removeprefix("dysp_").removeprefix("gynp_")
    alike = [
        r
        for r in PROFILES[profile]
        if r.kind != ALWAYS_NULL
        and (r.column == rule.column or (r.concept == rule.concept and (r.forms is None or forms & set(r.forms))))
    ]
    return max(
        alike,
        key=lambda r: (r.column == rule.column, r.column == stem, r.kind == CODED, len(answers & {a for a, _ in r.answers})),
        default=None,
    )


def profile_code_comparison(sources: Sources) -> DataFrame:
    """What the three profiles make of the same encounters, per coded field.

    Covers the encounters that reach the flat table.  One row per (field, form,
    legacy value, form-scoped value, current value) with the names the older
    profiles give the field (NULL: none reads it), the number of encounters, and
    whether the current value equals each older one.  Every encounter is decoded
    under all profiles in one projection, so the packed strings are parsed once.
    """
    forms = sources.flat_obs.where(F.col("encounter_type").isin(list(PROGRAMME_FORMS)))
    (forms,) = exclude_test_rows([forms], sources.person_attribute)
    forms = forms.join(sources.clinic_location.select("location_id"), "location_id", "left_semi")
    forms = forms.join(sources.person.select("person_id"), "person_id", "left_semi")
    rows = with_entries(with_row_key(forms).select("encounter_id", "encounter_type", "obs", "obs_datetimes", ROW_KEY))
    compared = []
    for rule in coded_fields():
        older = [(p, older_rule(rule, p)) for p in OLDER_PROFILES]
        names = [F.lit(r.column if r else None).cast("string").alias(f"{p}_field") for p, r in older]
        values = [(field_column(r) if r else F.lit(None)).cast("string").alias(f"{p}_value") for p, r in older]
        current = field_column(rule).cast("string").alias("current_value")
        of_form = F.col("encounter_type").isin(list(rule.forms or PROGRAMME_FORMS))
        compared.append(F.when(of_form, F.struct(F.lit(rule.column).alias("field"), *names, *values, current)))
    decoded = drop_copies(rows.select("encounter_id", "encounter_type", ROW_KEY, F.array_compact(F.array(*compared)).alias("_f")))
    # The outer generator keeps an inferred non-empty test (which would
    # decode every field again) from being pushed below the de-duplication.
    exploded = decoded.select("encounter_type", F.inline_outer("_f")).where(F.col("field").isNotNull())
    counted = exploded.groupBy(
        "field", "encounter_type", "legacy_field", "form_scoped_field", "legacy_value", "form_scoped_value", "current_value"
    ).agg(F.count(F.lit(1)).alias("n_encounters"))
    return counted.withColumns(
        {f"{p}_equals_current": F.col(f"{p}_value").eqNullSafe(F.col("current_value")) for p in OLDER_PROFILES}
    )


def primary_sources_as_of(sources, cutoff: dt.datetime):
    """Sources as they stood at ``cutoff``: observation and lab rows created
    at or before it."""
    c = instant(cutoff)
    return sources.with_(
        flat_obs=sources.flat_obs.where(F.col("max_date_created") <= c),
        flat_lab_obs=sources.flat_lab_obs.where(F.col("max_date_created") <= c),
    )


def table_diff(primary: DataFrame, shadow: DataFrame, ignore: tuple[str, ...] = ("date_created",)) -> DataFrame:
    """Encounters only in one table, or in both with different values.

    ``changed_columns`` lists differing columns in output order (NULLs equal).
    Both sides are hash-partitioned on ``encounter_id`` for one equi-join.
    """
    cols = [c for c in shadow.columns if c not in ignore and c != "encounter_id"]
    p = primary.select("encounter_id", F.struct(*cols).alias("_p"))
    s = shadow.select("encounter_id", F.struct(*cols).alias("_s"))
    # Whole rows are compared first: column by column only those that differ.
    joined = p.join(s, "encounter_id", "full_outer").where(~F.col("_p").eqNullSafe(F.col("_s")))
    differs = [F.when(~F.col("_p")[c].eqNullSafe(F.col("_s")[c]), F.lit(c)) for c in cols]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    side = (
        F.when(F.col("_s").isNull(), F.lit("primary_only"))
        .when(F.col("_p").isNull(), F.lit("shadow_only"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        "encounter_id",
        F.coalesce(F.col("_s")["person_id"], F.col("_p")["person_id"]).alias("person_id"),
        side.alias("side"),
        F.when(side == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
