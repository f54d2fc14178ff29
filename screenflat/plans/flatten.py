"""The flat table: one row per programme encounter, decoded and linked.

``flatten_encounters`` is the whole transform from source tables to flat
rows, built as one lazy plan:

1. scan forms 69/70/147 (the type filter reaches the Parquet scan) and decode
   every field of the profile in one projection, before any shuffle, so the
   long packed strings never cross the network;
2. append lab rows, which take part in the links but are never output;
3. order each patient's timeline and attach the neighbour links: one hash
   exchange on the patient, one sort, one window operator;
4. keep the form rows of non-test patients that have a person record (age is
   computed on the person side), then keep rows whose location is a known
   facility.  The location join comes after the windows on purpose: labs and
   rows with unknown locations still appear in their neighbours' links.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenflat.functions.dates import age_on
from screenflat.operators.cohorts import exclude_test_patients, exclude_test_rows, restrict_to_cohort
from screenflat.operators.decode import decode_fields
from screenflat.operators.rules import RTC_COLUMN, FieldRule, profile_rules
from screenflat.operators.timeline import (
    DEFAULT_SPLIT_ROWS,
    attach_location,
    link_timeline,
    scan_form_encounters,
    scan_lab_events,
    union_timeline,
)
from screenflat.sources.tables import Sources, spread_for_cpu_work

LINK_SUFFIX = "_cervical_cancer_screening"

# Header columns of the flat table, in order, with their types.
HEADER_COLUMNS = (
    ("date_created", "timestamp"),
    ("person_id", "bigint"),
    ("encounter_id", "bigint"),
    ("encounter_type", "int"),
    ("encounter_datetime", "timestamp_ntz"),
    ("visit_id", "bigint"),
    ("location_id", "int"),
    ("location_uuid", "string"),
    ("uuid", "string"),
    ("age", "int"),
)

# Link columns, a prev_ and a next_ version of each, pair by pair.
LINK_COLUMNS = (
    ("prev_encounter_datetime", "timestamp_ntz"),
    ("next_encounter_datetime", "timestamp_ntz"),
    ("prev_encounter_type", "int"),
    ("next_encounter_type", "int"),
    ("prev_clinical_datetime", "timestamp_ntz"),
    ("next_clinical_datetime", "timestamp_ntz"),
    ("prev_clinical_location_id", "int"),
    ("next_clinical_location_id", "int"),
    ("prev_clinical_rtc_date", "timestamp_ntz"),
    ("next_clinical_rtc_date", "timestamp_ntz"),
)


def flat_schema(profile: str = "current") -> list[tuple[str, str]]:
    """Output columns of the flat table for a profile, in order, with types."""
    fields = [(r.column, r.type) for r in profile_rules(profile)]
    links = [(name + LINK_SUFFIX, t) for name, t in LINK_COLUMNS]
    return list(HEADER_COLUMNS) + fields + links


def linked_timeline(
    sources: Sources,
    profile: str = "current",
    cohort: DataFrame | None = None,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    people: DataFrame | None = None,
) -> DataFrame:
    """Decoded form rows and lab rows of every patient (or of ``cohort``) but
    test patients, ordered and linked; see ``link_timeline`` for ``people``."""
    forms = scan_form_encounters(sources.flat_obs)
    labs = scan_lab_events(sources.flat_lab_obs).drop("obs", "obs_datetimes")
    # Patients are cut over all rows: a few cuts too many cost less than
    # finding the cohort or the test patients again.
    rtc = RTC_COLUMN[profile]
    slim = union_timeline(decode_fields(forms, [r for r in profile_rules(profile) if r.column == rtc]), labs)
    if cohort is None:
        forms, labs = exclude_test_rows([forms, labs], sources.person_attribute)
    else:
        cohort = exclude_test_patients(cohort.select("person_id"), sources.person_attribute)
        forms, labs = restrict_to_cohort(forms, cohort), restrict_to_cohort(labs, cohort)
    decoded = decode_fields(spread_for_cpu_work(forms, scan=sources.flat_obs), profile)
    # The links don't read the other fields, which travel as one column.
    timeline = union_timeline(decoded, labs)
    fields = [r.column for r in profile_rules(profile) if r.column != rtc]
    packed = timeline.select(*(c for c in timeline.columns if c not in fields), F.struct(*fields).alias("fields"))
    linked = link_timeline(packed, rtc, split_rows, people=people, slim=slim)
    return linked.select(*(c for c in linked.columns if c != "fields"), "fields.*")


def flatten_encounters(
    sources: Sources,
    profile: str = "current",
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    cohort: DataFrame | None = None,
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Flat rows for every eligible patient, or for the patients of ``cohort``.

    ``as_of`` is the run date ages are computed on (default: today); ``run_ts``
    stamps ``date_created`` (default: now).
    """
    as_of = as_of or dt.date.today()
    run_ts = run_ts or dt.datetime.now()
    # Every person record but test patients; voided or dead persons stay.
    people = sources.person.select("person_id", age_on(F.col("birthdate"), as_of).alias("age"))
    linked = linked_timeline(sources, profile, cohort, split_rows, people)
    placed = attach_location(linked.where(F.col("is_clinical")), sources.clinic_location)
    return conform_flat_schema(placed, profile, run_ts)


def conform_flat_schema(df: DataFrame, profile: str, run_ts: dt.datetime) -> DataFrame:
    """Project to the flat table's columns, by name and with their types."""
    values = {"date_created": "_run_ts", "uuid": "location_uuid"} | {name + LINK_SUFFIX: name for name, _ in LINK_COLUMNS}
    columns = [f"CAST(`{values.get(name, name)}` AS {spark_type}) AS `{name}`" for name, spark_type in flat_schema(profile)]
    return df.withColumn("_run_ts", F.lit(run_ts).cast("timestamp")).selectExpr(*columns)


def listed_fields_sql(rules: Iterable[FieldRule]) -> str:
    """SQL for the rules' fields that are not NULL, as ``column=value`` texts."""
    present = ", ".join(f"concat('{r.column}=', CAST(`{r.column}` AS STRING))" for r in rules)
    return f"array_compact(array({present}))"


def gathered_fields(flat: DataFrame, profile: str = "current") -> DataFrame:
    """The flat table with its decoded fields in one column: ``form_fields``
    lists those that are not NULL as ``column=value``, in column order."""
    return flat.selectExpr(
        *[name for name, _ in HEADER_COLUMNS],
        f"{listed_fields_sql(profile_rules(profile))} AS form_fields",
        *[f"{name}{LINK_SUFFIX} AS {name}" for name, _ in LINK_COLUMNS],
    )
