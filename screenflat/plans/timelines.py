"""Timeline views: the rows the flat table is linked over, and their links.

They cover every patient who is not a test patient, including patients with
only labs or without a person record, and every form row whatever its
location; the flat table later drops some of these rows, but they stay
neighbours in its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenflat.operators.cohorts import exclude_test_rows
from screenflat.operators.decode import decode_fields
from screenflat.operators.rules import RTC_COLUMN, profile_rules
from screenflat.operators.timeline import (
    DEFAULT_SPLIT_ROWS,
    TIMELINE_COLUMNS,
    link_timeline,
    scan_form_encounters,
    scan_lab_events,
    union_timeline,
)

_LINK_KEY = ("person_id", "encounter_id", "seq")


def form_encounter_scan(flat_obs: DataFrame) -> DataFrame:
    """Distinct programme form encounters as clinical timeline rows."""
    return scan_form_encounters(flat_obs).select(*TIMELINE_COLUMNS).distinct()


def lab_timeline_rows(flat_lab_obs: DataFrame) -> DataFrame:
    """Distinct lab results shaped as non-clinical timeline rows."""
    return scan_lab_events(flat_lab_obs).select(*TIMELINE_COLUMNS).distinct()


def rtc_timeline(flat_obs: DataFrame, flat_lab_obs: DataFrame, profile: str = "current") -> DataFrame:
    """Form and lab rows with only the return-to-clinic date decoded."""
    rtc_name = RTC_COLUMN[profile]
    rtc_rules = [r for r in profile_rules(profile) if r.column == rtc_name]
    forms = decode_fields(scan_form_encounters(flat_obs), rtc_rules)
    labs = scan_lab_events(flat_lab_obs).drop("obs", "obs_datetimes")
    return union_timeline(forms, labs)


def linked_rows(
    flat_obs: DataFrame,
    flat_lab_obs: DataFrame,
    person_attribute: DataFrame,
    profile: str = "current",
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Every non-test patient's timeline, ordered and linked (copies once)."""
    timeline = rtc_timeline(*exclude_test_rows([flat_obs, flat_lab_obs], person_attribute), profile)
    slim = rtc_timeline(flat_obs, flat_lab_obs, profile)
    return link_timeline(timeline, rtc_col=RTC_COLUMN[profile], split_rows=split_rows, slim=slim)


def patient_timeline_order(linked: DataFrame) -> DataFrame:
    """Each patient's rows numbered in timeline order."""
    return linked.select(
        "person_id", "encounter_id", "encounter_type", "encounter_datetime", "is_clinical", "seq", "n_rows"
    )


def encounter_neighbour_links(linked: DataFrame) -> DataFrame:
    """The adjacent row of any kind before and after each row."""
    return linked.select(
        *_LINK_KEY,
        "prev_encounter_datetime",
        "prev_encounter_type",
        "next_encounter_datetime",
        "next_encounter_type",
    )


def clinical_neighbour_links(linked: DataFrame) -> DataFrame:
    """The nearest earlier and later clinical row of each row."""
    return linked.select(
        *_LINK_KEY,
        "prev_clinical_datetime",
        "prev_clinical_location_id",
        "prev_clinical_rtc_date",
        "next_clinical_datetime",
        "next_clinical_location_id",
        "next_clinical_rtc_date",
    )


def clinical_context_carry_forward(linked: DataFrame) -> DataFrame:
    """The clinical context in force at each row, labs included."""
    return linked.select(
        *_LINK_KEY,
        "is_clinical",
        "clinical_datetime",
        "clinical_location_id",
        "clinical_rtc_date",
    )


def patient_age_as_of(person: DataFrame, as_of) -> DataFrame:
    """Each person's age on ``as_of`` as the flat table reports it."""
    from screenflat.functions.dates import age_on

    return person.select("person_id", "birthdate", age_on(F.col("birthdate"), as_of).alias("age"))


# Reference SQL (DuckDB) over the source tables.
FORM_ENCOUNTER_SCAN_SQL = """
SELECT DISTINCT person_id, visit_id, encounter_id, encounter_datetime, encounter_type, location_id,
       obs, obs_datetimes, true AS is_clinical, 10 AS sort_index
FROM flat_obs WHERE encounter_type IN (69, 70, 147)
"""

LAB_TIMELINE_ROWS_SQL = """
SELECT DISTINCT person_id, CAST(NULL AS BIGINT) AS visit_id, encounter_id, test_datetime AS encounter_datetime,
       encounter_type, CAST(NULL AS INTEGER) AS location_id, obs, CAST(NULL AS VARCHAR) AS obs_datetimes,
       false AS is_clinical, 1 AS sort_index
FROM flat_lab_obs
"""

# The linked timeline: form and lab rows of non-test patients in timeline
# order, with the return-to-clinic date of screening forms.
_TIMELINE_CTE = r"""
tp AS (
  SELECT DISTINCT person_id FROM person_attribute
  WHERE person_attribute_type_id = 28 AND voided = 0 AND lower(rtrim(value)) = 'true'
),
forms AS (
  SELECT DISTINCT person_id, encounter_id, encounter_type, encounter_datetime, location_id, obs
  FROM flat_obs WHERE encounter_type IN (69, 70, 147)
),
rows AS (
  SELECT person_id, encounter_id, encounter_type, encounter_datetime, location_id, true AS is_clinical,
         10 AS sort_index,
         CASE WHEN encounter_type = 69 THEN list_transform(list_filter(
              regexp_extract_all(obs, '(?s)!!([0-9]+=.*?)!!(?: ## |$)', 1),
              lambda x: starts_with(x, '5096=')), lambda x: substr(x, 6))[1] END AS rtc_text
  FROM forms
  UNION ALL
  SELECT DISTINCT person_id, encounter_id, encounter_type, test_datetime, CAST(NULL AS INTEGER), false, 1,
         CAST(NULL AS VARCHAR)
  FROM flat_lab_obs
),
t AS (
  SELECT *,
         CASE WHEN regexp_full_match(rtc_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(rtc_text AS TIMESTAMP) END AS rtc,
         CAST(row_number() OVER w AS INTEGER) AS seq,
         CAST(count(*) OVER (PARTITION BY person_id) AS INTEGER) AS n_rows
  FROM rows WHERE person_id NOT IN (SELECT person_id FROM tp)
  WINDOW w AS (PARTITION BY person_id
               ORDER BY CAST(encounter_datetime AS DATE), sort_index, encounter_datetime, encounter_id)
),
c AS (
  SELECT *, CASE WHEN is_clinical THEN {'t': encounter_datetime, 'loc': location_id, 'rtc': rtc} END AS clin
  FROM t
)"""

PATIENT_TIMELINE_ORDER_SQL = f"""
WITH {_TIMELINE_CTE}
SELECT person_id, encounter_id, encounter_type, encounter_datetime, is_clinical, seq, n_rows FROM t
"""

ENCOUNTER_NEIGHBOUR_LINKS_SQL = f"""
WITH {_TIMELINE_CTE}
SELECT person_id, encounter_id, seq,
       lag(encounter_datetime) OVER w AS prev_encounter_datetime,
       lag(encounter_type) OVER w AS prev_encounter_type,
       lead(encounter_datetime) OVER w AS next_encounter_datetime,
       lead(encounter_type) OVER w AS next_encounter_type
FROM t WINDOW w AS (PARTITION BY person_id ORDER BY seq)
"""

CLINICAL_NEIGHBOUR_LINKS_SQL = f"""
WITH {_TIMELINE_CTE},
l AS (
  SELECT person_id, encounter_id, seq,
         last_value(clin IGNORE NULLS) OVER (PARTITION BY person_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p,
         first_value(clin IGNORE NULLS) OVER (PARTITION BY person_id ORDER BY seq
             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n
  FROM c
)
SELECT person_id, encounter_id, seq,
       p.t AS prev_clinical_datetime, p.loc AS prev_clinical_location_id, p.rtc AS prev_clinical_rtc_date,
       n.t AS next_clinical_datetime, n.loc AS next_clinical_location_id, n.rtc AS next_clinical_rtc_date
FROM l
"""

CLINICAL_CONTEXT_CARRY_FORWARD_SQL = f"""
WITH {_TIMELINE_CTE},
l AS (
  SELECT person_id, encounter_id, seq, is_clinical,
         last_value(clin IGNORE NULLS) OVER (PARTITION BY person_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM c
)
SELECT person_id, encounter_id, seq, is_clinical,
       k.t AS clinical_datetime, k.loc AS clinical_location_id, k.rtc AS clinical_rtc_date
FROM l
"""

PATIENT_AGE_AS_OF_SQL = """
WITH m AS (
  SELECT person_id, birthdate,
         CASE WHEN birthdate <= DATE '2024-06-30'
              THEN 12 * (2024 - year(birthdate)) + (6 - month(birthdate))
                   - CASE WHEN 30 < day(birthdate) THEN 1 ELSE 0 END
              ELSE -(12 * (year(birthdate) - 2024) + (month(birthdate) - 6)
                     - CASE WHEN day(birthdate) < 30 THEN 1 ELSE 0 END) END AS months
  FROM person
)
SELECT person_id, birthdate,
       CAST(CASE WHEN birthdate IS NULL THEN NULL
                 WHEN trunc(months / 12) > 0 THEN trunc(months / 12)
                 ELSE round(round(CAST(months AS DECIMAL(12, 0)) / 12, 2), 0) END AS INTEGER) AS age
FROM m
"""
