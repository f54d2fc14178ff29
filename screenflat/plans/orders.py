"""Ordered tests and lab results: what was ordered at an encounter, the first
result of each order, and the viral load known at a screening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenflat.functions import observations as ob
from screenflat.functions.dates import calendar_days
from screenflat.operators.rules import PROGRAMME_FORMS, SCREENING_FORM

VIRAL_LOAD = "856"
_ORDER = r"\A!!([0-9]+)!!\z"


def encounter_orders(flat_obs: DataFrame, flat_orders: DataFrame) -> DataFrame:
    """Every programme encounter with the distinct concepts ordered at it,
    ascending; an empty list if there are none."""
    encounters = (
        flat_obs.where(F.col("encounter_type").isin(list(PROGRAMME_FORMS)))
        .select("encounter_id", "person_id", "encounter_type", "encounter_datetime")
        .distinct()
    )
    pieces = flat_orders.select("encounter_id", F.explode(F.split("orders", ob.VALUE_SEPARATOR)).alias("piece"))
    concepts = pieces.select("encounter_id", F.regexp_extract("piece", _ORDER, 1).try_cast("int").alias("concept"))
    per_encounter = (
        concepts.where(F.col("concept").isNotNull())
        .groupBy("encounter_id")
        .agg(F.array_sort(F.collect_set("concept")).alias("ordered_concepts"))
    )
    return encounters.join(per_encounter, "encounter_id", "left").select(
        *encounters.columns, F.coalesce("ordered_concepts", F.array().cast("array<int>")).alias("ordered_concepts")
    )


def _first_values(flat_lab_obs: DataFrame) -> DataFrame:
    """One row per lab row and concept, with the concept's first value."""
    entries = F.transform(
        ob.entry_list(F.col("obs")),
        lambda e, i: F.struct(ob.entry_concept(e).try_cast("int").alias("concept_id"), i.alias("at"), ob.entry_value(e).alias("value")),
    )
    rows = flat_lab_obs.select("person_id", "encounter_id", "test_datetime", F.inline(entries))
    return rows.groupBy("person_id", "encounter_id", "test_datetime", "concept_id").agg(F.min_by("value", "at").alias("value"))


def _result(time: Column) -> Column:
    return F.struct(time.alias("time"), F.col("encounter_id").alias("id"), F.col("value").alias("value"))


def ordered_test_results(flat_obs: DataFrame, flat_orders: DataFrame, flat_lab_obs: DataFrame) -> DataFrame:
    """Every ordered test with the patient's first result of it from the day
    of the order on, or NULLs.

    Orders and results of a patient and concept share one sorted window; a
    join of the two would meet every order with every result.
    """
    orders = encounter_orders(flat_obs, flat_orders).select(
        "person_id",
        F.explode("ordered_concepts").alias("concept_id"),
        F.to_date("encounter_datetime").cast("timestamp_ntz").alias("at"),
        F.struct("encounter_id", "encounter_datetime").alias("ordered"),
    )
    results = _first_values(flat_lab_obs).select(
        "person_id", "concept_id", F.col("test_datetime").alias("at"), _result(F.col("test_datetime")).alias("result")
    )
    rows = orders.unionByName(results, allowMissingColumns=True)
    # Latest first, so that the last result seen is the next one in time.
    latest_first = Window.partitionBy("person_id", "concept_id").orderBy(
        F.desc("at"), F.desc_nulls_last("result.id"), F.desc("ordered.encounter_id")
    ).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("found", F.last("result", ignorenulls=True).over(latest_first)).where(F.col("ordered").isNotNull())
    return found.select(
        "ordered.encounter_id",
        "concept_id",
        "person_id",
        "ordered.encounter_datetime",
        F.col("found.id").alias("result_encounter_id"),
        F.col("found.time").alias("result_datetime"),
        F.col("found.value").alias("result_value"),
        calendar_days(F.col("ordered.encounter_datetime"), F.col("found.time")).alias("days_to_result"),
    )


def viral_load_at_screening(flat: DataFrame, flat_lab_obs: DataFrame) -> DataFrame:
    """Every screening of an HIV-positive patient with the latest viral load
    tested by the end of that day, or NULLs."""
    screenings = flat.where((F.col("encounter_type") == SCREENING_FORM) & (F.col("hiv_status") == 2)).select(
        "person_id",
        F.to_date("encounter_datetime").alias("day"),
        F.struct("encounter_id", "location_id", "encounter_datetime").alias("screening"),
    )
    loads = ob.concept_values(ob.entry_list(F.col("obs")), VIRAL_LOAD)
    labs = (
        flat_lab_obs.where(F.col("obs").contains(f"!!{VIRAL_LOAD}="))
        .select("person_id", "encounter_id", "test_datetime", loads.alias("loads"))
        .where(F.size("loads") > 0)
        .withColumn("value", F.get("loads", F.lit(0)))
        .select("person_id", F.to_date("test_datetime").alias("day"), _result(F.col("test_datetime")).alias("lab"))
    )
    rows = screenings.unionByName(labs, allowMissingColumns=True)
    by_day = Window.partitionBy("person_id").orderBy(
        "day", F.asc_nulls_last("lab.time"), "lab.id", "screening.encounter_id"
    ).rowsBetween(Window.unboundedPreceding, 0)
    known = rows.withColumn("known", F.last("lab", ignorenulls=True).over(by_day)).where(F.col("screening").isNotNull())
    return known.select(
        "screening.encounter_id",
        "person_id",
        "screening.location_id",
        "screening.encounter_datetime",
        F.col("known.value").alias("viral_load"),
        F.col("known.time").alias("viral_load_datetime"),
        calendar_days(F.col("known.time"), F.col("screening.encounter_datetime")).alias("viral_load_age_days"),
    )


# Reference SQL (DuckDB) over the source tables.
_ORDERS_CTE = """
e AS (
  SELECT DISTINCT encounter_id, person_id, encounter_type, encounter_datetime
  FROM flat_obs WHERE encounter_type IN (69, 70, 147)
),
p AS (SELECT encounter_id, unnest(string_split(orders, ' ## ')) AS piece FROM flat_orders),
c AS (
  SELECT DISTINCT encounter_id, TRY_CAST(regexp_extract(piece, '[0-9]+') AS INTEGER) AS concept_id
  FROM p WHERE regexp_full_match(piece, '!![0-9]+!!')
)"""

ENCOUNTER_ORDERS_SQL = f"""
WITH {_ORDERS_CTE}
SELECT e.*, coalesce(o.concepts, []) AS ordered_concepts
FROM e LEFT JOIN (SELECT encounter_id, list_sort(list(concept_id)) AS concepts FROM c
                  WHERE concept_id IS NOT NULL GROUP BY encounter_id) o USING (encounter_id)
"""

ORDERED_TEST_RESULTS_SQL = f"""
WITH {_ORDERS_CTE},
l AS (
  SELECT DISTINCT person_id, encounter_id, test_datetime,
         regexp_extract_all(obs, '{ob.ENTRY_REGEX_NO_LOOKAHEAD}', 1) AS entries
  FROM flat_lab_obs
),
r AS (
  SELECT e.encounter_id, c.concept_id, e.person_id, e.encounter_datetime, l.encounter_id AS result_encounter_id,
         l.test_datetime AS result_datetime,
         list_filter(l.entries, lambda x: starts_with(x, c.concept_id || '='))[1] AS entry
  FROM e JOIN c USING (encounter_id)
  LEFT JOIN l ON l.person_id = e.person_id AND l.test_datetime >= CAST(e.encounter_datetime AS DATE)
             AND len(list_filter(l.entries, lambda x: starts_with(x, c.concept_id || '='))) > 0
  WHERE c.concept_id IS NOT NULL
)
SELECT encounter_id, concept_id, person_id, encounter_datetime, result_encounter_id, result_datetime,
       substr(entry, instr(entry, '=') + 1) AS result_value,
       CAST(date_diff('day', encounter_datetime, result_datetime) AS INTEGER) AS days_to_result
FROM r
QUALIFY row_number() OVER (PARTITION BY encounter_id, concept_id ORDER BY result_datetime, result_encounter_id) = 1
"""
