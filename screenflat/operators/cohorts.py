"""Who to build: test patients, change detection, watermarks and backfill slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenflat.functions.dates import instant

from screenflat.operators.ranking import global_row_number

# The person attribute type that marks a test (dummy) patient.
TEST_PATIENT_ATTRIBUTE = 28

# Test patients' ids that are sent to every task (8 MB of ids).
MOST_SENT_IDS = 1_000_000

# This table version, as it is named in the run log.
TABLE_VERSION = "flat_cervical_screening_v1.1"

# Change feeds, by the name reported in ``feeds``.
FEED_NAMES = ("encounter", "flat_lab_obs", "flat_obs", "flat_orders", "person_changed", "person_voided")


def test_patient_ids(person_attribute: DataFrame) -> DataFrame:
    """Patients flagged as test records: an unvoided attribute of type 28 whose
    value is ``true`` ignoring case and trailing spaces.  ``n_flags`` counts
    the qualifying attribute rows."""
    flagged = person_attribute.where(
        (F.col("person_attribute_type_id") == TEST_PATIENT_ATTRIBUTE)
        & (F.col("voided") == 0)
        & (F.lower(F.rtrim("value")) == "true")
    )
    return flagged.groupBy("person_id").agg(F.count(F.lit(1)).cast("int").alias("n_flags"))


def exclude_test_patients(df: DataFrame, person_attribute: DataFrame, key: str = "person_id") -> DataFrame:
    """Drop the rows of test patients (an anti join on the patient id)."""
    test_ids = test_patient_ids(person_attribute).select(F.col("person_id").alias(key))
    return df.join(test_ids, key, "left_anti").select(*df.columns)


def exclude_test_rows(tables: list[DataFrame], person_attribute: DataFrame) -> list[DataFrame]:
    """Drop test patients from large tables before any work on their rows.

    Up to ``MOST_SENT_IDS`` ids (counted first, from the attributes alone) go to
    every task, so the tables are not shuffled; beyond that Spark picks the join.
    """
    ids = test_patient_ids(person_attribute).select("person_id")
    if ids.limit(MOST_SENT_IDS + 1).count() <= MOST_SENT_IDS:
        ids = F.broadcast(ids)
    return [t.join(ids, "person_id", "left_anti").select(*t.columns) for t in tables]


def restrict_to_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep the rows of the cohort's patients (a semi join)."""
    return df.join(cohort.select("person_id"), "person_id", "left_semi").select(*df.columns)


def source_high_water_mark(flat_obs: DataFrame) -> DataFrame:
    """The latest ``max_date_created`` of the encounter observations; captured
    before a run reads its sources and logged as the run's mark."""
    return flat_obs.agg(F.max("max_date_created").alias("high_water_mark"))


def version_rows(flat_log: DataFrame, version: str = TABLE_VERSION) -> DataFrame:
    """Log rows of one table version, matching names ignoring case and trailing spaces."""
    return flat_log.where(F.lower(F.rtrim("table_name")) == version.lower().rstrip(" "))


def last_sync_watermark(flat_log: DataFrame, version: str = TABLE_VERSION) -> DataFrame:
    """One row: the latest mark logged for the version (NULL if none) and the
    number of its log rows."""
    return version_rows(flat_log, version).agg(
        F.max("date_updated").alias("watermark"), F.count(F.lit(1)).alias("n_runs")
    )


def watermark_value(flat_log: DataFrame, version: str = TABLE_VERSION) -> dt.datetime | None:
    """The sync watermark as a Python value (one scalar reaches the driver)."""
    return last_sync_watermark(flat_log, version).first()["watermark"]


def changed_patients(
    watermark: dt.datetime | None,
    encounter: DataFrame,
    flat_obs: DataFrame,
    flat_lab_obs: DataFrame,
    flat_orders: DataFrame,
    person: DataFrame,
    person_attribute: DataFrame,
    pending: DataFrame | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Patients with a change strictly after ``watermark``, from six feeds;
    stamps later than ``until``, if given, don't count yet.

    The watermark is a literal, so each feed's predicate reaches its Parquet
    scan and skips row groups whose stamps are all older.  With no watermark
    every patient appearing in any feed counts.  Test patients are removed.
    ``feeds`` lists the feeds that fired, sorted.  Patients still ``pending``
    from an earlier run are kept, with the feed name ``pending``.
    """

    def feed(df: DataFrame, id_col: str, stamp: str, name: str) -> DataFrame:
        fired = df if watermark is None else df.where(F.col(stamp) > instant(watermark))
        fired = fired if until is None else fired.where(F.col(stamp) <= instant(until))
        return fired.select(F.col(id_col).alias("person_id"), F.lit(name).alias("feed"))

    feeds = [
        feed(encounter, "patient_id", "date_changed", "encounter"),
        feed(flat_lab_obs, "person_id", "max_date_created", "flat_lab_obs"),
        feed(flat_obs, "person_id", "max_date_created", "flat_obs"),
        feed(flat_orders, "person_id", "max_date_created", "flat_orders"),
        feed(person, "person_id", "date_changed", "person_changed"),
        feed(person, "person_id", "date_voided", "person_voided"),
    ]
    if pending is not None:
        feeds.append(pending.select("person_id", F.lit("pending").alias("feed")))
    union = feeds[0]
    for f in feeds[1:]:
        union = union.unionByName(f)
    # One aggregate: the set of feed names is combined on the map side, so a
    # hot patient ships one small set per task, not one row per source row.
    changed = union.groupBy("person_id").agg(F.array_sort(F.collect_set("feed")).alias("feeds"))
    return exclude_test_patients(changed, person_attribute)


def pending_patients(build_queue: DataFrame, person_attribute: DataFrame) -> DataFrame:
    """Distinct queued patients that are not test patients."""
    return exclude_test_patients(build_queue.select("person_id").distinct(), person_attribute)


def backfill_slice(pending: DataFrame, n: int) -> DataFrame:
    """Number pending patients by id and cut them into slices of ``n``.

    ``rank`` is the 1-based position by ascending id, ``slice_no`` the round
    in which a full backfill builds the patient, ``in_slice`` marks the next
    round.  The ranking runs in parallel over value ranges of the id.
    """
    if n <= 0:
        raise ValueError("slice size must be positive")
    ranked = global_row_number(pending.select("person_id"), "person_id", "rank")
    slice_no = F.ceil(F.col("rank") / n).cast("int")
    return ranked.select("person_id", "rank", slice_no.alias("slice_no"), (slice_no == 1).alias("in_slice"))


# Reference SQL (DuckDB) over the source tables.
TEST_PATIENTS_CTE = """
tp AS (
  SELECT person_id, CAST(count(*) AS INTEGER) AS n_flags FROM person_attribute
  WHERE person_attribute_type_id = 28 AND voided = 0 AND lower(rtrim(value)) = 'true'
  GROUP BY person_id
)"""

TEST_PATIENT_IDS_SQL = f"WITH {TEST_PATIENTS_CTE} SELECT person_id, n_flags FROM tp"

SOURCE_HIGH_WATER_MARK_SQL = "SELECT max(max_date_created) AS high_water_mark FROM flat_obs"

WATERMARK_CTE = """
wm AS (
  SELECT max(date_updated) AS watermark, count(*) AS n_runs FROM flat_log
  WHERE lower(rtrim(table_name)) = 'flat_cervical_screening_v1.1'
)"""

LAST_SYNC_WATERMARK_SQL = f"WITH {WATERMARK_CTE} SELECT watermark, n_runs FROM wm"

CHANGED_PATIENTS_SQL = f"""
WITH {WATERMARK_CTE}, {TEST_PATIENTS_CTE},
f AS (
  SELECT patient_id AS person_id, 'encounter' AS feed, date_changed AS s FROM encounter
  UNION ALL SELECT person_id, 'flat_lab_obs', max_date_created FROM flat_lab_obs
  UNION ALL SELECT person_id, 'flat_obs', max_date_created FROM flat_obs
  UNION ALL SELECT person_id, 'flat_orders', max_date_created FROM flat_orders
  UNION ALL SELECT person_id, 'person_changed', date_changed FROM person
  UNION ALL SELECT person_id, 'person_voided', date_voided FROM person
)
SELECT person_id, list_sort(list(DISTINCT feed)) AS feeds
FROM f, wm
WHERE (wm.watermark IS NULL OR f.s > wm.watermark)
  AND person_id NOT IN (SELECT person_id FROM tp)
GROUP BY person_id
"""

BACKFILL_SLICE_SQL = f"""
WITH {TEST_PATIENTS_CTE},
p AS (SELECT DISTINCT person_id FROM build_queue WHERE person_id NOT IN (SELECT person_id FROM tp)),
r AS (SELECT person_id, row_number() OVER (ORDER BY person_id) AS rank FROM p)
SELECT person_id, CAST(rank AS BIGINT) AS rank, CAST(ceil(rank / 500) AS INTEGER) AS slice_no,
       ceil(rank / 500) = 1 AS in_slice
FROM r
"""
