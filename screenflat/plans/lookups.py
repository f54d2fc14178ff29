"""Lookups on the flat table: a patient's history, encounters by period and
facility, appointment lists and each patient's current row.

All but the history are plain predicates on flat columns, so on a flat table
stored as Parquet they reach the scan (row-group statistics skip whole
chunks) and need no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenflat.functions.dates import instant
from screenflat.operators.ranking import DEFAULT_BUCKET_ROWS, row_number_within

NEXT_CLINICAL = "next_clinical_datetime_cervical_cancer_screening"


def _in(col: str, values: Iterable[int] | None):
    return F.lit(True) if values is None else F.col(col).isin(list(values))


def patient_history(flat: DataFrame, person_ids: DataFrame, split_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The listed patients' flat rows numbered in time order (then by id)."""
    rows = flat.join(person_ids.select("person_id").distinct(), "person_id", "left_semi").select(
        "person_id", "encounter_id", "encounter_datetime", "encounter_type", "location_id", "location_uuid"
    )
    numbered = row_number_within(
        rows, "person_id", ["encounter_datetime", "encounter_id"], "encounter_datetime", "seq", split_rows
    )
    return numbered.select(
        "person_id", "seq", "encounter_id", "encounter_datetime", "encounter_type", "location_id", "location_uuid"
    )


def encounters_in_period(
    flat: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    locations: Iterable[int] | None = None,
    forms: Iterable[int] | None = None,
) -> DataFrame:
    """Flat rows with ``start <= encounter_datetime < end`` at the given
    facilities and of the given forms (None: all)."""
    t = F.col("encounter_datetime")
    return flat.where(
        (t >= instant(start)) & (t < instant(end)) & _in("location_id", locations) & _in("encounter_type", forms)
    ).select("encounter_id", "person_id", "encounter_datetime", "encounter_type", "location_id", "location_uuid")


def appointments_due(
    flat: DataFrame, start: dt.datetime, end: dt.datetime, locations: Iterable[int] | None = None
) -> DataFrame:
    """Screenings whose return-to-clinic date falls in ``[start, end)``."""
    rtc = F.col("screening_rtc_date")
    return flat.where(
        rtc.isNotNull() & (rtc >= instant(start)) & (rtc < instant(end)) & _in("location_id", locations)
    ).select(
        "encounter_id",
        "person_id",
        "location_id",
        "encounter_datetime",
        "screening_rtc_date",
        F.col(NEXT_CLINICAL).alias("next_clinical_datetime"),
    )


def latest_encounter_as_of(flat: DataFrame, cutoff: dt.datetime, locations: Iterable[int] | None = None) -> DataFrame:
    """Each patient's current row at ``cutoff``: before it, with no clinical
    encounter between it and the cutoff.  Read from the links, so no shuffle."""
    nxt = F.col(NEXT_CLINICAL)
    return flat.where(
        (F.col("encounter_datetime") < instant(cutoff))
        & (nxt.isNull() | (nxt >= instant(cutoff)))
        & _in("location_id", locations)
    ).select("person_id", "encounter_id", "encounter_datetime", "encounter_type", "location_id", "screening_rtc_date")
