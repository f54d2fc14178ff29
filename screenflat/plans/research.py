"""Screening histories for researchers: coded answers and day counts only,
under pseudonyms, and no patient in a group of fewer than ``least``."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenflat.functions.dates import calendar_days
from screenflat.operators.ranking import row_number_within
from screenflat.operators.rules import CODED, profile_rules
from screenflat.plans.flatten import listed_fields_sql

# Numbers that are released beside the coded answers.
COUNTS = ("gravida", "parity")


def keyed_digest(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a value's text, in lowercase hex."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def release_groups(patients: DataFrame, least: int) -> DataFrame:
    """Which groups of patients may be released, and what is shown of them.

    Patients who share first year, age band and facility are released if there
    are ``least`` of them.  The others are grouped again without the facility,
    and then by the year alone; what a group doesn't share is hidden.
    """
    # One row per group from here on: facilities, years and age bands bound them.
    groups = patients.groupBy("first_year", "age_band", "location_id").agg(F.count("*").alias("n"))
    full = F.col("n") >= least
    of_band = Window.partitionBy("first_year", "age_band")
    groups = groups.withColumn("n_band", F.sum(F.when(~full, F.col("n"))).over(of_band))
    banded = full | (F.col("n_band") >= least)
    groups = groups.withColumn("n_year", F.sum(F.when(~banded, F.col("n"))).over(Window.partitionBy("first_year")))
    return groups.where(banded | (F.col("n_year") >= least)).select(
        *[F.col(name).alias(f"of_{name}") for name in ("first_year", "age_band", "location_id")],
        F.when(full, F.col("location_id")).alias("shown_location"),
        F.when(banded, F.col("age_band")).alias("shown_band"),
    )


def research_extract(flat: DataFrame, secret: bytes | None = None, least: int = 5) -> DataFrame:
    """The released patients' rows of the flat table.

    Pseudonyms depend on ``secret``; by default each extract draws its own, so
    that two extracts can't be linked.  Query plans and event logs hold the
    secret: don't release them.
    """
    secret = secret or secrets.token_bytes(32)
    first = F.min(F.struct("encounter_datetime", "encounter_id", "location_id", "age"))
    patients = flat.groupBy("person_id").agg(first.alias("first")).select(
        "person_id",
        F.col("first.encounter_datetime").alias("start"),
        F.col("first.location_id").alias("location_id"),
        F.year("first.encounter_datetime").alias("first_year"),
        (10 * F.floor(F.col("first.age") / 10)).cast("int").alias("age_band"),
    )
    groups = release_groups(patients, least)
    same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in ("first_year", "age_band", "location_id")]
    released = patients.join(groups, same).select("person_id", "start", "first_year", "shown_location", "shown_band")
    fields = [r for r in profile_rules("current") if r.kind == CODED or r.column in COUNTS]
    rows = flat.select("person_id", "encounter_id", "encounter_datetime", "encounter_type", F.expr(listed_fields_sql(fields)).alias("codes"))
    numbered = row_number_within(rows, "person_id", ["encounter_datetime", "encounter_id"], "encounter_datetime")
    extract = numbered.join(released, "person_id").select(
        keyed_digest(F.col("person_id"), secret).alias("pseudonym"),
        "seq",
        calendar_days(F.col("start"), F.col("encounter_datetime")).alias("day_offset"),
        "encounter_type",
        F.col("shown_location").alias("location_id"),
        "first_year",
        F.col("shown_band").alias("age_band"),
        "codes",
    )
    # The order of the rows must not tell the order of the patients' ids.
    return extract.repartition("pseudonym").sortWithinPartitions("pseudonym", "seq")
