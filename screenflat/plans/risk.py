"""Which screening appointments will be missed: a logistic regression over what
is known at the visit that made the appointment."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenflat.functions.dates import calendar_days, instant
from screenflat.operators.ranking import row_number_within
from screenflat.plans.flatten import LINK_SUFFIX
from screenflat.plans.reports import screenings

GRACE_DAYS = 30
PENALTY = 0.01

NUMBERS = ["notice", "visits"]
CATEGORIES = ["history", "hiv", "result"]


def appointments(flat: DataFrame) -> DataFrame:
    """One row per screening with a return date: when it is settled, whether it
    was missed by then, and what was known at the screening itself."""
    linked = lambda name: F.col(f"{name}{LINK_SUFFIX}")
    visit, due = F.col("encounter_datetime"), F.col("screening_rtc_date")
    end = due + F.expr(f"INTERVAL {GRACE_DAYS} DAYS")
    came, promised = linked("next_clinical_datetime"), linked("prev_clinical_rtc_date")
    text = lambda value: F.coalesce(value.cast("string"), F.lit("unknown"))
    numbered = row_number_within(flat, "person_id", ["encounter_datetime", "encounter_id"], "encounter_datetime", "visits")
    return screenings(numbered).where(due.isNotNull()).select(
        "encounter_id",
        "person_id",
        "location_id",
        "screening_rtc_date",
        end.alias("settled"),
        (came.isNull() | (came > end)).alias("missed"),
        F.log1p(F.greatest(calendar_days(visit, due), F.lit(0))).alias("notice"),
        F.log1p("visits").alias("visits"),
        F.when(linked("prev_clinical_datetime").isNull(), "first visit")
        .when(promised.isNull(), "no date before")
        .when(calendar_days(promised, visit) > GRACE_DAYS, "came late")
        .otherwise("came in time")
        .alias("history"),
        text(F.col("hiv_status")).alias("hiv"),
        text(F.col("via_or_via_vili_test_result")).alias("result"),
    )


def missed_appointment_risk(rows: DataFrame, learn_until: dt.datetime, cutoff: dt.datetime) -> DataFrame:
    """The chance of missing each appointment due at ``learn_until`` or later,
    learned from those settled before it.  ``missed`` is NULL for appointments
    not settled at ``cutoff``.

    ``rows`` are ``appointments``, read several times: pass a written table.
    If all appointments to learn from ended alike, their outcome is the risk;
    if there are none, it is 0.5.
    """
    known = rows.where(F.col("settled") < instant(learn_until)).withColumn("label", F.col("missed").cast("double"))
    asked = rows.where(F.col("screening_rtc_date") >= instant(learn_until))
    low, high = known.agg(F.min("label"), F.max("label")).first()
    if low == high:
        scored = asked.withColumn("risk", F.lit(0.5 if low is None else low))
    else:
        features = FeatureHasher(inputCols=NUMBERS + CATEGORIES, outputCol="features", numFeatures=1024)
        # The L1 penalty leaves out what doesn't help to tell the outcomes apart.
        regression = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0)
        model = Pipeline(stages=[features, regression]).fit(known)
        scored = model.transform(asked).withColumn("risk", vector_to_array("probability")[1])
    missed = F.when(F.col("settled") < instant(cutoff), F.col("missed"))
    return scored.select("encounter_id", "person_id", "location_id", "screening_rtc_date", missed.alias("missed"), "risk")
