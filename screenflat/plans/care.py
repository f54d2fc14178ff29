"""Follow-up of screened women: who is due for the next screening, and how
far those with a positive result got in treatment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenflat.operators.rules import SCREENING_FORM

# Months to the next screening, by the code of the follow-up plan.
RECALL_MONTHS = {2: 6, 3: 12, 4: 36}
POSITIVE, NEGATIVE = 2, 1
TREATMENTS = (2, 3, 4)


def screening_recall_list(flat: DataFrame, cutoff: dt.date) -> DataFrame:
    """Patients whose next screening, by the plan of their latest one, was due
    before ``cutoff``."""
    latest = (
        flat.where(F.col("encounter_type") == SCREENING_FORM)
        .groupBy("person_id")
        .agg(F.max(F.struct("encounter_datetime", "encounter_id", "location_id", "follow_up_plan")).alias("last"))
        .select("person_id", "last.*")
    )
    months = F.lit(None).cast("int")
    for plan, n in RECALL_MONTHS.items():
        months = F.when(F.col("follow_up_plan") == plan, n).otherwise(months)
    until = F.lit(cutoff.isoformat()).cast("date")
    due = latest.withColumn("due_date", F.add_months(F.to_date("encounter_datetime"), months)).where(F.col("due_date") < until)
    return due.select(
        "person_id",
        "encounter_id",
        "location_id",
        F.col("encounter_datetime").alias("last_screening"),
        "follow_up_plan",
        "due_date",
        F.datediff(until, "due_date").alias("days_overdue"),
    )


def positive_via_care_cascade(flat: DataFrame) -> DataFrame:
    """Per facility and year of the first positive result: patients, those
    treated from then on, and those screened again after treatment."""
    result = F.col("via_or_via_vili_test_result")
    rows = flat.where(F.col("encounter_type") == SCREENING_FORM).select(
        "person_id", "encounter_datetime", "encounter_id", "location_id", "treatment_method", result
    )
    in_order = Window.partitionBy("person_id").orderBy("encounter_datetime", "encounter_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    treats = F.coalesce(F.col("treatment_method").isin(list(TREATMENTS)), F.lit(False))
    found = F.coalesce(F.max(result == POSITIVE).over(so_far), F.lit(False))
    rows = rows.withColumn("treatment", found & treats)
    rows = rows.withColumn("treated", F.coalesce(F.max("treatment").over(before), F.lit(False)))
    visit = F.struct("encounter_datetime", "encounter_id", "location_id", result.alias("result"))
    patients = rows.groupBy("person_id").agg(
        F.min(F.when(result == POSITIVE, visit)).alias("first"),
        F.min(F.when(F.col("treatment"), visit)).alias("cure"),
        F.min(F.when(F.col("treated") & result.isNotNull(), visit)).alias("again"),
    ).where(F.col("first").isNotNull())
    return patients.groupBy(F.col("first.location_id").alias("location_id"), F.year("first.encounter_datetime").alias("year")).agg(
        F.count(F.lit(1)).alias("n_positive"),
        F.count("cure").alias("n_treated"),
        F.count_if(F.col("cure.encounter_id") == F.col("first.encounter_id")).alias("n_treated_same_visit"),
        F.count("again").alias("n_rescreened"),
        F.count_if(F.col("again.result") == NEGATIVE).alias("n_rescreened_negative"),
    )
