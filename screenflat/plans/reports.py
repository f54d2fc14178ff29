"""Programme indicators over the flat table.

Every report is an aggregate over flat rows.  Spark combines partial
aggregates on the map side, so a busy facility or a shared patient record
costs a few partial rows per task, not a hot reducer.  Distinct counts and
quantiles use mergeable sketches where the report allows an approximation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenflat.functions.dates import instant

from screenflat.functions.dates import calendar_days, whole_days
from screenflat.operators.rules import DYSPLASIA_FORM, PATHOLOGY_FORM, SCREENING_FORM

VIA_POSITIVE = 2
# Treatment methods that count as treated the same day: cryotherapy, LEEP,
# thermocoagulation.
SAME_VISIT_TREATMENTS = (2, 3, 4)
INITIAL_SCREENING = 1


def _month(col: str = "encounter_datetime"):
    return F.trunc(F.to_date(col), "month").alias("month")


def _year(col: str = "encounter_datetime"):
    return F.year(col).cast("int").alias("year")


def screenings(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("encounter_type") == SCREENING_FORM)


def screening_counts_by_location_month(flat: DataFrame) -> DataFrame:
    """Screenings, distinct women and initial screenings per facility and month."""
    return (
        screenings(flat)
        .groupBy("location_id", _month())
        .agg(
            F.count(F.lit(1)).alias("n_screenings"),
            F.count_distinct("person_id").alias("n_women"),
            F.count(F.when(F.col("reasons_for_current_visit") == INITIAL_SCREENING, 1)).alias("n_initial"),
        )
    )


def via_results_by_location_month(flat: DataFrame) -> DataFrame:
    """VIA results per facility and month, with each result's share."""
    counts = (
        screenings(flat)
        .groupBy("location_id", _month(), F.col("via_or_via_vili_test_result").alias("via_result"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    month_total = F.sum("n").over(Window.partitionBy("location_id", "month"))
    return counts.withColumn("share", (F.col("n") / month_total).cast("double"))


def screened_women_by_hiv_status(flat: DataFrame) -> DataFrame:
    """Screenings, women and VIA-positive screenings per year and HIV status."""
    return (
        screenings(flat)
        .groupBy(_year(), "hiv_status")
        .agg(
            F.count(F.lit(1)).alias("n_screenings"),
            F.count_distinct("person_id").alias("n_women"),
            F.count(F.when(F.col("via_or_via_vili_test_result") == VIA_POSITIVE, 1)).alias("n_via_positive"),
        )
    )


def screen_and_treat_same_visit(flat: DataFrame) -> DataFrame:
    """Share of VIA-positive screenings treated at the same visit, per facility and year."""
    positive = screenings(flat).where(F.col("via_or_via_vili_test_result") == VIA_POSITIVE)
    treated = F.col("treatment_method").isin(list(SAME_VISIT_TREATMENTS))
    return (
        positive.groupBy("location_id", _year())
        .agg(F.count(F.lit(1)).alias("n_positive"), F.count(F.when(treated, 1)).alias("n_treated"))
        .withColumn("treated_share", (F.col("n_treated") / F.col("n_positive")).cast("double"))
    )


def positive_via_followup(flat: DataFrame, days: int = 90) -> DataFrame:
    """For each VIA-positive screening, the woman's first dysplasia or
    pathology row strictly after it and at most ``days`` days later.

    The look-ahead is bounded, so each patient's rows are cut into periods of
    ``days`` days and a window runs per (patient, period): a shared record is
    spread over many tasks.  A screening's follow-up lies in its own period or
    in the next one; the next period's earliest follow-up comes from a
    per-period minimum, joined on (patient, period) with one row per key.
    """
    span = days * 86400
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", epoch, F.col("encounter_datetime"))
    is_followup = F.col("encounter_type").isin([DYSPLASIA_FORM, PATHOLOGY_FORM])
    rows = flat.select(
        "encounter_id",
        "person_id",
        "location_id",
        "encounter_datetime",
        "encounter_type",
        "via_or_via_vili_test_result",
        F.floor(seconds / span).alias("_period"),
        is_followup.alias("_fu"),
    ).where(
        F.col("_fu")
        | ((F.col("encounter_type") == SCREENING_FORM) & (F.col("via_or_via_vili_test_result") == VIA_POSITIVE))
    )
    candidate = F.when(F.col("_fu"), F.struct(F.col("encounter_datetime").alias("t"), F.col("encounter_id").alias("id")))
    # Same-time follow-ups sort before the screening, so the next follow-up in
    # this order is strictly later in time.
    within = rows.withColumn("_cand", candidate).withColumn(
        "_next_in_period",
        F.expr(
            "lead(_cand) IGNORE NULLS OVER (PARTITION BY person_id, _period "
            "ORDER BY encounter_datetime, _fu DESC, encounter_id)"
        ),
    )
    next_period = (
        rows.where(F.col("_fu"))
        .groupBy("person_id", "_period")
        .agg(F.min(F.struct(F.col("encounter_datetime").alias("t"), F.col("encounter_id").alias("id"))).alias("_first"))
        .select("person_id", (F.col("_period") - 1).alias("_period"), "_first")
    )
    positives = within.where(~F.col("_fu")).join(next_period, ["person_id", "_period"], "left")
    found = F.coalesce("_next_in_period", "_first")
    limit = F.col("encounter_datetime") + F.make_interval(secs=F.lit(span))
    hit = F.when(found["t"] <= limit, found)
    return positives.select(
        "encounter_id",
        "person_id",
        "location_id",
        "encounter_datetime",
        hit["id"].alias("followup_encounter_id"),
        hit["t"].alias("followup_datetime"),
        whole_days(F.col("encounter_datetime"), hit["t"]).alias("days_to_followup"),
    )


def pathology_result_distribution(flat: DataFrame) -> DataFrame:
    """Cervical biopsy results per year, rows and distinct women."""
    return (
        flat.where(F.col("encounter_type") == PATHOLOGY_FORM)
        .groupBy(_year(), "gynp_biopsy_cervix_result")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("person_id").alias("n_women"))
    )


def pathology_turnaround_days(flat: DataFrame) -> DataFrame:
    """Days from biopsy sample collection to notifying the patient, per
    facility and year: count, mean, min, max and lower median.

    The median is exact; Spark keeps a value→count map per group, so its
    memory grows with the number of distinct day counts, not with rows.
    """
    rows = flat.where(
        (F.col("encounter_type") == PATHOLOGY_FORM)
        & F.col("gynp_biopsy_sample_collection_date").isNotNull()
        & F.col("gynp_date_patient_notified_of_results").isNotNull()
    ).select(
        "location_id",
        _year(),
        calendar_days(
            F.col("gynp_biopsy_sample_collection_date"), F.col("gynp_date_patient_notified_of_results")
        ).alias("days"),
    )
    return rows.groupBy("location_id", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("days").cast("double").alias("mean_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
    )


def screening_age_bands(flat: DataFrame) -> DataFrame:
    """Screenings and women per year and five-year age band (age as of the run)."""
    band = (F.floor(F.col("age") / 5) * 5).cast("int").alias("age_band")
    return (
        screenings(flat)
        .groupBy(_year(), band)
        .agg(F.count(F.lit(1)).alias("n_screenings"), F.count_distinct("person_id").alias("n_women"))
    )


def approx_women_by_location_month(flat: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Screenings (exact) and approximate distinct women per facility and month.

    Uses a mergeable HLL sketch: exact for small groups, about 1.6% relative
    error at ``lg_config_k`` = 12, and a few kilobytes per group however many
    rows it has.
    """
    return (
        screenings(flat)
        .groupBy("location_id", _month())
        .agg(
            F.count(F.lit(1)).alias("n_screenings"),
            F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_config_k)).alias("approx_n_women"),
        )
    )


def approx_rtc_interval_quantiles(flat: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of days from screening to return date, per facility."""
    rows = screenings(flat).where(F.col("screening_rtc_date").isNotNull()).select(
        "location_id", calendar_days(F.col("encounter_datetime"), F.col("screening_rtc_date")).alias("days")
    )
    q = F.percentile_approx("days", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "location_id",
            "n",
            F.col("_q")[0].cast("int").alias("p25"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p75"),
        )
    )


def patient_screening_summary(flat: DataFrame) -> DataFrame:
    """One row per woman screened: first and last screening, count, facilities,
    whether any VIA was positive and the latest VIA result."""
    via = F.col("via_or_via_vili_test_result")
    latest_key = F.struct("encounter_datetime", "encounter_id")
    return (
        screenings(flat)
        .groupBy("person_id")
        .agg(
            F.min("encounter_datetime").alias("first_screening"),
            F.max("encounter_datetime").alias("last_screening"),
            F.count(F.lit(1)).alias("n_screenings"),
            F.count_distinct("location_id").alias("n_locations"),
            F.coalesce(F.max(via == VIA_POSITIVE), F.lit(False)).alias("ever_via_positive"),
            F.max_by(via, latest_key).alias("latest_via_result"),
        )
    )


def missed_appointments(flat: DataFrame, cutoff: dt.datetime, grace_days: int = 30) -> DataFrame:
    """Screenings whose return date plus a grace period passed before any
    later clinical visit, as of ``cutoff``.  The next clinical visit counts
    visits left out of the flat table too (it comes from the links)."""
    rtc = F.col("screening_rtc_date")
    nxt = F.col("next_clinical_datetime_cervical_cancer_screening")
    due = rtc + F.make_interval(days=F.lit(grace_days))
    cutoff_lit = instant(cutoff)
    rows = screenings(flat).where(rtc.isNotNull() & (due < cutoff_lit) & (nxt.isNull() | (nxt > due)))
    end = F.when(nxt.isNull() | (nxt > cutoff_lit), cutoff_lit).otherwise(nxt)
    return rows.select(
        "encounter_id",
        "person_id",
        "location_id",
        F.col("screening_rtc_date"),
        nxt.alias("next_clinical_datetime"),
        calendar_days(rtc, end).alias("days_late"),
    )
