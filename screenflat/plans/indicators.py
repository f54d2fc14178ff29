"""Programme indicators that look across visits and over time: the yearly
indicator report, biopsies against earlier findings, the time to treatment, and
screening counts corrected for records still to come.

Patients are reduced to a row each (or a row per group) before anything is
counted, so the later steps work on small tables.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenflat.functions.dates import calendar_days, instant, whole_months_between
from screenflat.operators.rules import DYSPLASIA_FORM, PATHOLOGY_FORM, SCREENING_FORM
from screenflat.plans.reports import SAME_VISIT_TREATMENTS, VIA_POSITIVE, screenings

VIA_SUSPECTED_CANCER = 3
_VIA = "via_or_via_vili_test_result"


def screening_indicator_report(flat: DataFrame, person: DataFrame) -> DataFrame:
    """Screenings and patients screened, positive, suspected of cancer and
    treated, per year and facility, age band, HIV status and visit reason, with
    all subtotals ('all').  A patient counts once in every group."""
    day = F.to_date("encounter_datetime")
    years = F.floor(whole_months_between(F.col("birthdate"), day) / 12)
    text = lambda value: F.coalesce(value.cast("string"), F.lit("unknown"))
    groups = {
        "location": text(F.col("location_id")),
        "age_band": text(F.when(F.col("birthdate") <= day, 5 * F.floor(years / 5))),
        "hiv_status": text(F.col("hiv_status")),
        "visit_reason": text(F.col("reasons_for_current_visit")),
    }
    result = F.col(_VIA)
    positive = result == VIA_POSITIVE
    rows = screenings(flat).join(person.select("person_id", "birthdate"), "person_id", "left")
    rows = rows.select(
        F.year(day).alias("year"), *(value.alias(name) for name, value in groups.items()), "person_id",
        positive.alias("positive"), (result == VIA_SUSPECTED_CANCER).alias("suspected"),
        (positive & F.col("treatment_method").isin(list(SAME_VISIT_TREATMENTS))).alias("treated"),
    )
    flags = ("positive", "suspected", "treated")
    patients = rows.groupBy("year", *groups, "person_id").agg(F.count("*").alias("n"), *(F.max(f).alias(f) for f in flags))
    subsets = [["year", *chosen] for k in range(len(groups) + 1) for chosen in combinations(groups, k)]
    counted = patients.groupingSets(subsets, "year", *groups).agg(
        F.sum("n").alias("n_screenings"),
        F.count_distinct("person_id").alias("n_patients"),
        *(F.count_distinct(F.when(F.col(f), F.col("person_id"))).alias(f"n_{f}") for f in flags),
    )
    return counted.select("year", *(F.coalesce(name, F.lit("all")).alias(name) for name in groups), "n_screenings", "n_patients", *(f"n_{f}" for f in flags))


def biopsy_vs_prior_findings(flat: DataFrame) -> DataFrame:
    """Cervical biopsy results against the patient's latest VIA result and
    colposcopy impression up to then."""
    until_now = Window.partitionBy("person_id").orderBy("encounter_datetime").rangeBetween(Window.unboundedPreceding, 0)

    def latest(form: int, value: str) -> Column:
        there = (F.col("encounter_type") == form) & F.col(value).isNotNull()
        found = F.struct("encounter_datetime", "encounter_id", "location_id", F.col(value).alias("value"))
        return F.max(F.when(there, found)).over(until_now)

    visits = flat.select(
        "person_id", "encounter_type", "encounter_datetime", F.col("gynp_biopsy_cervix_result").alias("biopsy_result"),
        latest(SCREENING_FORM, _VIA).alias("via"), latest(DYSPLASIA_FORM, "dysp_visual_impression_cervix").alias("colposcopy"),
    )
    biopsies = visits.where((F.col("encounter_type") == PATHOLOGY_FORM) & F.col("biopsy_result").isNotNull())
    return biopsies.groupBy(
        F.col("via.location_id").alias("location_id"), F.col("via.value").alias("via_result"), F.col("colposcopy.value").alias("colposcopy_impression"), "biopsy_result"
    ).agg(
        F.count("*").alias("n_biopsies"),
        F.count_distinct("person_id").alias("n_patients"),
        F.avg(calendar_days(F.col("via.encounter_datetime"), F.col("encounter_datetime"))).alias("mean_days"),
    )


def time_to_treatment_curve(flat: DataFrame, until: dt.date) -> DataFrame:
    """The share of VIA-positive patients still untreated by days since their
    first positive result (Kaplan-Meier), per HIV status at that result."""
    rows = screenings(flat).where(F.col("encounter_datetime") < instant(until + dt.timedelta(days=1)))
    visit = F.struct("encounter_datetime", "encounter_id", "hiv_status")
    treats = F.col("treatment_method").isin(list(SAME_VISIT_TREATMENTS))
    first = rows.where(F.col(_VIA) == VIA_POSITIVE).groupBy("person_id").agg(F.min(visit).alias("first"))
    later = rows.where(treats).select("person_id", visit.alias("cure")).join(first.withColumnRenamed("person_id", "_id"), F.col("person_id") == F.col("_id"))
    # Compared by time and id only: a visit is not before itself.
    place = lambda v: F.struct(F.col(f"{v}.encounter_datetime"), F.col(f"{v}.encounter_id"))
    cures = later.where(place("cure") >= place("first")).groupBy("person_id").agg(F.min("cure.encounter_datetime").alias("cure"))
    end = F.coalesce("cure", instant(until))
    times = first.join(cures, "person_id", "left").select(
        F.col("first.hiv_status").alias("hiv_status"), calendar_days(F.col("first.encounter_datetime"), end).alias("days"), F.col("cure").isNotNull().alias("treated")
    )
    by_day = times.groupBy("hiv_status", "days").agg(F.count("*").alias("n"), F.count_if("treated").alias("n_treated"))
    of_status = Window.partitionBy("hiv_status")
    at_risk = by_day.withColumn("n_at_risk", F.sum("n").over(of_status.orderBy(F.desc("days")))).where("n_treated > 0")
    share = F.product(1 - F.col("n_treated") / F.col("n_at_risk")).over(of_status.orderBy("days"))
    return at_risk.select("hiv_status", "days", "n_at_risk", "n_treated", share.alias("share_untreated"))


def screening_nowcast(flat: DataFrame, flat_obs: DataFrame, until: dt.date) -> DataFrame:
    """Known and expected screenings per facility and month, up to the month of
    ``until``.  What is still missing follows from how many months late the
    records of earlier months were entered (chain-ladder factors)."""
    number = lambda day: 12 * F.year(day) + F.month(day)
    last = 12 * until.year + until.month
    entered = flat_obs.where(F.col("encounter_type") == SCREENING_FORM).groupBy("encounter_id").agg(F.max("max_date_created").alias("entered"))
    rows = screenings(flat).join(entered, "encounter_id").select(
        "location_id", F.trunc(F.to_date("encounter_datetime"), "month").alias("month"),
        (last - number(F.col("encounter_datetime"))).alias("age"),
        F.greatest(number(F.col("entered")) - number(F.col("encounter_datetime")), F.lit(0)).alias("delay"),
        (last - number(F.col("entered"))).alias("since"),
    )
    known = rows.where("age >= 0 AND since >= 0").groupBy("location_id", "month", "age", "delay").agg(F.count("*").alias("n"))
    # From here on one row per month and delay, or per delay: the calendar bounds both.
    counts = known.groupBy("age", "delay").agg(F.sum("n").alias("n"))
    reached = F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1)).alias("d")
    steps = counts.where("age > 0 AND delay <= age").select("delay", "n", reached).groupBy("d").agg(
        (F.sum("n") / F.nullif(F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n")).otherwise(0)), F.lit(0))).alias("factor")
    )
    ages = counts.select("age").distinct()
    growth = ages.join(steps, F.col("d") >= F.col("age"), "left").groupBy("age").agg(F.product(F.coalesce("factor", F.lit(1.0))).alias("growth"))
    found = known.groupBy("location_id", "month", "age").agg(F.sum("n").alias("n_known")).join(growth, "age")
    return found.select("location_id", "month", "n_known", (1 / F.col("growth")).alias("completeness"), (F.col("n_known") * F.col("growth")).alias("n_expected"))
