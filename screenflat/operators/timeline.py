"""Patient timelines: form encounters and lab events in one ordered sequence,
and the links from each row to its neighbours.

A patient's rows are ordered by calendar day, then class (``sort_index``:
a lab, index 1, comes before a form, index 10, on the same day), then time,
then encounter id.  Every link is a window over that order, partitioned by
patient, so one hash exchange and one sort serve all of them.

Hot patients.  Shared records (a training dummy, an "unregistered client")
can hold a large share of all rows.  A window over one patient is one task,
so a patient's timeline is cut wherever a hash of the row's id is divisible by
``split_rows``: ranges then hold about that many rows, also within one day, and
few ordinary patients are cut at all.  The windows run per (patient, range), and
the rows at the ends of ranges are completed from one summary row per range.
Cuts and summary have about ``2 * N / split_rows`` rows for ``N`` timeline rows,
which bounds what is broadcast.  All of it is part of the plan: nothing runs
before the result is asked for.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenflat.operators.rules import PROGRAMME_FORMS

# Row classes, tried in this order: the first match wins.
NON_CLINICAL_INDEX = 20
CLINICAL_INDEX = 10
OTHER_INDEX = 5
DEFAULT_INDEX = 1

TIMELINE_COLUMNS = (
    "person_id",
    "visit_id",
    "encounter_id",
    "encounter_datetime",
    "encounter_type",
    "location_id",
    "obs",
    "obs_datetimes",
    "is_clinical",
    "sort_index",
)

# About how many rows of one patient a task takes.
DEFAULT_SPLIT_ROWS = 1_000_000

_ORDER = ("_day", "sort_index", "encounter_datetime", "encounter_id")
_EDGE_COLUMNS = (
    "_edge_prev",
    "_edge_next",
    "_edge_prev_clin",
    "_edge_next_clin",
    "_offset",
    "_total",
)


def classify_encounters(
    df: DataFrame,
    clinical: Iterable[int] = PROGRAMME_FORMS,
    non_clinical: Iterable[int] = (),
    other: Iterable[int] = (),
) -> DataFrame:
    """Add ``is_clinical`` and ``sort_index`` from the encounter type.

    First match wins: non-clinical 20, clinical 10, other 5, else 1.  Only
    clinical rows are clinical neighbours in the links.
    """
    t = F.col("encounter_type")
    non_clinical, clinical, other = list(non_clinical), list(clinical), list(other)
    nc = t.isin(non_clinical) if non_clinical else F.lit(False)
    cl = t.isin(clinical) if clinical else F.lit(False)
    ot = t.isin(other) if other else F.lit(False)
    index = (
        F.when(nc, NON_CLINICAL_INDEX)
        .when(cl, CLINICAL_INDEX)
        .when(ot, OTHER_INDEX)
        .otherwise(DEFAULT_INDEX)
    )
    return df.withColumns({"is_clinical": ~nc & cl, "sort_index": index})


def scan_form_encounters(flat_obs: DataFrame, types: Iterable[int] = PROGRAMME_FORMS) -> DataFrame:
    """Programme form encounters as clinical timeline rows.

    The type filter is a plain predicate, so it reaches the Parquet scan.
    Copies are not removed here (see ``drop_copies``).
    """
    types = list(types)
    forms = flat_obs.where(F.col("encounter_type").isin(types)).select(
        "person_id",
        "visit_id",
        "encounter_id",
        "encounter_datetime",
        "encounter_type",
        "location_id",
        "obs",
        "obs_datetimes",
    )
    return classify_encounters(forms, clinical=types)


def scan_lab_events(flat_lab_obs: DataFrame) -> DataFrame:
    """Lab results shaped like timeline rows: timed at the test, with no visit,
    location or observation times, never clinical, class index 1."""
    return flat_lab_obs.select(
        "person_id",
        F.lit(None).cast("bigint").alias("visit_id"),
        "encounter_id",
        F.col("test_datetime").alias("encounter_datetime"),
        "encounter_type",
        F.lit(None).cast("int").alias("location_id"),
        "obs",
        F.lit(None).cast("string").alias("obs_datetimes"),
        F.lit(False).alias("is_clinical"),
        F.lit(DEFAULT_INDEX).alias("sort_index"),
    )


def union_timeline(encounters: DataFrame, labs: DataFrame) -> DataFrame:
    """Bag union of form rows and lab rows; columns missing on one side are NULL."""
    return encounters.unionByName(labs, allowMissingColumns=True)


def _order_cols() -> list[Column]:
    return [F.col(c) for c in _ORDER]


def timeline_cuts(rows: DataFrame, split_rows: int) -> DataFrame:
    """Where patients are cut: the places in the order (``_cuts``) of one row in
    ``split_rows``, drawn by a hash of its id.  Reads only ids and times."""
    drawn = rows.where(F.pmod(F.xxhash64("encounter_id", "sort_index"), F.lit(split_rows)) == 0)
    return drawn.groupBy("person_id").agg(F.collect_set(F.struct(*_order_cols())).alias("_cuts"))


def _with_ranges(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``_range``: how many of the patient's cuts lie at or before the row."""
    place = F.struct(*_order_cols())
    passed = F.size(F.filter("_cuts", lambda cut: cut <= place))
    joined = rows.join(F.broadcast(cuts), "person_id", "left")
    return joined.withColumn("_range", F.when(F.col("_cuts").isNull(), 0).otherwise(passed)).drop("_cuts")


def _per_range(people: DataFrame, cuts: DataFrame) -> DataFrame:
    """One row of ``people`` for each range of the patient's timeline."""
    last = F.when(F.col("_cuts").isNull(), 0).otherwise(F.size("_cuts"))
    joined = people.join(F.broadcast(cuts), "person_id", "left")
    return joined.withColumn("_range", F.explode(F.sequence(F.lit(0), last))).drop("_cuts")


def _window_sql(expr: str, frame: str = "") -> Column:
    return F.expr(
        f"{expr} OVER (PARTITION BY person_id, _range "
        f"ORDER BY _day, sort_index, encounter_datetime, encounter_id {frame})"
    )


def _with_link_values(timeline: DataFrame, rtc_col: str | None) -> DataFrame:
    """Add what a link takes from a row (``_row``) and a clinical row (``_clin``)."""
    rtc = F.col(rtc_col) if rtc_col else F.lit(None).cast("timestamp_ntz")
    when = F.col("encounter_datetime").alias("datetime")
    clinical = F.struct(when, F.col("location_id").alias("location_id"), rtc.alias("rtc_date"))
    return timeline.withColumns(
        {
            "_day": F.to_date("encounter_datetime"),
            "_row": F.struct(when, F.col("encounter_type").alias("type")),
            "_clin": F.when(F.col("is_clinical"), clinical),
        }
    )


def link_timeline(
    timeline: DataFrame,
    rtc_col: str | None = None,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    drop_duplicate_rows: bool = True,
    people: DataFrame | None = None,
    slim: DataFrame | None = None,
) -> DataFrame:
    """Order each patient's timeline and attach all neighbour links.

    ``timeline`` holds ``person_id``, ``encounter_id``, ``encounter_datetime``,
    ``encounter_type``, ``location_id``, ``is_clinical``, ``sort_index`` and
    optionally ``rtc_col`` (the return-to-clinic date carried by clinical
    links).  Exact copies of a row (same encounter id and class) count once
    when ``drop_duplicate_rows`` is set.  With ``people`` (one row per
    ``person_id``), only its patients stay and its columns are added; the join
    reuses the partitioning and order of the windows.  ``slim`` holds all
    rows of these patients without other fields, and may hold more patients; it
    tells where patients are cut (default: ``timeline`` itself).

    Added columns:

    * ``seq`` (1-based position) and ``n_rows`` (rows of the patient);
    * ``prev_/next_encounter_datetime`` and ``prev_/next_encounter_type``: the
      adjacent row of any kind, labs included;
    * ``prev_/next_clinical_datetime``, ``_location_id``, ``_rtc_date``: the
      nearest earlier / later clinical row;
    * ``clinical_datetime``, ``clinical_location_id``, ``clinical_rtc_date``:
      the latest clinical row at or before this one (the row itself when it is
      clinical).

    The three clinical values of a link always come from one row, so a nearest
    clinical row without a return date gives NULL, never an older date.
    """
    rows = _with_link_values(timeline, rtc_col)
    slim = rows if slim is None else _with_link_values(slim, rtc_col)
    cuts = timeline_cuts(slim, split_rows)
    # Every window below has the same partitioning and order, so Spark plans one
    # exchange on (patient, range) and one sort for all of them.
    rows = _with_ranges(rows, cuts)

    if drop_duplicate_rows:
        prev_key = _window_sql("lag(struct(encounter_id, sort_index))")
        rows = rows.withColumn("_copy", prev_key == F.struct("encounter_id", "sort_index"))
        rows = rows.where(F.col("_copy").isNull() | ~F.col("_copy")).drop("_copy")

    window = f"PARTITION BY person_id, _range ORDER BY {', '.join(_ORDER)}"
    local = rows.selectExpr(
        "*",
        f"row_number() OVER ({window}) AS _seq",
        "count(1) OVER (PARTITION BY person_id, _range) AS _n",
        f"lag(_row) OVER ({window}) AS _prev",
        f"lead(_row) OVER ({window}) AS _next",
        f"lag(_clin) IGNORE NULLS OVER ({window}) AS _prev_clin",
        f"lead(_clin) IGNORE NULLS OVER ({window}) AS _next_clin",
        f"last(_clin, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _carry",
    )

    # Spark moves the semi join below the decoding of the return date.
    of_cut_patients = slim.join(F.broadcast(cuts.select("person_id")), "person_id", "left_semi")
    edges = _range_edges(_with_ranges(of_cut_patients, cuts), drop_duplicate_rows)
    linked = local.join(F.broadcast(edges), ["person_id", "_range"], "left")
    if people is not None:
        linked = linked.join(_per_range(people, cuts), ["person_id", "_range"])

    clinical = {"prev_clinical": "_prev_clin", "next_clinical": "_next_clin", "clinical": "_carry"}
    edge = {"_carry": "_edge_prev_clin"}
    return linked.selectExpr(
        *[f"`{c}`" for c in linked.columns if not c.startswith("_")],
        "CAST(_seq + coalesce(_offset, 0) AS INT) AS seq",
        "CAST(coalesce(_total, _n) AS INT) AS n_rows",
        *[f"coalesce(_{side}, _edge_{side}).{x} AS {side}_encounter_{x}" for side in ("prev", "next") for x in ("datetime", "type")],
        *[
            f"coalesce({link}, {edge.get(link, '_edge' + link)}).{x} AS {name}_{x}"
            for name, link in clinical.items()
            for x in ("datetime", "location_id", "rtc_date")
        ],
    )


def _range_edges(rows: DataFrame, drop_duplicate_rows: bool) -> DataFrame:
    """Per (patient, range) of cut patients: what lies in earlier and later ranges."""
    key = F.struct(*_order_cols())
    if drop_duplicate_rows:
        rows = rows.groupBy("person_id", "_range", "is_clinical", *_ORDER).agg(
            F.max("_row").alias("_row"), F.max("_clin").alias("_clin")
        )

    def keyed(value: Column) -> Column:
        return F.struct(key.alias("k"), value.alias("v"))

    clinical = F.col("is_clinical")
    per_range = rows.groupBy("person_id", "_range").agg(
        F.min(keyed(F.col("_row"))).alias("_first"),
        F.max(keyed(F.col("_row"))).alias("_last"),
        F.min(F.when(clinical, keyed(F.col("_clin")))).alias("_first_clin"),
        F.max(F.when(clinical, keyed(F.col("_clin")))).alias("_last_clin"),
        F.count(F.lit(1)).alias("_range_rows"),
    )
    w = Window.partitionBy("person_id").orderBy("_range")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    return per_range.select(
        "person_id",
        "_range",
        F.lag("_last").over(w)["v"].alias("_edge_prev"),
        F.lead("_first").over(w)["v"].alias("_edge_next"),
        F.last("_last_clin", ignorenulls=True).over(before)["v"].alias("_edge_prev_clin"),
        F.first("_first_clin", ignorenulls=True).over(after)["v"].alias("_edge_next_clin"),
        F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_range_rows").over(Window.partitionBy("person_id")).alias("_total"),
    )


def attach_location(df: DataFrame, clinic_location: DataFrame) -> DataFrame:
    """Add the facility uuid as ``location_uuid``; rows whose location is NULL
    or not a known facility are dropped.  Spark broadcasts the facility table
    when it is under the broadcast threshold."""
    locations = clinic_location.select("location_id", F.col("uuid").alias("location_uuid"))
    return df.join(locations, "location_id", "inner").select(*df.columns, "location_uuid")
