"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the source tables as views named after them.  The
statements live beside the code of their jobs; this module gathers them.
"""

from __future__ import annotations

from screenflat.operators import cohorts
from screenflat.plans import incremental, orders, timelines


def reference_sql() -> dict[str, str]:
    return {
        "test_patient_ids": cohorts.TEST_PATIENT_IDS_SQL,
        "source_high_water_mark": cohorts.SOURCE_HIGH_WATER_MARK_SQL,
        "last_sync_watermark": cohorts.LAST_SYNC_WATERMARK_SQL,
        "changed_patients": cohorts.CHANGED_PATIENTS_SQL,
        "backfill_slice": cohorts.BACKFILL_SLICE_SQL,
        "form_encounter_scan": timelines.FORM_ENCOUNTER_SCAN_SQL,
        "lab_timeline_rows": timelines.LAB_TIMELINE_ROWS_SQL,
        "patient_timeline_order": timelines.PATIENT_TIMELINE_ORDER_SQL,
        "encounter_neighbour_links": timelines.ENCOUNTER_NEIGHBOUR_LINKS_SQL,
        "clinical_neighbour_links": timelines.CLINICAL_NEIGHBOUR_LINKS_SQL,
        "clinical_context_carry_forward": timelines.CLINICAL_CONTEXT_CARRY_FORWARD_SQL,
        "patient_age_as_of": timelines.PATIENT_AGE_AS_OF_SQL,
        "encounter_orders": orders.ENCOUNTER_ORDERS_SQL,
        "ordered_test_results": orders.ORDERED_TEST_RESULTS_SQL,
        "backdated_arrivals": incremental.BACKDATED_ARRIVALS_SQL,
    }
