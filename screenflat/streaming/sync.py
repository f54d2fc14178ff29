"""Keep the flat table current from a stream of changed patient ids.

Each micro-batch names patients to refresh.  ``foreachBatch`` recomputes
their whole history and publishes their rows as a new version of the table,
marked with the batch.  A replayed batch that is published already is skipped,
so a restart from the checkpoint neither loses nor repeats a refresh.  The
refresh is recomputed from the sources, so it needs no event-time watermark or
state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenflat.operators.cohorts import exclude_test_patients
from screenflat.plans.flatten import flatten_encounters
from screenflat.plans.published import PublishedTable
from screenflat.sources.tables import Sources


def start_stream_sync(
    changes: DataFrame,
    sources: Sources,
    table: PublishedTable,
    checkpoint: str,
    profile: str = "current",
    as_of: dt.date | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Refresh the patients named by the streaming DataFrame ``changes``
    (column ``person_id``) in ``table``."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # Every new checkpoint counts from 0, so its name is part of the mark.
        mark = f"{checkpoint}#{batch_id}"
        if not table.versions().where(F.col("batch") == mark).isEmpty():
            return  # published before a restart
        cohort = exclude_test_patients(batch.select("person_id").distinct(), sources.person_attribute)
        if not cohort.isEmpty():
            table.publish(flatten_encounters(sources, profile, as_of, dt.datetime.now(), cohort), cohort, batch=mark)

    writer = changes.select("person_id").writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
