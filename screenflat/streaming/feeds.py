"""Structured Streaming versions of the unpack and the change detection.

Sources are folders of Parquet files that receive appended rows; a file-name
glob picks a table's files out of a shared landing folder.
Both jobs checkpoint their progress and state, so a restarted job resumes
where it stopped: the file sink's commit log makes each entry land once, and
the change feed keeps one running minimum per patient in the state store
(RocksDB is recommended for large state, see ``screenflat.session``).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenflat.functions.dates import instant
from screenflat.operators.cohorts import test_patient_ids
from screenflat.plans.observations import explode_entries
from screenflat.sources.tables import SOURCE_SCHEMAS


def _row_hash(df: DataFrame) -> F.Column:
    cols = [c for c in df.columns]
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])


def start_observation_entries_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str = "*.parquet",
) -> StreamingQuery:
    """Unpack encounter rows as they arrive and append their entries to ``sink``.

    A row identical to one already received (same encounter id and same
    content) adds nothing, even in a later micro-batch: the stream keeps the
    (encounter id, row hash) keys it has seen in its state store.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS["flat_obs"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    fresh = rows.withColumn("_row", _row_hash(rows)).dropDuplicates(["encounter_id", "_row"]).drop("_row")
    entries = explode_entries(fresh)
    writer = (
        entries.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def _stamps_after(
    spark: SparkSession,
    sources: dict[str, tuple[str, str]],
    person_attribute: DataFrame,
    watermark: dt.datetime,
    max_files_per_trigger: int | None,
) -> DataFrame:
    """A stream of (person_id, max_date_created) with the appended rows stamped
    strictly after ``watermark``, without test patients."""
    w = instant(watermark)
    streams = []
    for name in ("flat_obs", "flat_lab_obs", "flat_orders"):
        folder, file_glob = sources[name]
        reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(folder).select("person_id", "max_date_created")
        streams.append(rows.where(F.col("max_date_created") > w))
    changes = streams[0].unionByName(streams[1]).unionByName(streams[2])
    # Test patients are a static table; a left join with a NULL test keeps the rest.
    tests = test_patient_ids(person_attribute).select("person_id", F.lit(True).alias("_test"))
    return changes.join(tests, "person_id", "left").where(F.col("_test").isNull()).drop("_test")


def start_changed_ids_stream(
    spark: SparkSession,
    sources: dict[str, tuple[str, str]],
    person_attribute: DataFrame,
    watermark: dt.datetime,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each changed patient's id to the Parquet folder ``sink`` once,
    in the batch of the first row stamped after ``watermark``.

    The ids written so far are the stream's state, and the file sink commits
    each batch once, so a restart writes no id again."""
    ids = _stamps_after(spark, sources, person_attribute, watermark, max_files_per_trigger).select("person_id")
    writer = ids.dropDuplicates(["person_id"]).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def start_changed_patients_stream(
    spark: SparkSession,
    sources: dict[str, tuple[str, str]],
    person_attribute: DataFrame,
    watermark: dt.datetime,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each changed patient's first change current, from the appended rows
    of the observation, lab and order tables; ``sources`` maps each table to
    (folder, file glob).

    ``first_change`` is the smallest stamp strictly after ``watermark`` seen so
    far.  Each micro-batch writes the patients that had new rows to a folder of
    its own; ``read_changed_patients`` reduces them to one row per patient, so a
    replayed batch changes nothing.  ``start_changed_ids_stream`` tells who is new.
    """
    kept = _stamps_after(spark, sources, person_attribute, watermark, max_files_per_trigger)
    first = kept.groupBy("person_id").agg(F.min("max_date_created").alias("first_change"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each attempt writes a folder of its own; a replayed batch only
        # repeats running minimums, which reading takes the minimum of again.
        batch.write.mode("errorifexists").parquet(os.path.join(sink, f"batch={batch_id:012d}-{uuid.uuid4().hex}"))

    writer = (
        first.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_changed_patients(spark: SparkSession, sink: str) -> DataFrame:
    """The changed patients written so far: one row per patient with its
    earliest change (later batches can only lower it)."""
    schema = "person_id bigint, first_change timestamp_ntz"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sink)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):  # nothing written yet
        return spark.createDataFrame([], schema)
    written = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(sink)
    return written.groupBy("person_id").agg(F.min("first_change").alias("first_change"))
