"""Source tables of the flat-table job.

The job reads raw clinical extracts, one table each.  ``load_sources`` returns
lazy DataFrames; nothing is read until an action runs, so every downstream
filter and projection reaches the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

# Source tables and the columns the job relies on (Spark SQL DDL).
SOURCE_SCHEMAS = {
    "flat_obs": "person_id bigint, visit_id bigint, encounter_id bigint, "
    "encounter_datetime timestamp_ntz, encounter_type int, location_id int, obs string, "
    "obs_datetimes string, max_date_created timestamp_ntz",
    "flat_lab_obs": "person_id bigint, encounter_id bigint, test_datetime timestamp_ntz, "
    "encounter_type int, obs string, max_date_created timestamp_ntz",
    "flat_orders": "person_id bigint, encounter_id bigint, orders string, max_date_created timestamp_ntz",
    "person": "person_id bigint, gender string, birthdate date, death_date timestamp_ntz, "
    "date_created timestamp_ntz, date_changed timestamp_ntz, date_voided timestamp_ntz",
    "person_attribute": "person_attribute_id bigint, person_id bigint, person_attribute_type_id int, "
    "value string, voided tinyint",
    "encounter": "encounter_id bigint, patient_id bigint, encounter_type int, "
    "encounter_datetime timestamp_ntz, location_id int, date_created timestamp_ntz, "
    "date_changed timestamp_ntz, voided tinyint",
    "clinic_location": "location_id int, uuid string, name string, retired tinyint",
    "flat_log": "date_created timestamp_ntz, date_updated timestamp_ntz, table_name string, "
    "seconds_to_complete int",
    "build_queue": "person_id bigint",
}


def table_path(root: str, name: str) -> str:
    """Where a table lives: ``<root>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(root, f"{name}.parquet")


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """The folder and file-name pattern that a stream reads a table from: the
    table's own folder, or its single file among others.  A missing table is
    an error, since a stream over nothing would report success."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(root, name), "*.parquet") if status.isDirectory() else (root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Sources:
    """The source tables of one run, as lazy DataFrames."""

    flat_obs: DataFrame
    flat_lab_obs: DataFrame
    person: DataFrame
    person_attribute: DataFrame
    clinic_location: DataFrame
    flat_orders: DataFrame | None = None
    encounter: DataFrame | None = None
    flat_log: DataFrame | None = None
    build_queue: DataFrame | None = None

    def with_(self, **changes) -> Sources:
        return replace(self, **changes)


def load_sources(spark: SparkSession, root: str) -> Sources:
    """All source tables under ``root``."""
    return Sources(**{name: read_table(spark, root, name) for name in SOURCE_SCHEMAS})


def spread_for_cpu_work(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work (decoding)
    when the scan produced fewer splits than there are cores.

    Large inputs already have many more splits than cores and are returned
    unchanged; a table stored as a few big row groups is redistributed round
    robin, which is cheap next to decoding it on a handful of cores.  Where
    ``df`` joins or groups, pass the table it reads as ``scan``: its splits are
    counted without running anything.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (df if scan is None else scan).rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
