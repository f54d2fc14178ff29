"""Time bounds do not depend on the process's time zone; streams read a table
from a folder as from a file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest

from screenflat import jobs
from screenflat.functions.dates import instant


@pytest.mark.parametrize("zone", ["America/New_York", "Africa/Nairobi"])
def test_time_bounds_keep_their_wall_clock(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        text = spark.range(1).select(instant(dt.datetime(2024, 6, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2024-06-01 00:00:00"


def test_streams_read_tables_stored_as_folders(spark, smoke_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("flat_obs", "flat_lab_obs", "flat_orders", "person_attribute"):
        spark.read.parquet(os.path.join(smoke_dir, f"{name}.parquet")).repartition(2).write.parquet(os.path.join(root, f"{name}.parquet"))
    for job in (jobs.observation_entries_stream, jobs.changed_patients_stream):
        rows = [sorted(map(str, job(spark, folder).collect())) for folder in (smoke_dir, root)]
        assert rows[0] == rows[1] and rows[0]


def test_a_stream_over_a_missing_table_fails(spark):
    with pytest.raises(Exception, match="FileNotFound|does not exist"):
        jobs.observation_entries_stream(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
