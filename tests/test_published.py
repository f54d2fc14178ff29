"""The published table: updates, old versions, stopped runs, moved encounters,
compaction, and runs that publish at the same time.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from screenflat.plans.published import PublishedTable, Run

COLUMNS = "person_id bigint, encounter_id bigint, note string"


@pytest.fixture
def table(spark, tmp_path):
    table = PublishedTable(spark, os.path.join(tmp_path, "flat"))
    table.publish(_rows(spark, (1, 10, "a"), (1, 11, "a"), (2, 20, "a"), (3, 30, "a")))
    return table


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), COLUMNS)


def _patients(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "person_id bigint")


def _found(df):
    return sorted(tuple(r) for r in df.collect())


def test_an_update_writes_only_its_rows_and_readers_keep_their_version(spark, table):
    before = table.read()
    number = table.publish(_rows(spark, (1, 11, "b"), (4, 40, "b")), _patients(spark, 1, 3, 4))
    assert _found(table.read()) == [(1, 11, "b"), (2, 20, "a"), (4, 40, "b")]
    assert _found(before) == _found(table.read(1)) == [(1, 10, "a"), (1, 11, "a"), (2, 20, "a"), (3, 30, "a")]
    rows, patients = table.written(number)
    assert rows.count() == 2 and _found(patients) == [(1,), (3,), (4,)]
    # Another reader finds the table by its folder alone.
    assert _found(PublishedTable(spark, table.folder).read()) == _found(table.read())


def test_a_stopped_run_leaves_table_and_log(spark, table):
    def stop() -> Run:
        raise RuntimeError("stopped")

    before = _found(table.read())
    with pytest.raises(RuntimeError, match="stopped"):
        table.publish(_rows(spark, (1, 11, "b")), _patients(spark, 1), run=stop)
    assert _found(table.read()) == before and table.latest() == 1 and table.run_log().isEmpty()
    run = Run(dt.datetime(2024, 1, 2, 3, 4, 5, 678), dt.datetime(2024, 1, 2), "v", 7)
    table.publish(_rows(spark, (1, 11, "b")), _patients(spark, 1), run=lambda: run)
    assert _found(table.run_log()) == [(run.started, run.mark, "v", 7)]


def test_an_encounter_that_moved_leaves_its_old_patient(spark, table):
    table.publish(_rows(spark, (2, 10, "b"), (2, 20, "b")), _patients(spark, 2))
    assert _found(table.read()) == [(1, 11, "a"), (2, 10, "b"), (2, 20, "b"), (3, 30, "a")]
    table.publish(_rows(spark, (1, 10, "c")), _patients(spark, 1))  # and back
    assert _found(table.read()) == [(1, 10, "c"), (2, 20, "b"), (3, 30, "a")]


def test_compaction_keeps_the_rows(spark, table):
    for note in "bcd":
        table.publish(_rows(spark, (1, 11, note)), _patients(spark, 1))
    before = _found(table.read())
    table.compact()
    assert _found(table.read()) == before and len(table.versions().orderBy("number").collect()[-1].changes) == 1
    table.publish(_rows(spark), _patients(spark, 1))
    assert _found(table.read()) == [(2, 20, "a"), (3, 30, "a")]


def test_runs_that_finish_together_are_all_published(spark, table):
    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(lambda i: table.publish(_rows(spark, (i, 100 + i, "b")), _patients(spark, i)), range(5, 13)))
    assert sorted(found) == list(range(2, 10))
    assert {r.person_id for r in table.read().collect()} == {1, 2, 3, *range(5, 13)}


def test_published_patients_leave_the_queue(spark, table):
    queue = _patients(spark, 1, 2, 9)
    table.publish(_rows(spark, (1, 11, "b")), _patients(spark, 1, 9), queue="q")
    assert _found(table.waiting(queue, "q")) == [(2,)]
    assert table.waiting(queue, "other").count() == 3


def test_nothing_published(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    assert table.latest() == 0 and table.run_log().isEmpty()
    with pytest.raises(ValueError, match="nothing is published"):
        table.read()
