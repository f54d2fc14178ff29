"""A published flat table that runs update while readers go on using it.

Readers need only the table's folder.  In it, ``rows`` holds the rows that each
run wrote (one folder per change), ``replaced`` the patients whose earlier rows
they replace, and ``versions`` one small file per version.  A version file
names the changes in force, oldest first, and the run-log row of its run.

Publishing a version is one rename that fails if the number is taken, so
table and log change together or not at all, a run that stops midway leaves
both as they were, and runs that finish at the same time follow each other.
Files are never changed or removed: a reader who began before an update ends
on the version it began with.

A run writes only its patients' rows.  Reading drops a row when a later change
replaced its patient; the lists of patients are small beside the table, so the
table isn't shuffled for it.  ``compact`` writes the table anew as one change,
which keeps reading fast after many runs.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenflat.sources.tables import SOURCE_SCHEMAS

_RUN = "struct<date_created: string, date_updated: string, table_name: string, seconds_to_complete: int>"
_VERSION = f"number long, changes array<string>, run {_RUN}, change string, queue string, batch string"
_REPLACED = "person_id bigint, encounter_id bigint, change string"


@dataclass(frozen=True)
class Run:
    """A run-log row: when the run started, the mark that its sources had
    reached (None for a part of the patients), the table's name and version,
    and how long it took."""

    started: dt.datetime
    mark: dt.datetime | None
    version: str
    seconds: int

    def logged(self) -> dict:
        mark = self.mark.isoformat(" ") if self.mark else None
        return {"date_created": self.started.isoformat(" "), "date_updated": mark, "table_name": self.version, "seconds_to_complete": self.seconds}


class PublishedTable:
    """The flat table in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, *names: str) -> str:
        return os.path.join(self.folder, *names)

    # --- versions ---------------------------------------------------------------

    def latest(self) -> int:
        """The number of the latest version; 0 if nothing is published."""
        found = self._hadoop.Path(self._at("versions", "*.json"))
        files = found.getFileSystem(self._conf).globStatus(found) or []
        return max((int(f.getPath().getName().removesuffix(".json")) for f in files), default=0)

    def versions(self) -> DataFrame:
        """One row per version, with its changes and its run."""
        if not self.latest():
            return self.spark.createDataFrame([], _VERSION)
        return self.spark.read.schema(_VERSION).json(self._at("versions"))

    def _changes(self, number: int) -> list[str]:
        return self.spark.read.schema(_VERSION).json(self._file(number)).first()["changes"] if number else []

    def _file(self, number: int) -> str:
        return self._at("versions", f"{number:012d}.json")

    def _commit(self, changes: Callable[[list[str]], list[str] | None], **notes) -> int | None:
        """Publish the next version.  ``changes`` gets those of the latest one
        and returns the new ones, or None to give up."""
        context = self._hadoop.FileContext.getFileContext(self._hadoop.Path(self.folder).toUri(), self._conf)
        no_overwriting = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        while True:
            number = self.latest()
            new = changes(self._changes(number))
            if new is None:
                return None
            staged, target = (self._hadoop.Path(p) for p in (self._at("staged", f"{uuid.uuid4().hex}.json"), self._file(number + 1)))
            files = staged.getFileSystem(self._conf)
            out = files.create(staged, False)
            out.write(bytearray(json.dumps({"number": number + 1, "changes": new, **notes}).encode()))
            out.close()
            files.mkdirs(target.getParent())
            try:
                context.rename(staged, target, no_overwriting)
                return number + 1
            except Py4JJavaError as e:
                if not e.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
                    raise

    # --- reading ----------------------------------------------------------------

    def read(self, number: int | None = None) -> DataFrame:
        """The table's rows, in its latest version or an earlier one."""
        changes = self._changes(self.latest() if number is None else number)
        if not changes:
            raise ValueError(f"nothing is published in {self.folder}")
        rows = self.spark.read.option("basePath", self._at("rows")).parquet(*(self._at("rows", f"change={c}") for c in changes))
        if len(changes) == 1:
            return rows.drop("change")
        place = F.array_position(F.lit(changes), F.col("change"))
        replaced = self._replaced(changes[1:]).withColumn("place", place)
        whole = F.col("encounter_id").isNull()
        by_patient = replaced.groupBy("person_id").agg(
            F.max(F.when(whole, F.col("place"))).alias("_since"),
            F.collect_list(F.when(~whole, F.struct("encounter_id", "place"))).alias("_moved"),
        )
        moved = F.exists("_moved", lambda m: (m["encounter_id"] == F.col("encounter_id")) & (m["place"] > place))
        current = F.coalesce(place >= F.col("_since"), F.lit(True)) & ~F.coalesce(moved, F.lit(False))
        return rows.join(by_patient, "person_id", "left").where(current).select(*(c for c in rows.columns if c != "change"))

    def _replaced(self, changes: list[str]) -> DataFrame:
        paths = [self._at("replaced", f"change={c}") for c in changes]
        return self.spark.read.schema(_REPLACED).option("basePath", self._at("replaced")).parquet(*paths)

    def written(self, number: int) -> tuple[DataFrame, DataFrame]:
        """What one version's run wrote: its rows, and the patients it replaced."""
        change = self.versions().where(F.col("number") == number).first()["change"]
        patients = self._replaced([change]).where("encounter_id IS NULL").select("person_id")
        return self.spark.read.parquet(self._at("rows", f"change={change}")), patients

    def run_log(self) -> DataFrame:
        """The log rows of all published runs, after those of the log that the
        table was created with."""
        runs = self.versions().where("run IS NOT NULL").select("run.*")
        schema = SOURCE_SCHEMAS["flat_log"]
        runs = runs.selectExpr(*(f"CAST({c.split()[0]} AS {c.split()[1]})" for c in schema.split(", ")))
        earlier = self._hadoop.Path(self._at("earlier_log"))
        if not earlier.getFileSystem(self._conf).exists(earlier):
            return runs
        return self.spark.read.schema(schema).parquet(self._at("earlier_log")).unionByName(runs)

    # --- writing ----------------------------------------------------------------

    def stage(self, df: DataFrame, name: str, *partitions: str) -> DataFrame:
        """Write a run's own intermediate rows beside the table and read them."""
        path = self._at("staged", f"{name}-{uuid.uuid4().hex}")
        df.write.partitionBy(*partitions).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_log(self, flat_log: DataFrame) -> None:
        """Take over the log of runs made before the table was created."""
        flat_log.write.mode("errorifexists").parquet(self._at("earlier_log"))

    def publish(
        self,
        rows: DataFrame,
        patients: DataFrame | None = None,
        run: Callable[[], Run] | None = None,
        queue: str | None = None,
        batch: str | None = None,
    ) -> int:
        """Write ``rows`` and publish them in place of all earlier rows of
        ``patients``, or of the whole table if None.  Returns the version.

        An encounter that moved here from another patient leaves that one.
        ``run`` makes the log row once the rows are written.  ``queue`` takes
        the patients off that queue; ``batch`` names a stream's batch."""
        change = f"c{uuid.uuid4().hex}"
        rows.write.parquet(self._at("rows", f"change={change}"))
        if patients is not None:
            listed = patients.select("person_id", F.lit(None).cast("bigint").alias("encounter_id"))
            if self.latest():
                new = self.spark.read.parquet(self._at("rows", f"change={change}")).select("encounter_id", F.col("person_id").alias("_new"))
                owners = self.read().select("encounter_id", "person_id").join(new, "encounter_id").where("person_id != _new")
                listed = listed.unionByName(owners.select("person_id", "encounter_id"))
            listed.write.parquet(self._at("replaced", f"change={change}"))
        follow = lambda before: [*before, change] if patients is not None else [change]
        return self._commit(follow, change=change, run=run().logged() if run else None, queue=queue, batch=batch)

    def compact(self) -> int | None:
        """Write the table anew as one change.  Changes published meanwhile
        stay behind it; None if a full build has replaced everything."""
        before = self._changes(self.latest())
        change = f"c{uuid.uuid4().hex}"
        self.read().write.parquet(self._at("rows", f"change={change}"))
        return self._commit(lambda now: [change, *now[len(before) :]] if now[: len(before)] == before else None, change=change)

    def waiting(self, patients: DataFrame, queue: str) -> DataFrame:
        """The queue's ``patients`` whose rows no run has published yet."""
        done = [r.change for r in self.versions().where(F.col("queue") == queue).select("change").collect()]
        if not done:
            return patients
        return patients.join(self._replaced(done).where("encounter_id IS NULL").select("person_id"), "person_id", "left_anti")
