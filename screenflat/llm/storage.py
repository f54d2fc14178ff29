"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenflat.session import new_run_dir


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and read it
    back: later steps use it without computing it again, also after executors
    are lost, and the optimizer knows its size."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that no name can clash with a result's."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns))
