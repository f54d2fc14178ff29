"""Lengths of the documents in flat token files.

Such a file is nothing but token ids, documents one after the other, each
closed by an end-of-document id; it has no index.  The files are read in blocks
of fixed size, in parallel, and each block is searched for the separator in
one vectorised comparison.  A document can begin in any earlier block: a prefix
scan over the blocks' summaries (how many separators, where the last one is)
gives each block the number and the start of its first document.

Defined cases: an empty file has no documents; two separators in a row enclose
a document of no tokens; tokens after the last separator are a document that
is not ``closed``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from screenflat.llm.storage import keep

BLOCK_TOKENS = 1 << 20


def document_lengths(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of ``files`` (path, and length in bytes): path,
    document (its number in the file, from 0), start (tokens before it),
    n_tokens (without the separator) and closed.

    Ids are unsigned little-endian integers of ``width`` bytes."""
    size = block_tokens * width
    blocks = files.filter("length > 0").select("path", "length", F.explode(F.expr(f"sequence(0, (length - 1) div {size})")).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            ends = []
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist(), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as f:
                    f.seek(block * size)
                    ids = np.frombuffer(f.read(size), f"<u{width}")
                ends.append(np.flatnonzero(ids == separator) + block * block_tokens)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends, pa.list_(pa.int64()))], names=["path", "length", "block", "ends"])

    spread = blocks.repartition(max(1, 4 * files.sparkSession.sparkContext.defaultParallelism), "path", "block")
    found = keep(spread.mapInArrow(search, "path string, length long, block long, ends array<long>"), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summaries = found.select("path", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    first = summaries.select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("start")
    )
    stitched = found.join(first, ["path", "block"])
    # The last block also closes what follows the last separator.
    tokens = F.expr(f"length div {width}")
    is_last = F.col("block") == F.expr(f"(length - 1) div {size}")
    tail = is_last & (F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, F.col("start")) < tokens)
    closed = F.transform("ends", lambda e: F.struct(e.alias("end"), F.lit(True).alias("closed")))
    documents = F.when(tail, F.concat(closed, F.array(F.struct(tokens.alias("end"), F.lit(False).alias("closed"))))).otherwise(closed)
    starts = F.concat(F.array("start"), F.transform("ends", lambda e: e + 1))
    return (
        stitched.select("path", "earlier", starts.alias("starts"), F.posexplode(documents).alias("k", "document"))
        .select("path", (F.col("earlier") + F.col("k")).alias("document"), F.col("starts")[F.col("k")].alias("start"), F.col("document.end").alias("end"), "document.closed")
        .select("path", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "closed")
    )
