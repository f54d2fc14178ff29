"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the corpus tables) and returns its
result, which is written as Parquet and read again as the next stage's input.
All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenflat.llm import packing, repeated_text, secret_scan, simhash, toxicity
from screenflat.llm.queries import labels_to_learn
from screenflat.llm.storage import keep, read_corpus


# Passages of some fifty words: 99 % of all stretches of 51 words are longer.
REPEATED_BYTES = 200


def _with_text(rows: DataFrame, text: Column) -> DataFrame:
    """The rows held in ``doc`` with a new text, and its length if they have one."""
    changed = rows.withColumn("_text", F.when(F.col("doc.text").isNotNull(), text))
    doc = F.col("doc").withField("text", F.col("_text"))
    if "n_chars" in rows.schema["doc"].dataType.names:
        kind = rows.schema["doc"].dataType["n_chars"].dataType
        doc = doc.withField("n_chars", F.length("_text").cast(kind))
    return changed.select(doc.alias("doc")).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below their language's toxicity threshold."""
    model = toxicity.fit_toxicity(read_corpus(spark, root, "documents"), labels_to_learn(read_corpus(spark, root, "labels")))
    return toxicity.score_toxicity(docs, model).filter("not rejected").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the long passages that occur more than once.
    Characters that a passage covers in part stay."""
    found = repeated_text.remove_repeated_text(docs, REPEATED_BYTES)
    spans = repeated_text.whole_characters(F.col("body"), F.col("spans"))
    rest = repeated_text.without_ranges(F.col("body"), spans).cast("string")
    return _with_text(found, F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(rest))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    found = secret_scan.find_secrets(docs, secret_scan.train_models(secret_scan.labelled_strings(docs)))
    return _with_text(found, F.when(F.size("spans") == 0, F.col("doc.text")).otherwise(secret_scan.redacted(F.col("doc.text"), F.col("spans"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of each document's tokens in sequences of fixed length."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the table ``documents``."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
