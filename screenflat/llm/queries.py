"""Corpus jobs: each takes a Spark session and the folder of the corpus tables
and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenflat.llm.benchmark_search import find_items
from screenflat.llm.packing import pack, token_pieces
from screenflat.llm.quality_rules import judge_quality
from screenflat.llm.repeated_text import remove_repeated_text
from screenflat.llm.secret_scan import find_secrets, labelled_strings, spans_text, train_models
from screenflat.llm.simhash import near_duplicates
from screenflat.llm.site_style import main_text
from screenflat.llm.spot_signatures import as_text, likeness, signatures, with_next
from screenflat.llm.storage import read_corpus
from screenflat.llm.toxicity import fit_toxicity, score_toxicity
from screenflat.llm.word_encoding import encode_and_decode


def repeated_text_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the bytes of 400-byte strings found twice."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    removed = F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["begin"]), F.lit(0))
    return remove_repeated_text(docs).select(
        "doc.doc_id",
        F.octet_length("body").cast("long").alias("n_bytes"),
        removed.cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        # A cut can fall within a character.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(read_corpus(spark, root, "documents")).select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack(token_pieces(read_corpus(spark, root, "documents")))


def encoding_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's word tokens and of what they decode to."""
    return encode_and_decode(read_corpus(spark, root, "documents"))


def labels_to_learn(labels: DataFrame) -> DataFrame:
    """Toxicity labels that may be learnt from: a quarter of all ids is held out."""
    return labels.select("doc_id", "toxic").filter(~_held_out())


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a quarter of the labels is held out."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text", "lang")
    scored = score_toxicity(docs, fit_toxicity(docs, labels_to_learn(read_corpus(spark, root, "labels"))))
    return scored.select("doc.doc_id", "score", "rejected").select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "rejected"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's statistics and whether it is kept."""
    return judge_quality(read_corpus(spark, root, "documents"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose last
    third is replaced by the start of the next document, with their likeness."""
    rows = with_next(read_corpus(spark, root, "documents"))
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    marked = rows.withColumn("edited", edited).withColumn("edited_found", signatures(F.col("edited")))
    return marked.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("found")).alias("fingerprint"),
        as_text(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets, by fixed patterns and by models of
    random strings trained on what the patterns find."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_models(labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc.doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = main_text(read_corpus(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["begin"])
    return find_items(docs, read_corpus(spark, root, "benchmark")).select(
        "doc.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
