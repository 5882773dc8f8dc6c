"""Corpus jobs: each reads the tables of a folder and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.collocations import collocations
from tillroll.llm.contamination import find_benchmark_text, with_hit_counts
from tillroll.llm.conversations import speaker_views
from tillroll.llm.line_templates import drop_template_lines
from tillroll.llm.mixing import mix_sources, repetition_rates
from tillroll.llm.near_duplicates import group_near_duplicates
from tillroll.llm.page_text import extract_main_text
from tillroll.llm.personal_data import KINDS, personal_data
from tillroll.llm.quality import QualityModel, labelled_sample, quality_score, train
from tillroll.llm.sharding import shard_rows
from tillroll.llm.web_archive import read_archive, write_archive
from tillroll.session import run_folder

GOOD_SCORE = 0.3  # texts scoring below are rejected
TRAINING_TEXTS = 5_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text."""
    docs = _table(spark, tables_dir, "documents")
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return shard_rows(sized, shards, [F.col("doc_id")]).withColumn("grown_shard", F.lit(None).cast("int"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with sources repeated or thinned to flatter shares of its bytes, shuffled."""
    return mix_documents(_table(spark, tables_dir, "documents"))


def mix_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Documents repeated so that each source's share of bytes follows its square root."""
    rates = repetition_rates(docs, source, F.octet_length(text))
    return mix_sources(docs, rates, source, [key, text])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and of which items."""
    found = contaminated_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Documents with what they hit of the benchmark and whether that is a twentieth of their words."""
    return with_hit_counts(find_benchmark_text(docs, text, benchmark, "item_id", "text"))


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """The classifier, fitted to a sample of the labelled documents that are not held out."""
    labels = _table(spark, tables_dir, "labels").where(~_held_out())
    return train(labelled_sample(_table(spark, tables_dir, "documents"), labels, "doc_id", "text", "quality", TRAINING_TEXTS))


def _held_out():
    """A fifth of the documents, kept away from training; a missing id is held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    model = quality_model(spark, tables_dir)
    scored = _table(spark, tables_dir, "documents").select("doc_id", _held_out().alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates and whether it is the one to keep."""
    grouped = group_near_duplicates(_table(spark, tables_dir, "documents"), "doc_id", "text")
    return grouped.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"), F.col("id").eqNullSafe(F.col("group")).alias("kept")
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of plain finds per kind, their digest, and all spans."""
    found = _table(spark, tables_dir, "documents").select("doc_id", personal_data("text").alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("found", lambda s: ~s["disguised"])
    counts = [F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), F.size("found").cast("long").alias("n_found"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a web archive of all pages says about them after it was written and read back."""
    folder = run_folder(spark, "web-archive")
    return read_archive(write_archive(_table(spark, tables_dir, "pages"), folder), folder)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_template_lines(_table(spark, tables_dir, "documents"), "doc_id", "text", least_tokens=1)


def conversation_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers, with loss masks."""
    return speaker_views(_table(spark, tables_dir, "conversations"), "conv_id", "turn", "role", "text")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"), "url", "html")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two and three words that bind their words most, in each language."""
    return collocations(_table(spark, tables_dir, "documents"), "text", "lang")
