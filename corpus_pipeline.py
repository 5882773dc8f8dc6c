"""Turn the raw ``documents`` table into a sharded training corpus.

Each stage takes the documents the one before it kept and returns them with
the same columns; the last adds ``shard`` and ``slot``. ``run`` stores the
result of every stage, so a failure later on does not undo earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jobs
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.quality import quality_score
from tillroll.llm.sharding import shard_rows
from tillroll.llm.storage import stored

SHARDS = 40
_OWN = "document_"


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` under names that no column added by an operator has."""
    return docs.toDF(*[_OWN + c for c in docs.columns])


def _named_as(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The columns of ``docs`` in ``found`` under their names again."""
    return found.select(*[F.col(f"`{_OWN}{c}`").alias(c) for c in docs.columns])


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return docs.where(quality_score(jobs.quality_model(spark, sf_dir), "text") >= jobs.GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, "doc_id", "text")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = jobs.contaminated_documents(_set_apart(docs), benchmark, _OWN + "text")
    return _named_as(docs, found.where("not contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until sources have their target shares."""
    return _named_as(docs, jobs.mix_documents(_set_apart(docs), _OWN + "doc_id", _OWN + "source", _OWN + "text"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts."""
    return shard_rows(docs, SHARDS, [F.col("doc_id")])


STAGES = [
    ("quality classifier", reject_poor_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
