"""From raw documents to token ids: a corpus prepared for training in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables
``documents``, ``labels`` and ``benchmark``, and returns the documents it keeps
with their columns unchanged; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, exact_dedup, quality, queries, simhash
from strata.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = quality.quality_score(F.col("text"), queries.quality_model(spark, folder), spark)
    return docs.where(score >= queries.GOOD)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def keep_different(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontaminate.drop_contaminated(docs, queries.table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return queries.encoded(spark, docs)


STAGES = [("quality", keep_good), ("exact copies", keep_distinct), ("near copies", keep_different),
          ("benchmark passages", keep_clean), ("token ids", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table documents; each result is written to shared storage before the next stage reads it."""
    docs, base = queries.table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
