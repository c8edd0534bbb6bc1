"""Stages that turn a table of documents into packed training sequences.

Each stage takes a session, the documents that the stage before has kept, and the folder
of the other tables. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontaminate, near_duplicates, packing, personal_data, quality
from starloom.llm.queries import QUALITY_THRESHOLD, byte_level_vocabulary, table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.fit(docs, table(spark, folder, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.where(F.col("score") >= QUALITY_THRESHOLD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontaminate.find_benchmark_passages(docs, table(spark, folder, "benchmark"))
    return found.where(~decontaminate.contaminated()).select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs, personal_data.fit(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens, with the token ids of each piece."""
    return packing.pack(docs, byte_level_vocabulary(), with_ids=True)
