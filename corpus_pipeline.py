"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each stage's result is written to shared storage and
read back, so a lost executor or a failed stage never costs the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.config import scratch_path
from starloom.llm import cleaning

STAGES = [
    ("quality", cleaning.keep_good),
    ("near duplicates", cleaning.keep_one_of_each),
    ("benchmark passages", cleaning.drop_contaminated),
    ("personal data", cleaning.mask_private),
    ("packing", cleaning.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
