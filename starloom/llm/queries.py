"""The operators applied to a folder of tables, one job each.

Every job takes a session and a folder that holds ``documents.parquet`` and, where
needed, ``benchmark.parquet`` and ``labels.parquet``, and returns one row per document
(or per piece of one).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import centroids, decontaminate, fingerprints, jaccard_regions, language_id, markov_model, near_duplicates, packing, personal_data, quality, repeated_passages, sharding
from starloom.llm.batches import remainder, staged

QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents").select("doc_id", "text")


def byte_level_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items concerned."""
    found = decontaminate.find_benchmark_passages(documents(spark, folder), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.words_hit().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a third of the documents is held out of the fit."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(F.coalesce(remainder(F.col("doc_id"), 3), F.lit(1)) != 1))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    packed = packing.pack(documents(spark, folder), byte_level_vocabulary())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out of the fit."""
    docs, labels = documents(spark, folder), table(spark, folder, "labels")
    model = quality.fit(docs, labels.where(remainder(F.col("doc_id"), 5) != 0))
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id",
        (remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans."""
    docs = documents(spark, folder)
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    certain = F.col("certain_spans")
    kinds = F.transform(certain, lambda s: F.substring_index(s, ":", 1))
    counts = [(F.size(certain) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(certain, ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and of its text with the second half exchanged.

    The second half gives way to the start of the document with the next lower id, so the
    two likenesses show how far a half-changed and an unrelated text are told apart.
    """
    docs = documents(spark, folder).withColumn("text", F.coalesce("text", F.lit("")))
    words = staged(fingerprints.lexicon(docs), "lexicon")
    ordered = fingerprints.with_next(fingerprints.in_order(docs, "doc_id", "text"), "text", "follower")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.substring("follower", F.lit(1), half))
    rows = ordered.select("_bucket", "_place", "doc_id", F.length("text").cast("bigint").alias("n_chars"), "text", edited.alias("edited"))
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256))
    both = rows.select("_bucket", "_place", "doc_id", "n_chars", "edited_sha256", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    keys = ["_bucket", "_place", "doc_id", "n_chars", "edited_sha256"]
    made = fingerprints.fingerprint(both, [*keys, "version"], "text", words)
    pick = lambda v: F.max(F.when(F.col("version") == v, F.col("codes")))
    pairs = staged(made.groupBy(*keys).agg(pick(0).alias("own"), pick(1).alias("other")), "fingerprints")
    return fingerprints.with_next(pairs, "own", "next_codes").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("other")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("other")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next_codes")).alias("near_next"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 16 shards of near equal bytes."""
    docs = documents(spark, folder)
    narrow = docs.withColumns({"size": sharding.text_bytes(), "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary"))})
    placed = sharding.shard_by_bytes(narrow)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.link_near_duplicates(documents(spark, folder), width=4)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; a seventh of the documents is held out of the fit."""
    held_out = remainder(F.col("doc_id"), 7) == 2
    scored = markov_model.score_texts(documents(spark, folder), F.coalesce(~held_out, F.lit(True)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that earlier documents hold."""
    cut = repeated_passages.remove_repeated_passages(documents(spark, folder))
    removed = F.aggregate(F.zip_with("span_ends", "span_starts", lambda b, a: b - a), F.lit(0).cast("bigint"), lambda x, y: x + y)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("span_starts").cast("bigint").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents within a Jaccard distance of a fifth, over five-word shingles."""
    return jaccard_regions.join_close_documents(documents(spark, folder), width=5, percent=80)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each vector after five rounds around 40 centroids."""
    found = centroids.cluster_vectors(table(spark, folder, "embeddings"), clusters=40, rounds=5)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroids.centroid_digest().alias("centroid_sha256"))
