"""Corpus jobs over the stored tables: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import (
    jaccard,
    language,
    multiset,
    packing,
    passages,
    pii,
    resampling,
    scoring,
    sharding,
    spelling,
    subwords,
    toxicity,
    vectors,
)
from fundlake.sources.tables import read_table


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest ``doc_id`` it is connected to by shared text."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(read_table(spark, folder, "documents"), ranks, capacity=1024, end_id=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is kept from training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", language.held_out("doc_id", 4, 2))
    model = language.train(docs.filter("not held_out"))
    named = language.identify(docs, model)
    return named.select("doc_id", language.held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def near_vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its near copies counted and the smallest ``vec_id`` they lead to."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier one holds."""
    return passages.without_repeats(read_table(spark, folder, "documents"), least_words=50, similarity=0.8)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data found in every document, by kind and place."""
    return pii.span_report(pii.find_personal_data(read_table(spark, folder, "documents")))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy."""
    return multiset.compare_edited(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a third of the labels is kept from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    terms = toxicity.train(docs, labels.filter(~language.held_out("doc_id", 3, 1)))
    rated = toxicity.score(docs, terms)
    return rated.select(
        "doc_id", language.held_out("doc_id", 3, 1).alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"),
    )


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability; a seventh of them is kept from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = language.held_out("doc_id", 7, 2)
    scored = scoring.score_texts(docs, ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.decode(subwords.encode(read_table(spark, folder, "documents"), model), model)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the texts of ``benchmark``, and the twentieth drawn by it."""
    target = read_table(spark, folder, "benchmark")
    return resampling.resample(read_table(spark, folder, "documents"), target, percent=5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near equal size, ordered by language, source and size."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents with the more frequent spelling one letter away."""
    return spelling.spelling_variants(read_table(spark, folder, "documents"))
