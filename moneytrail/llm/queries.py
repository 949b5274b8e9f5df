"""Corpus jobs over a folder of Parquet tables, each taking ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm import (benchmark_leaks, language_id, line_cleaning, near_duplicates, page_text, piece_tokenizer,
                            repeated_passages, repeated_word_runs, target_sampling, token_shards, toxicity, whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line rules and base counts of every document, without the cleaned text."""
    return line_cleaning.clean_lines(_table(spark, folder, "documents")).drop("clean_text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fold."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a network that never saw the held-out fold."""
    docs = _table(spark, folder, "documents")
    return language_id.identify(docs, language_id.train(docs)).select(
        "doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_tokenizer.encode(_table(spark, folder, "documents"),
                                  piece_tokenizer.PieceTokenizer.load(model))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(_table(spark, folder, "pages"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item."""
    return benchmark_leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written as compressed shards and read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_shards.encode_corpus(_table(spark, folder, "documents"), tokenizer)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document among its near copies."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages that an earlier one holds."""
    return repeated_passages.remove_repeats(_table(spark, folder, "documents")).drop("kept_text")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    rows = whitening.whiten(_table(spark, folder, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return target_sampling.draw(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to runs of 13 words that an earlier one holds."""
    return repeated_word_runs.remove_repeats(_table(spark, folder, "documents")).drop("kept_text")
