"""A training corpus from raw documents, in stages that can be rerun one by one.

Each stage takes the documents its predecessor kept, is written as Parquet
and read again by the next one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm import benchmark_leaks, near_duplicates, piece_tokenizer, repeated_passages, toxicity
from moneytrail.session import storage_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    toxic = toxicity.score(docs, model).where("score >= 0.5")
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    kept = near_duplicates.group_near_duplicates(docs).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds; those left without text go."""
    cleaned = repeated_passages.remove_repeats(docs)
    new = {"text": cleaned["kept_text"], "n_chars": F.char_length(cleaned["kept_text"]).cast("long")}
    return (docs.join(cleaned, docs["doc_id"] == cleaned["doc_id"])
            .where((cleaned["n_removed"] == 0) | (F.btrim(cleaned["kept_text"]) != ""))
            .select([new.get(c, docs[c]).alias(c) for c in docs.columns]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    leaks = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every remaining document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_tokenizer.encode(docs, piece_tokenizer.PieceTokenizer.load(model))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded corpus."""
    base = storage_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs
