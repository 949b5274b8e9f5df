"""Documents that resemble a target collection, drawn by importance.

Words are hashed to buckets. How much more common a bucket is in the target
than in the corpus is its gain, and the mean gain of a document's words is its
weight. Random noise fixed by the document's id is added, so taking the highest
scores draws without replacement in proportion to the weights. The score of the
last winner is found by weighted medians of the partitions' medians; no table
is sorted but that of the winners.
"""

from __future__ import annotations

import hashlib
import math
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.text_arrays import map_slices, slices, text_bytes, words
from moneytrail.operators.numbering import number_rows
from moneytrail.session import storage_path

BUCKETS = 10_000
# Words are runs of digits, Latin letters and all characters beyond ASCII.
NOT_WORD = np.ones(256, bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    NOT_WORD[_low:_high + 1] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
# The usual table of CRC-32: the remainder of every byte.
CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_TABLE = np.where(CRC_TABLE & 1, CRC_TABLE >> 1 ^ np.uint32(0xEDB88320), CRC_TABLE >> 1)
# Longer words are rare and hashed one by one.
SHORT_WORD = 24


def crc32_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of every byte range, all short ranges at once, byte by byte."""
    size = end - start
    order = np.argsort(-np.minimum(size, SHORT_WORD + 1), kind="stable")
    begin, ordered = start[order], size[order]
    crc = np.full(len(start), 0xFFFFFFFF, np.uint32)
    for k in range(min(int(size.max(initial=0)), SHORT_WORD)):
        live = int(np.searchsorted(-ordered.clip(max=SHORT_WORD + 1), -k, "left"))
        crc[:live] = CRC_TABLE[(crc[:live] ^ data[begin[:live] + k]) & 0xFF] ^ (crc[:live] >> 8)
    out = np.empty(len(start), np.uint32)
    out[order] = ~crc
    for k in np.flatnonzero(size > SHORT_WORD):
        out[k] = zlib.crc32(data[start[k]:end[k]].tobytes())
    return out


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the bucket of every word of a string column."""
    data, offsets = text_bytes(column)
    found = words(data, offsets, NOT_WORD)
    return found.doc, (crc32_of(LOWER[data], found.start, found.end) % BUCKETS).astype(np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Words per bucket over all texts."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(word_buckets(part.column("text"))[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])
    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in target and corpus, in thousandths, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: object) -> int:
    """Gumbel noise in thousandths that depends on the seed and the id alone."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight`` and ``score`` of every document."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, bucket = word_buckets(batch.column("text"))
        n = np.bincount(doc, minlength=len(batch))
        total = np.zeros(len(batch), np.int64)
        np.add.at(total, doc, gains[bucket])
        weight = total // np.maximum(n, 1)
        extra = np.array([noise(seed, d) for d in batch.column("doc_id").to_pylist()], np.int64)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n), pa.array(weight), pa.array(weight + extra)],
            ["doc_id", "n_features", "weight", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        map_slices("text", work), "doc_id long, n_features long, weight long, score long")


def _split(pivot: tuple[int, int] | None, low: tuple | None, high: tuple | None):
    """Per task: size and median of the open keys up to the pivot, and of those after it."""
    def run(batches):
        keys = [np.c_[-b.column("score").to_numpy(), b.column("doc_id").to_numpy()] for b in batches]
        keys = np.concatenate(keys) if keys else np.zeros((0, 2), np.int64)

        def after(key):
            return (keys[:, 0] > key[0]) | ((keys[:, 0] == key[0]) & (keys[:, 1] > key[1]))
        is_open = np.ones(len(keys), bool)
        if low:
            is_open &= after(low)
        if high:
            is_open &= ~after(high)
        late = after(pivot) if pivot else np.ones(len(keys), bool)
        rows = []
        for side, chosen in ((0, is_open & ~late), (1, is_open & late)):
            own = keys[chosen]
            if len(own):
                middle = own[np.lexsort((own[:, 1], own[:, 0]))[(len(own) - 1) // 2]]
                rows.append((side, len(own), int(middle[0]), int(middle[1])))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)],
                                         ["side", "n", "key", "doc_id"])
    return run


def cutoff(scores: DataFrame, count: int) -> tuple[int, int] | None:
    """Negated score and ``doc_id`` of the ``count``-th best row; equal scores go by ``doc_id``.

    In each round the tasks' medians, weighted by the rows still open in them,
    give a pivot with at least a quarter of these rows on either side, so a
    fixed share is settled whatever the order of the rows.
    """
    pivot = low = high = None
    while count > 0:
        rows = scores.select("score", "doc_id").mapInArrow(
            _split(pivot, low, high), "side long, n long, key long, doc_id long").collect()
        upto = sum(r["n"] for r in rows if r["side"] == 0)
        if pivot:
            if upto == count:
                return pivot
            if upto > count:
                high = pivot
            else:
                low, count = pivot, count - upto
        side = int(not pivot or low == pivot)
        medians = sorted((r["key"], r["doc_id"], r["n"]) for r in rows if r["side"] == side)
        if not medians:
            return None
        passed, half = 0, sum(m[2] for m in medians) / 2
        for key, doc_id, n in medians:
            passed += n
            if passed >= half:
                break
        pivot = (key, doc_id)
    return None


def draw(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Every document with its weight, its score and, if drawn, its rank.

    Drawn are ``percent`` of the documents with ``least_words`` or more, rounded
    down. Null and empty texts have no words and weight 0; without any target
    text, weights only tell rare words from common ones. ``doc_id`` must be
    unique and not null. Other columns are ignored.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    path = storage_path(spark, "target-sampling", uuid.uuid4().hex)
    scored(docs, gains, seed).write.parquet(path)
    scores = spark.read.schema("doc_id long, n_features long, weight long, score long").parquet(path)
    eligible = scores.where(F.col("n_features") >= least_words)
    last = cutoff(eligible, eligible.count() * percent // 100)
    if last is None:
        return scores.withColumn("rank", F.lit(None).cast("long"))
    order = -F.col("score")
    won = (F.col("n_features") >= least_words) & (
        (order < last[0]) | ((order == last[0]) & (F.col("doc_id") <= last[1])))
    winners = number_rows(scores.where(won).withColumn("_order", order), ["_order", "doc_id"], F.col("_order"),
                          name="rank").drop("_order")
    return winners.unionByName(scores.where(~won).withColumn("rank", F.lit(None).cast("long")))
