"""Toxicity scores that don't hang on which group a text mentions.

A logistic model over the words of a text is trained on labelled documents.
For every training text that names a group, a counterfactual copy names
another group instead; the training loss adds a penalty on the difference of
the two scores, so neutral mentions of a group don't raise the score.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.text_arrays import LOWER, U64, map_slices, slices, text_bytes, words

# Neutral names of groups that are exchanged for one another in training.
IDENTITY_TERMS = (
    "woman", "women", "man", "men", "muslim", "muslims", "christian", "christians", "jew", "jews", "jewish",
    "hindu", "hindus", "immigrant", "immigrants", "refugee", "refugees", "gay", "gays", "lesbian", "lesbians",
    "transgender", "blacks", "whites", "asian", "asians", "european", "europeans", "african", "africans",
    "disabled", "elderly")
# Letters and bytes of non-ASCII characters make up words here.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text number and word hash, read in slices so that memory stays small."""
    docs, values, before = [np.zeros(0, np.int64)], [np.zeros(0, U64)], 0
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        found = words(*text_bytes(part.column("text")), NOT_LETTER, LOWER)
        order = np.lexsort((found.hashes, found.doc))
        doc, value = found.doc[order], found.hashes[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
        docs.append(doc[new] + before)
        values.append(value[new])
        before += part.num_rows
    return np.concatenate(docs), np.concatenate(values)


class ToxicityModel:
    """Word weights, sorted by word hash, and the intercept of a trained model."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray, bias: float):
        self.vocabulary, self.weights, self.bias = vocabulary, weights, bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a null or empty text has only the base rate."""
        total = np.full(len(texts), self.bias)
        if len(self.vocabulary):
            found = words(*text_bytes(texts), NOT_LETTER, LOWER)
            at = np.minimum(np.searchsorted(self.vocabulary, found.hashes), len(self.vocabulary) - 1)
            known = self.vocabulary[at] == found.hashes
            pairs = np.unique(found.doc[known] * len(self.vocabulary) + at[known])
            np.add.at(total, pairs // len(self.vocabulary), self.weights[pairs % len(self.vocabulary)])
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def fit(texts: Sequence[str], toxic: Sequence[int], identity_terms: Sequence[str] = IDENTITY_TERMS,
        penalty: float = 1.0, shrink: float = 2e-4, steps: int = 200, least_docs: int = 3) -> ToxicityModel:
    """Train the model by proximal gradient descent.

    ``penalty`` weighs the squared difference between the score of a text and
    of its counterfactual copy. ``shrink`` pulls weights to zero, so words
    seen by chance get none. Words in under ``least_docs`` texts are ignored.
    """
    y = np.asarray(toxic, float)
    if not len(y) or y.min() == y.max():
        rate = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(np.zeros(0, U64), np.zeros(0), float(np.log((rate + 1e-3) / (1.001 - rate))))
    doc, value = _features(pa.array(texts, pa.string()))
    terms = words(*text_bytes(pa.array(list(identity_terms), pa.string())), NOT_LETTER, LOWER).hashes
    vocabulary, column, counts = np.unique(value, return_inverse=True, return_counts=True)
    kept = (counts >= least_docs) | np.isin(vocabulary, terms)
    place = np.cumsum(kept) - 1
    use = kept[column]
    doc, column, vocabulary = doc[use], place[column[use]], vocabulary[kept]
    # The counterfactual copy of a text has each group's name swapped for the next group's.
    swap = np.arange(len(vocabulary))
    named = np.flatnonzero(np.isin(vocabulary, terms))
    swap[named] = np.roll(named, 1)
    other = swap[column]
    paired = np.zeros(len(y), bool)
    paired[doc[other != column]] = True
    n, width = len(y), len(vocabulary)
    balance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (n - y.sum()))
    weights, bias = np.zeros(width), 0.0
    # Words whose share of toxic texts could be chance are pulled to zero harder.
    toxic_docs, clean_docs = np.bincount(column, y[doc], width) + 1, np.bincount(column, 1 - y[doc], width) + 1
    odds = np.log(toxic_docs / (y.sum() + 1)) - np.log(clean_docs / (n - y.sum() + 1))
    shrink = shrink * np.minimum((1 / toxic_docs + 1 / clean_docs) * (4 / np.maximum(np.abs(odds), 1e-3)) ** 2, 1e3)
    size = np.bincount(column, balance[doc], width)
    rate = 2.0 / np.sqrt(size + 1e-3)  # larger steps for rarer words
    squares = np.full(width, 1e-6)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for _ in range(steps):
        score = sigmoid(np.bincount(doc, weights[column], n) + bias)
        slope = balance * (score - y)
        gradient = np.bincount(column, slope[doc], width)
        if paired.any():
            swapped = sigmoid(np.bincount(doc, weights[other], n) + bias)
            gap = 2 * penalty * np.where(paired, score - swapped, 0) / paired.sum()
            gradient += np.bincount(column, (gap * score * (1 - score))[doc], width)
            gradient -= np.bincount(other, (gap * swapped * (1 - swapped))[doc], width)
        squares += gradient ** 2
        step = 0.5 / np.sqrt(squares)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * shrink, 0)
        bias -= 2.0 * slope.sum()
    used = weights != 0
    return ToxicityModel(vocabulary[used], weights[used], float(bias))


def held_out(key: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """True for documents that no training sees: a fixed share by the checksum of their id."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def train(docs: DataFrame, labels: DataFrame, most_docs: int = 8_000, **options) -> ToxicityModel:
    """Fit on at most about ``most_docs`` labelled documents outside the held-out fold.

    With more labelled rows than that, those with the smallest id hashes are
    taken, half of them toxic where possible. Rows without a label or text are left out.
    """
    rows = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic").distinct()
    rank = F.xxhash64("doc_id")
    picked = [rows.where(F.col("toxic") == k).orderBy(rank, "doc_id").limit(most_docs // 2) for k in (0, 1)]
    sample = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
              .join(picked[0].unionByName(picked[1]), "doc_id").toPandas().sort_values(["doc_id", "text"]))
    return fit(sample["text"].tolist(), sample["toxic"].tolist(), **options)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; null and empty texts get a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))], ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(
        map_slices("text", work), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
