"""Training documents that hold benchmark items.

The items are a small collection behind a BM25 index; every passage of every
document is a query against it. Blocks of items carry the highest weight of
each term, so most passages are dismissed by the sum of those bounds and only
blocks that could reach the threshold are scored (block-max WAND). Retrieved
pairs count as leaks when the passage repeats both question and answer.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moneytrail.llm.text_arrays import LOWER, U64, Words, map_slices, shingles, text_bytes, words
from moneytrail.llm.toxicity import NOT_LETTER

# Words are runs of letters and digits: another number makes another question.
NOT_WORD = NOT_LETTER.copy()
NOT_WORD[ord("0"):ord("9") + 1] = False
# Items that share one bounding weight per term.
BLOCK = 16
# Bytes of indexes that one scan of the documents takes along.
SCAN_BYTES = 1 << 28


def _parts(text: str) -> tuple[str, str]:
    """Question and answer of an item: all sentences before the last, and the last one."""
    body = text.rstrip()
    cut = max(body.rfind(mark, 0, max(0, len(body) - 1)) for mark in ".?!\n:") + 1
    return (body[:cut], body[cut:]) if body[:cut].strip() and body[cut:].strip() else (body, body)


class ItemStatistics:
    """In how many items each term occurs, over all items, and their mean length."""

    def __init__(self) -> None:
        self.terms, self.seen = np.zeros(0, U64), np.zeros(0, np.int64)
        self.items = self.words = 0

    def add(self, texts: list[str]) -> None:
        found = _words(pa.array(texts, pa.string()))
        pair = np.unique(np.stack([found.doc.astype(U64), found.hashes]), axis=1)[1]
        self.terms, at = np.unique(np.concatenate([self.terms, pair]), return_inverse=True)
        self.seen = np.bincount(at, np.r_[self.seen, np.ones(len(pair))], len(self.terms)).astype(np.int64)
        self.items += len(texts)
        self.words += len(found.hashes)


def _words(texts: pa.Array) -> Words:
    return words(*text_bytes(texts), NOT_WORD, LOWER)


def _words_and_numbers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text, and of those with a digit."""
    data, offsets = text_bytes(pa.array([text]))
    found = words(data, offsets, NOT_WORD, LOWER)
    digits = np.r_[0, np.cumsum((data >= ord("0")) & (data <= ord("9")))]
    return found.hashes, found.hashes[digits[found.end] > digits[found.start]]


class ItemIndex:
    """BM25 weights of benchmark items, as shares of what an item scores against itself."""

    def __init__(self, ids: list, texts: list[str], known: ItemStatistics, k1: float = 1.2, b: float = 0.75):
        parts = [_parts(t) for t in texts]
        both = _words(pa.array(texts, pa.string()))
        size = np.bincount(both.doc, minlength=len(ids))
        self.ids, self.longest = ids, int(size.max(initial=0))
        pair, count = np.unique(np.stack([both.doc.astype(U64), both.hashes]), axis=1, return_counts=True)
        item, (self.terms, term) = pair[0].astype(int), np.unique(pair[1], return_inverse=True)
        seen = known.seen[np.searchsorted(known.terms, self.terms)]
        rarity = np.log1p((known.items - seen + 0.5) / (seen + 0.5))
        mean = known.words / max(known.items, 1)
        weight = rarity[term] * count * (k1 + 1) / (count + k1 * (1 - b + b * size[item] / max(mean, 1)))
        weight /= np.bincount(item, weight, len(ids))[item]
        self.bounds = np.zeros((len(self.terms), -(-len(ids) // BLOCK)), np.float32)
        np.maximum.at(self.bounds, (term, item // BLOCK), weight.astype(np.float32))
        self.weights = np.zeros((len(self.terms), self.bounds.shape[1] * BLOCK), np.float32)
        self.weights[term, item] = weight
        self.wanted = [[_words_and_numbers(part) for part in pair] for pair in parts]

    def search(self, found: Words, n_texts: int, threshold: float) -> list[tuple[int, int, float, float, float]]:
        """Text number, item number, score and overlaps of every retrieved pair, at its best passage."""
        if not len(self.terms) or not len(found.hashes):
            return []
        at = np.minimum(np.searchsorted(self.terms, found.hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == found.hashes)
        # Half passages as long as the longest item: two in a row hold any item whole.
        first = np.searchsorted(found.doc, np.arange(n_texts + 1))
        halves = -(-np.diff(first) // self.longest) + 1
        base = np.cumsum(halves) - halves
        half = base[found.doc[known]] + (known - first[found.doc[known]]) // self.longest
        passage, term = [], []
        for low in range(0, int(half[-1]) + 2 if len(half) else 0, 1024):
            a, b = np.searchsorted(half, [low - 1, low + 1024])
            has = np.zeros((1026, len(self.terms)), bool)
            has[half[a:b] - low + 1, at[known[a:b]]] = True
            p, t = np.nonzero(has[1:-1] | has[:-2])
            passage.append(p + low)
            term.append(t)
        passage, term = np.concatenate(passage or [known]), np.concatenate(term or [known])
        if not len(passage):
            return []
        starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        total = np.add.reduceat(self.bounds.max(1)[term], starts)
        reach = np.repeat(total >= threshold, np.diff(np.r_[starts, len(term)]))
        passage, term = passage[reach], term[reach]
        if not len(passage):
            return []
        starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        ends = np.r_[starts[1:], len(term)]
        best: dict[tuple[int, int], tuple[float, float, tuple[float, float]]] = {}
        for a in range(0, len(starts), 256):
            s, e = starts[a:a + 256], ends[a:a + 256]
            bound = np.add.reduceat(self.bounds[term[s[0]:e[-1]]], s - s[0]) >= threshold
            for block in np.flatnonzero(bound.any(0)):
                of = np.flatnonzero(bound[:, block])
                rows = np.concatenate([term[s[k]:e[k]] for k in of])
                size = (e - s)[of]
                score = np.add.reduceat(self.weights[rows, block * BLOCK:(block + 1) * BLOCK],
                                        np.cumsum(size) - size)
                for k, i in zip(*np.nonzero(score >= threshold)):
                    here = int(passage[s[of[k]]])
                    doc = int(np.searchsorted(base, here, "right")) - 1
                    low = int(first[doc]) + (here - int(base[doc]) - 1) * self.longest
                    near = slice(max(int(first[doc]), low), min(int(first[doc + 1]), low + 2 * self.longest))
                    item = int(block) * BLOCK + int(i)
                    overlap = self._overlap(item, found.hashes[near])
                    best[doc, item] = max(best.get((doc, item), (-1.0, 0.0, (0.0, 0.0))),
                                          (min(overlap), float(score[k, i]), overlap))
        return [(doc, i, score, *overlap) for (doc, i), (_, score, overlap) in best.items()]

    def _overlap(self, item: int, hashes: np.ndarray) -> tuple[float, float]:
        """Shares of an item's question and answer that a passage repeats, of their words or their numbers."""
        return tuple(min(repeated_share(want, hashes), float(np.isin(numbers, hashes).mean()) if len(numbers) else 1.0)
                     for want, numbers in self.wanted[item])


def _runs(hashes: np.ndarray) -> np.ndarray:
    none = np.zeros(len(hashes), np.int64)
    return shingles(Words(hashes, none, none, none), 1)[0]


def repeated_share(want: np.ndarray, passage: np.ndarray) -> float:
    """Share of a sequence of words that a passage repeats.

    The higher one of two shares: of its five-word runs (of its words if it has
    fewer), in any order, and of the words left after the fewest single-word
    edits that turn it into a part of the passage. An edit breaks up to five
    runs but costs one word.
    """
    if not len(want):
        return 1.0
    long = len(want) >= 5
    share = float(np.isin(_runs(want) if long else np.unique(want), _runs(passage) if long else passage).mean())
    if share == 1:
        return share
    # Fewest edits of the words so far against parts of the passage that end at each place.
    place = np.arange(len(passage) + 1)
    edits = np.zeros(len(passage) + 1, np.int64)
    for word in want:
        changed = edits + 1
        changed[1:] = np.minimum(changed[1:], edits[:-1] + (passage != word))
        edits = np.minimum.accumulate(changed - place) + place
    return max(share, 1 - float(edits.min()) / len(want))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.75,
               items_at_once: int = 512) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where a passage repeats a benchmark item.

    Also returns the retrieval ``score`` (1: all weight of the item) and the
    shares of question and answer found. The ``threshold`` of retrieval is lower than
    ``overlap``, since a few edited rare words can hold much of the weight. Items are indexed in blocks of
    ``items_at_once``, with term weights over all items; one scan of the documents takes along as many blocks
    as fit ``SCAN_BYTES``. Items without a word and null texts match nothing; repeated items match each.
    """
    spark = docs.sparkSession
    kinds = [docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = (f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, "
              "answer_overlap double")

    def search(indexes: list) -> DataFrame:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found, hits = _words(batch.column("text")), []
            for index in indexes:
                hits += [(h[0], index.value.ids[h[1]], *h[2:])
                         for h in index.value.search(found, len(batch), threshold) if min(h[3:]) >= overlap]
            doc, item, *values = zip(*hits) if hits else ((),) * 5
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc, pa.int64())),
                 pa.array(item, pa.int64() if kinds[1] == "bigint" else None),
                 *[pa.array(v, pa.float64()) for v in values]],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        return docs.select("doc_id", "text").mapInArrow(map_slices("text", work), schema)

    usable = items.where("text RLIKE '[0-9A-Za-z\\\\x{80}-\\\\x{10FFFF}]'").select("item_id", "text")
    usable = usable.orderBy("item_id", "text")

    def blocks():
        rows = usable.toLocalIterator()
        while block := list(islice(rows, items_at_once)):
            yield [r["item_id"] for r in block], [r["text"] for r in block]
    known = ItemStatistics()
    for _, texts in blocks():
        known.add(texts)
    scans, held = [[]], 0
    for ids, texts in blocks():
        index = ItemIndex(ids, texts, known)
        held += index.weights.nbytes + index.bounds.nbytes
        if held > SCAN_BYTES and scans[-1]:
            scans.append([])
            held = index.weights.nbytes + index.bounds.nbytes
        scans[-1].append(spark.sparkContext.broadcast(index))
    return reduce(DataFrame.unionByName, map(search, scans))
