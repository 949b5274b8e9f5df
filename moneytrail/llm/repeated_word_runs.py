"""Removal of word runs that an earlier document already holds.

The reference for a document is every earlier one, so it is held in shards:
strings that may repeat meet by content (see ``shared_strings``), and each
shard gets a suffix automaton of the earlier documents' strings there. Later
documents stream through it. The automaton gives for each word the longest run
ending there that the shard holds, and runs of the least length or more go.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.shared_strings import repeated_spans
from moneytrail.llm.text_arrays import SPACE_BYTES, map_slices, text_bytes, words

# Words of the grams that anchors are chosen from.
GRAM = 4
AS_IT_IS = np.arange(256, dtype=np.uint8)


class SuffixAutomaton:
    """All substrings of the strings added so far, in states linked to their next shorter suffixes."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _with_length(self, before: int, symbol: int) -> int:
        """The state after ``before`` and a known symbol, split off if it also stands for longer strings."""
        state, length = self.next[before][symbol], self.length[before] + 1
        if self.length[state] == length:
            return state
        short = self._state(length, self.link[state], dict(self.next[state]))
        self.link[state] = short
        while before >= 0 and self.next[before].get(symbol) == state:
            self.next[before][symbol] = short
            before = self.link[before]
        return short

    def add(self, string: list[int]) -> None:
        last = 0
        for symbol in string:
            if symbol in self.next[last]:
                last = self._with_length(last, symbol)
                continue
            new, before = self._state(self.length[last] + 1, 0, {}), last
            while before >= 0 and symbol not in self.next[before]:
                self.next[before][symbol] = new
                before = self.link[before]
            if before >= 0:
                self.link[new] = self._with_length(before, symbol)
            last = new

    def matches(self, string: list[int]) -> list[int]:
        """For each place, the length of the longest known substring that ends there."""
        state, length, out = 0, 0, []
        for symbol in string:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state = self.next[state][symbol]
                length += 1
            out.append(length)
        return out


def _index(least: int):
    """Which runs of ``least`` words begin in a smaller document of their group."""
    def covered(values: np.ndarray, size: np.ndarray, doc: np.ndarray, group: np.ndarray) -> np.ndarray:
        symbols = np.unique(values, return_inverse=True)[1].tolist()
        ends = np.cumsum(size).tolist()
        first = np.cumsum(size - least + 1) - (size - least + 1)
        hit = np.zeros(int((size - least + 1).sum()), bool)
        known, waiting, before = SuffixAutomaton(), [], (None, None)
        for k in np.lexsort((doc, group)).tolist():
            at = (group[k], doc[k])
            if at[0] != before[0]:
                known, waiting = SuffixAutomaton(), []
            elif at != before:
                for string in waiting:
                    known.add(string)
                waiting = []
            before = at
            string = symbols[ends[k] - int(size[k]):ends[k]]
            found = [n >= least for n in known.matches(string)[least - 1:]]
            hit[first[k]:first[k] + len(found)] = found
            # A string that earlier documents hold whole adds nothing.
            if not all(found):
                waiting.append(string)
        return hit
    return covered


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    found = words(data, offsets, SPACE_BYTES, AS_IT_IS)
    return found.hashes, found.hashes, np.searchsorted(found.doc, np.arange(len(offsets)))


def remove_repeats(docs: DataFrame, least: int = 13) -> DataFrame:
    """What remains of every document without runs of ``least`` words that a smaller ``doc_id`` holds.

    Words are told apart by case and by 64-bit hashes. Returns doc_id, n_words,
    n_removed, kept_text (the words left, joined by single spaces) and
    kept_sha256 of its bytes. Null and empty texts have no words. ``doc_id``
    must be a unique whole number and not null. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        found = words(data, offsets, SPACE_BYTES, AS_IT_IS)
        first = np.searchsorted(found.doc, np.arange(len(offsets)))
        spans = batch.column("spans")
        own = np.repeat(first[:-1], spans.value_lengths().fill_null(0).to_numpy())
        flat = spans.flatten()
        change = np.zeros(len(found.start) + 1, np.int64)
        np.add.at(change, own + flat.field("start").to_numpy(), 1)
        np.add.at(change, own + flat.field("stop").to_numpy(), -1)
        gone = np.cumsum(change[:-1]) > 0
        raw, start, end, rows = data.tobytes(), found.start, found.end, []
        for a, b in zip(first[:-1], first[1:]):
            kept = a + np.flatnonzero(~gone[a:b])
            text = b" ".join([raw[s:e] for s, e in zip(start[kept].tolist(), end[kept].tolist())])
            rows.append((int(b - a), int(b - a - len(kept)), hashlib.sha256(text).hexdigest(), text.decode()))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id")] + [pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])
    spans = (repeated_spans(texts, least, GRAM, _read, _index(least), "u8", lambda units: units)
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        map_slices("text", work), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
