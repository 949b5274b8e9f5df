"""Removal of byte passages that an earlier document already holds.

A suffix array of a whole corpus fits no task, so only strings that may repeat
meet, dealt out by content (see ``shared_strings``). There intervals of a
Burrows-Wheeler transform are expanded backwards, breadth first, which yields
common prefixes by increasing length up to the least length that counts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.shared_strings import places, repeated_spans
from moneytrail.llm.text_arrays import BYTE_CODES, map_slices, text_bytes

# Bytes of the grams that anchors are chosen from.
GRAM = 16


def suffix_order(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Starting places of all suffixes, in order of their first ``least`` values or more.

    Each pass joins the ranks of as many neighbours as fit one number. Also
    returned are the ranks of the pass before the last, and the number of
    values that they cover.
    """
    n, used = len(text), np.bincount(text) > 0
    key, reach, bits = (np.cumsum(used) - 1)[text], 1, int(used.sum()).bit_length()
    joined = 63 // bits
    while True:
        ranks, known = key, reach
        whole = np.concatenate([key, np.zeros(joined * reach, np.int64)])
        key = np.zeros(n, np.int64)
        for k in range(joined):
            key = key << bits | whole[k * reach:k * reach + n]
        reach *= joined
        order = np.argsort(key)
        ranked = key[order]
        new = np.r_[True, ranked[1:] != ranked[:-1]]
        if reach >= least or new.all():
            return order, ranks, known
        key[order] = np.cumsum(new)
        bits = n.bit_length()
        joined = max(2, 63 // bits)


def equal_strings(text: np.ndarray, least: int) -> np.ndarray:
    """A number per place of a text: places where the same ``least`` values begin share it.

    ``text`` ends in a value that is its only least one. Level by level,
    neighbours in the suffix order are told apart whose common prefix has just
    that length: the rest of them, one step on in the transform, was told apart
    a level before. The first levels are known from sorting; prefixes longer
    than ``least`` aren't resolved.
    """
    order, ranks, known = suffix_order(text, least)
    transform = text[order - 1]
    onward = np.argsort(transform, kind="stable").astype(np.int32)
    first = ranks[order]
    apart = np.r_[True, first[1:] != first[:-1]]
    open_pairs = np.flatnonzero(~apart)
    left, right = onward[open_pairs - 1], onward[open_pairs]
    for _ in range(least - known):
        interval = np.cumsum(apart, dtype=np.int32)
        split = interval[left] != interval[right]
        apart[open_pairs[split]] = True
        open_pairs, left, right = open_pairs[~split], left[~split], right[~split]
    out = np.empty(len(text), np.int64)
    out[order] = np.cumsum(apart)
    return out


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    return data, BYTE_CODES[data], offsets


def _index(least: int):
    """Which ``least``-byte strings begin in a smaller document, by the transform of all strings of a block."""
    def covered(values: np.ndarray, size: np.ndarray, doc: np.ndarray, _: np.ndarray) -> np.ndarray:
        text = np.append(np.insert(values.astype(np.int16) + 2, np.cumsum(size), 1), np.int16(0))
        count = size - least + 1
        same = equal_strings(text, least)[places(np.cumsum(size + 1) - size - 1, count)]
        owner = np.repeat(doc, count)
        first = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, same, owner)
        return first[same] < owner
    return covered


def remove_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """What remains of every document without strings that a smaller ``doc_id`` holds.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the remaining
    bytes) and kept_text, the remaining text with characters that lost only
    some of their bytes kept whole. Null and empty texts have no bytes;
    strings never reach over two documents. ``doc_id`` must be a unique whole
    number and not null. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        rows = []
        for o, e, spans in zip(offsets[:-1], offsets[1:], batch.column("spans").to_pylist()):
            own = data[o:e]
            change = np.zeros(len(own) + 1, np.int64)
            for s in spans or []:
                change[s["start"]] += 1
                change[s["stop"]] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = own[~gone].tobytes()
            if gone.any():
                lead = np.flatnonzero((own & 0xC0) != 0x80)
                part = np.logical_and.reduceat(gone, lead)
                text = own[~np.repeat(part, np.diff(np.r_[lead, len(own)]))].tobytes().decode()
            else:
                text = kept.decode()
            rows.append((len(own), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)),
                         hashlib.sha256(kept).hexdigest(), text))
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id")] + [pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
            ["doc_id", *names])
    spans = (repeated_spans(texts, least, GRAM, _read, _index(least), "u1", lambda units: BYTE_CODES[units])
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        map_slices("text", work), ("doc_id long, n_bytes long, n_removed long, n_spans long, "
                                   "kept_sha256 string, kept_text string"))
