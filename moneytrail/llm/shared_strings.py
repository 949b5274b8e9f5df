"""Strings that several documents hold, found where equal content meets.

No task can index a whole corpus, so texts are dealt out by content. Every
string of the least length has one anchor, the least hash of its short grams,
and equal strings have equal anchors. First only hashes of anchors travel, to
find those that occur in more than one document. Then the strings around these
meet in the partition of their anchor, where copies are settled by a hash and a
comparison, and an index of the operator's choice settles the rest. Numbers
travel as byte planes, which Spark's compression shrinks well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.text_arrays import GOLDEN, U64, map_slices, mix, slices

# Units of text whose strings are sent together, and that one index covers.
SENT_UNITS = 1 << 23
INDEX_UNITS = 1 << 21

# Reads a string column: the units of all texts, a 64-bit code for each, and the texts' offsets.
Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
# From joined strings, their sizes, documents and groups: which windows begin in a smaller document of the group.
Index = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def anchored_runs(codes: np.ndarray, offsets: np.ndarray, least: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of starting places of ``least``-unit strings with one anchor: text number, place, count, anchor.

    ``gram`` is the length of the hashed grams, a power of two.
    """
    none = np.zeros(0, np.int64)
    if len(codes) < least:
        return none, none, none, none.view(U64)
    grams, size, factor = codes, 1, GOLDEN
    with np.errstate(over="ignore"):
        while size < gram:
            grams = grams[:-size] * factor + grams[size:]
            size, factor = 2 * size, factor * factor
    low, size, width = mix(grams), 1, least - gram + 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(low) - (width - size)], low[width - size:])
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(low)]
    whole = np.arange(len(low)) + least <= offsets[doc + 1]
    new = np.r_[True, (low[1:] != low[:-1]) | (doc[1:] != doc[:-1]) | ~whole[:-1]]
    start = np.flatnonzero(new & whole)
    ends = np.flatnonzero(np.r_[(new[1:] | ~whole[1:]), True] & whole) + 1
    return doc[start], start - offsets[doc[start]], ends - start, low[start]


def planes(numbers: np.ndarray, width: int = 8) -> bytes:
    """The ``width`` low bytes of all numbers, byte by byte."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def from_planes(data: bytes, width: int = 8) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.reshape(-1).view("<i8").astype(np.int64, copy=False)


def steps(numbers: np.ndarray) -> bytes:
    """Numbers by their differences, which are small where numbers rise."""
    return planes(np.diff(numbers, prepend=0))


def from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data))


def places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of ranges that are given by start and size."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(part, kind="stable")
    ranked = part[order]
    cut = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(part) else np.zeros(0, np.int64)
    for a, b in zip(cut, np.r_[cut[1:], len(part)]):
        yield int(ranked[a]), order[a:b]


def _rows(found: list[tuple], schema: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], t) for k, t in enumerate(schema.values())],
                                      list(schema))


def _grouped(batches) -> Iterator[list[tuple]]:
    """The rows of each part, from batches in order of their first column."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    for _, group in groupby(rows, lambda r: r[0]):
        yield list(group)


def _meet(batches):
    """Runs whose anchor also occurs in another document, as ``doc_id`` and number of the run."""
    for group in _grouped(batches):
        key = np.concatenate([from_planes(r[1], 5) for r in group])
        doc = np.concatenate([from_steps(r[2]) for r in group])
        run = np.concatenate([from_planes(r[3], 4) for r in group])
        order = np.argsort(key)
        key, doc, run = key[order], doc[order], run[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        shared = np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first)
        shared = np.repeat(shared, np.diff(np.r_[first, len(key)]))
        yield pa.RecordBatch.from_arrays([pa.array(doc[shared]), pa.array(run[shared].astype(np.int32))],
                                         ["doc_id", "run"])


def _settle(least: int, unit: np.dtype, code: Callable[[np.ndarray], np.ndarray], index: Index):
    """Spans of strings that a smaller document of the same part holds."""
    def spans(doc, at, size, covered):
        """Runs of covered windows, as spans of units."""
        count = size - least + 1
        body = np.repeat(np.arange(len(size)), count)
        window = places(np.zeros(len(size), np.int64), count)
        hit = np.flatnonzero(covered)
        if not len(hit):
            return
        cut = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(body[hit]) != 0)])
        last = hit[np.r_[cut[1:], len(hit)] - 1]
        opens = hit[cut]
        start = at[body[opens]] + window[opens]
        yield result(doc[body[opens]], start, start + last - opens + least)

    def result(doc, start, stop):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, start, stop)], ["doc_id", "start", "stop"])

    def run(batches):
        for group in _grouped(batches):
            values = np.concatenate([np.frombuffer(pa.decompress(r[6], r[5], "zstd"), unit) for r in group])
            key = np.concatenate([from_planes(r[1], 5) for r in group])
            doc = np.concatenate([from_steps(r[2]) for r in group])
            at = np.concatenate([from_planes(r[3], 4) for r in group])
            size = np.concatenate([from_planes(r[4], 4) for r in group])
            begin = np.cumsum(size) - size
            powers = np.cumprod(np.full(int(size.max()), GOLDEN | U64(1), U64))
            digest = np.add.reduceat(code(values) * powers[places(np.zeros(len(size), np.int64), size)], begin)
            digest = mix(digest + key.view(U64) * GOLDEN)
            order = np.lexsort((doc, digest))
            first = np.flatnonzero(np.r_[True, np.diff(digest[order]) != 0])
            model = np.repeat(order[first], np.diff(np.r_[first, len(order)]))
            copy = np.zeros(len(size), bool)
            copy[order] = (doc[order] > doc[model]) & (size[order] == size[model])
            of = np.empty(len(size), np.int64)
            of[order] = model
            # Copies in later documents go whole, once every unit is compared.
            later = np.flatnonzero(copy)
            if len(later):
                same = values[places(begin[later], size[later])] == values[places(begin[of[later]], size[later])]
                equal = np.logical_and.reduceat(same, np.cumsum(size[later]) - size[later])
                copy[later[~equal]] = False
                later = later[equal]
                yield result(doc[later], at[later], at[later] + size[later])
            left = np.flatnonzero(~copy)
            left = left[np.lexsort((doc[left], key[left]))]
            first = np.flatnonzero(np.r_[True, np.diff(key[left]) != 0])
            several = doc[left[first]] < doc[left[np.r_[first[1:], len(left)] - 1]]
            group_of = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(left)]))
            left, group_of = left[several[group_of]], group_of[several[group_of]]
            # An index covers whole groups, so that equal strings never lie in two of them.
            block = (np.cumsum(size[left]) // INDEX_UNITS) if len(left) else left
            new = np.flatnonzero(np.r_[True, np.diff(group_of) != 0]) if len(left) else left
            block = np.repeat(block[new], np.diff(np.r_[new, len(left)])) if len(left) else left
            for _, own in _by_part(block):
                own = left[own]
                _, which = np.unique(key[own], return_inverse=True)
                covered = index(values[places(begin[own], size[own])], size[own], doc[own], which)
                yield from spans(doc[own], at[own], size[own], covered)
        yield result(*[np.zeros(0, np.int64)] * 3)
    return run


def repeated_spans(texts: DataFrame, least: int, gram: int, read: Reader, index: Index, unit: str,
                   code: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id``, ``start``, ``stop``: units in strings of ``least`` that begin in a smaller ``doc_id`` too.

    ``texts`` has a unique ``doc_id`` (long) and ``text``. Spans of a document
    may touch or overlap. ``unit`` is the type of a unit, and ``code`` gives
    the codes of units that were sent.
    """
    spark = texts.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = np.dtype(unit)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, codes, offsets = read(batch.column("text"))
        doc, _, _, anchor = anchored_runs(codes, offsets, least, gram)
        run = np.arange(len(doc)) - np.searchsorted(doc, doc)
        ids = batch.column("doc_id").to_numpy()[doc]
        key = (anchor >> U64(24)).view(np.int64)
        return _rows([(p, planes(key[o], 5), steps(ids[o]), planes(run[o], 4))
                      for p, o in _by_part((anchor % U64(parts)).astype(np.int64))],
                     {"part": pa.int32(), "anchors": pa.binary(), "docs": pa.binary(), "runs": pa.binary()})

    def cut(batches):
        held, waiting = 0, []

        def send():
            values = np.concatenate([w[0] for w in waiting])
            anchor, ids, at, size = [np.concatenate([w[k] for w in waiting]) for k in range(1, 5)]
            begin, key, rows = np.cumsum(size) - size, (anchor >> U64(24)).view(np.int64), []
            for p, o in _by_part((anchor % U64(parts)).astype(np.int64)):
                raw = values[places(begin[o], size[o])].tobytes()
                rows.append((p, planes(key[o], 5), steps(ids[o]), planes(at[o], 4), planes(size[o], 4), len(raw),
                             pa.compress(raw, "zstd", asbytes=True)))
            return _rows(rows, {"part": pa.int32(), "anchors": pa.binary(), "docs": pa.binary(), "at": pa.binary(),
                                "sizes": pa.binary(), "raw": pa.int64(), "units": pa.binary()})
        for batch in batches:
            for part in slices(batch, "text"):
                values, codes, offsets = read(part.column("text"))
                doc, at, count, anchor = anchored_runs(codes, offsets, least, gram)
                runs = part.column("runs")
                row = np.repeat(np.arange(len(part)), runs.value_lengths().to_numpy())
                chosen = np.sort(np.searchsorted(doc, row) + runs.flatten().to_numpy())
                doc, at, size = doc[chosen], at[chosen], count[chosen] + least - 1
                ids = part.column("doc_id").to_numpy()[doc]
                waiting.append((values[places(offsets[doc] + at, size)], anchor[chosen], ids, at, size))
                held += int(size.sum())
                if held > SENT_UNITS:
                    yield send()
                    held, waiting = 0, []
        if waiting:
            yield send()
    shared = (texts.mapInArrow(map_slices("text", find), "part int, anchors binary, docs binary, runs binary")
              .repartition("part").sortWithinPartitions("part").mapInArrow(_meet, "doc_id long, run int"))
    strings = texts.join(shared.groupBy("doc_id").agg(F.collect_list("run").alias("runs")), "doc_id").mapInArrow(
        cut, "part int, anchors binary, docs binary, at binary, sizes binary, raw long, units binary")
    return (strings.repartition("part").sortWithinPartitions("part")
            .mapInArrow(_settle(least, kind, code, index), "doc_id long, start long, stop long"))
