"""Token ids of a corpus in grammar-compressed shards.

Documents are encoded in ascending order and stored in shards. In each shard,
frequent pairs of neighbouring ids are replaced by new symbols, again and
again (Re-Pair); the rules and the expanded length of every symbol are stored
with it, so any stretch of ids can be decoded without the rest.
"""

from __future__ import annotations

import os
import uuid
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moneytrail.llm.shared_strings import places
from moneytrail.llm.text_arrays import BYTE_CODES, GOLDEN, SPACE_BYTES, U64, mix, slices, text_bytes
from moneytrail.session import storage_path

END = 0
# Symbols from here on stand for pairs of others.
FIRST_RULE = 1 << 17
# Bytes of text in a shard, and of distinct pieces that a task remembers before it starts anew.
SHARD_BYTES = 1 << 22
REMEMBERED_BYTES = 1 << 25
# First bytes of the characters that include all white space beyond ASCII.
MAYBE_WHITE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where texts may be cut without changing their ids, with the start of each text that isn't empty.

    Byte-level tokenizers always cut before white space that follows other
    text, and after a line feed alone between two words. Next to characters
    that might be white space beyond ASCII no cut is made.
    """
    solid = ~SPACE_BYTES[data]
    # Whether the character that ends at a byte is surely no white space.
    ends = solid.copy()
    ends[1:] &= ~(MAYBE_WHITE[data[:-1]] & (data[1:] >= 0x80))
    ends[2:] &= ~(MAYBE_WHITE[data[:-2]] & (data[2:] >= 0x80))
    cut = np.zeros(len(data), bool)
    cut[1:] = ends[:-1] & ((data[1:] == 32) | (data[1:] == 10))
    cut[2:] |= ends[:-2] & (data[1:-1] == 10) & solid[2:] & ~MAYBE_WHITE[data[2:]]
    first = offsets[:-1][np.diff(offsets) > 0]
    # A line feed that begins a text follows nothing.
    second = first[first + 1 < len(data)] + 1
    cut[second] &= (data[second] == 32) | (data[second] == 10)
    cut[first] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece once.

    Pieces are found by hash in a sorted table and compared byte by byte.
    """

    def __init__(self, definition: str):
        # Spark's tasks fill the cores already; threads of the tokenizer would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.definition, self.tokenizer = definition, Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids, self.data = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint8)
        # Per hash: start and number of its ids, start and number of its bytes.
        self.where = np.zeros((0, 4), np.int64)

    def __getstate__(self):
        return self.definition

    def __setstate__(self, definition):
        self.__init__(definition)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        raw = data.tobytes()
        found = self.tokenizer.encode_batch_fast(
            [raw[a:a + n].decode() for a, n in zip(start.tolist(), size.tolist())], add_special_tokens=False)
        ids = [e.ids for e in found]
        count = np.array([len(i) for i in ids], np.int64)
        new = np.stack([len(self.ids) + np.cumsum(count) - count, count, len(self.data) + np.cumsum(size) - size, size], 1)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32, int(count.sum()))])
        self.data = np.concatenate([self.data, data[places(start, size)]])
        self.hashes, self.where = np.concatenate([self.hashes, hashes]), np.concatenate([self.where, new])
        order = np.argsort(self.hashes)
        self.hashes, self.where = self.hashes[order], self.where[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and their numbers (null: only the end id)."""
        data, offsets = text_bytes(texts)
        if len(self.data) > REMEMBERED_BYTES:
            self._forget()
        count, found = np.zeros(len(texts), np.int64), np.zeros(0, np.int32)
        if len(data):
            start = pieces(data, offsets)
            size = np.diff(np.r_[start, len(data)])
            powers = np.cumprod(np.full(int(size.max()), GOLDEN | U64(1), U64))
            hashes = mix(np.add.reduceat(BYTE_CODES[data] * powers[places(np.zeros(len(size), np.int64), size)], start)
                         + size.astype(U64))
            at = np.searchsorted(self.hashes, hashes)
            unknown = np.flatnonzero(np.r_[self.hashes, U64(0)][at] != hashes)
            if len(unknown):
                new = unknown[np.unique(hashes[unknown], return_index=True)[1]]
                self._learn(hashes[new], data, start[new], size[new])
                at = np.searchsorted(self.hashes, hashes)
            where = self.where[at]
            if not (np.array_equal(where[:, 3], size) and np.array_equal(self.data[places(where[:, 2], size)], data)):
                # Two pieces share a hash: encode these texts whole.
                ids = [e.ids for e in self.tokenizer.encode_batch_fast(
                    texts.fill_null("").to_pylist(), add_special_tokens=False)]
                count = np.array([len(i) for i in ids], np.int64)
                found = np.fromiter(chain.from_iterable(ids), np.int32, int(count.sum()))
            else:
                found = self.ids[places(where[:, 0], where[:, 1])]
                np.add.at(count, np.searchsorted(offsets, start, "right") - 1, where[:, 1])
        return np.insert(found, np.cumsum(count), END), count + 1


def compress(ids: np.ndarray, rounds: int = 8, least: int = 24) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules of a sequence of ids.

    Each round replaces all pairs that occur ``least`` times or more, the
    leftmost first where two overlap, and the next round pairs the new symbols.
    It ends when a round saves less than a fiftieth.
    """
    symbols, rules, before = ids.astype(np.int64), np.zeros((0, 2), np.int64), np.inf
    for _ in range(rounds):
        # A rule is stored with both of its symbols and its length.
        size = len(symbols) + 3 * len(rules)
        if size > 0.98 * before:
            break
        before = size
        if len(symbols) < 2:
            break
        pairs = symbols[:-1] << 32 | symbols[1:]
        spot = (pairs * 0x9E3779B97F4A7C1 >> 40) & 0xFFFFF
        often = np.flatnonzero(np.bincount(spot, minlength=1 << 20)[spot] >= least)
        values, which, counts = np.unique(pairs[often], return_inverse=True, return_counts=True)
        frequent = counts >= least
        if not frequent.any():
            break
        name = FIRST_RULE + len(rules) + np.cumsum(frequent) - 1
        chosen = frequent[which]
        at, name = often[chosen], name[which[chosen]]
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
        take = (np.arange(len(at)) - run) % 2 == 0
        rules = np.concatenate([rules, np.stack([values[frequent] >> 32, values[frequent] & 0xFFFFFFFF], 1)])
        symbols[at[take]] = name[take]
        symbols = np.delete(symbols, at[take] + 1)
    return symbols, rules


def rule_lengths(rules: np.ndarray) -> np.ndarray:
    """Ids that each rule expands to; rules only use earlier ones."""
    lengths = np.ones(len(rules), np.int64)
    while True:
        new = np.where(rules >= FIRST_RULE, lengths[np.maximum(rules - FIRST_RULE, 0)], 1).sum(1) if len(rules) else lengths
        if np.array_equal(new, lengths):
            return lengths
        lengths = new


def pack(ids: np.ndarray) -> bytes:
    """A shard: counts of symbols and rules, the rules, their expanded lengths, and the symbols."""
    symbols, rules = compress(ids)
    parts = [np.array([len(symbols), len(rules)]), rules.ravel(), rule_lengths(rules), symbols]
    return b"".join(p.astype("<u4").tobytes() for p in parts)


def unpack(shard: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard; only symbols that reach into the range are expanded."""
    values = np.frombuffer(shard, "<u4").astype(np.int64)
    n, m = values[:2]
    rules, lengths, symbols = values[2:2 + 2 * m].reshape(-1, 2), values[2 + 2 * m:2 + 3 * m], values[2 + 3 * m:]
    size = np.ones(n, np.int64)
    new = symbols >= FIRST_RULE
    size[new] = lengths[symbols[new] - FIRST_RULE]
    ends = np.cumsum(size)
    stop = int(ends[-1]) if stop is None and n else stop or 0
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    symbols, before = symbols[low:high], int(ends[low - 1]) if low else 0
    while (new := symbols >= FIRST_RULE).any():
        place = np.arange(len(symbols)) + np.cumsum(new) - new
        out = np.empty(len(symbols) + int(new.sum()), np.int64)
        out[place] = np.where(new, rules[np.where(new, symbols - FIRST_RULE, 0), 0], symbols)
        out[place[new] + 1] = rules[symbols[new] - FIRST_RULE, 1]
        symbols = out
    return symbols[start - before:stop - before].astype(np.uint32)


def write_shards(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode documents in ascending ``doc_id`` order and store them as shards at ``path``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = docs.sparkSession.sparkContext.broadcast(PieceEncoder(f.read()))

    def work(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                ids, sizes = encoder.value.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([sizes.tolist()], pa.list_(pa.int64())),
                     pa.array([pack(ids)], pa.binary())], ["shard", "doc_ids", "sizes", "payload"])
                number += 1
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id")
     .mapInArrow(work, "shard long, doc_ids array<long>, sizes array<long>, payload binary")
     .write.parquet(path))


def read_shards(spark, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every stored document, from its decoded ids."""
    def work(batches):
        for batch in batches:
            for shard, docs, sizes, payload in zip(*[c.to_pylist() for c in batch.columns]):
                ids, ends = unpack(payload).astype("<u4"), np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(docs), pa.int64()), pa.array(docs, pa.int64()), pa.array(ends - sizes),
                     pa.array(sizes, pa.int64()),
                     pa.array([zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, sizes)], pa.int64())],
                    ["shard", "doc_id", "inside", "n_tokens", "ids_crc32"])
    shards = spark.read.parquet(path)
    # One small row per shard: its ids come after those of all shards before it.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = shards.select("shard", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = shards.select("shard", "doc_ids", "sizes", "payload").mapInArrow(
        work, "shard long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return rows.join(offsets, "shard").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def encode_corpus(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write a corpus as shards under the storage root and read it back."""
    path = storage_path(docs.sparkSession, "token-shards", uuid.uuid4().hex)
    write_shards(docs, tokenizer_file, path)
    return read_shards(docs.sparkSession, path)
