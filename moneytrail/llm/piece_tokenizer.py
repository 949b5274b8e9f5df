"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The models hold merges: a piece's score is its rank, not a weight to add up.
The automaton over all pieces reads a word once and reports where each piece
stands; neighbours that form one of those pieces are then joined, best rank
first. Pieces never reach from a word over the space after it, so words are
segmented one by one and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from moneytrail.llm.text_arrays import map_slices

# The mark that stands for a space in pieces.
MARK = "▁"
# Words that a task remembers before it starts anew.
REMEMBERED = 400_000
# A word with the spaces before it, a line feed, or spaces at the end of a line.
UNITS = re.compile(r" *[^ \n]+|\n| +")


class PieceTokenizer:
    """Encodes text by joining pieces in the order of their ranks; characters without a piece as bytes."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], byte_ids: Sequence[int]):
        self.pieces, self.scores, self.byte_ids = pieces, scores, byte_ids
        self._ready()

    @classmethod
    def load(cls, model_file: str) -> PieceTokenizer:
        """Read the pieces of a SentencePiece model with byte fallback."""
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        return cls(["" if i in special else model.id_to_piece(i) for i in ids],
                   [model.get_score(i) for i in ids], byte_ids)

    def __getstate__(self):
        return self.pieces, self.scores, self.byte_ids

    def __setstate__(self, state):
        self.pieces, self.scores, self.byte_ids = state
        self._ready()

    def _ready(self) -> None:
        usable = [(p, i) for i, p in enumerate(self.pieces) if p]
        if any(MARK in p.lstrip(MARK) or "\n" in p for p, _ in usable):
            raise ValueError("pieces that reach over the end of a word or line aren't supported")
        self.automaton, self.single = ahocorasick.Automaton(), {p: i for p, i in usable if len(p) == 1}
        for piece, i in usable:
            if len(piece) > 1:
                self.automaton.add_word(piece, (-self.scores[i], i, len(piece)))
        self.automaton.make_automaton()
        characters = {c for p, _ in usable for c in p} - {MARK}
        # Characters in no piece are spelled in bytes; so is a mark in the text itself, as it's no space.
        self.unknown = re.compile("([^" + re.escape("".join(sorted(characters))) + "])")
        self.remembered: dict[str, bytes] = {}
        self.output = [p.replace(MARK, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            self.output[i] = bytes([value])

    def segment(self, word: str) -> list[int]:
        """Ids of a word: of all neighbours that form a piece, the best-ranked and leftmost are joined first."""
        size = len(word)
        found = {(end + 1 - n, end + 1): (rank, i) for end, (rank, i, n) in self.automaton.iter(word)} if size > 1 else {}
        # Where the part that starts, or ends, at a position has its other end.
        ends, starts = list(range(1, size + 1)), list(range(-1, size))
        joins = [(found[k, k + 2][0], k, k + 1, k + 2) for k in range(size - 1) if (k, k + 2) in found]
        heapify(joins)
        while joins:
            _, start, middle, end = heappop(joins)
            if ends[start] != middle or ends[middle] != end:
                continue  # one of the two was joined with another neighbour
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (starts[start], end) in found:
                heappush(joins, (found[starts[start], end][0], starts[start], start, end))
            if end < size and (start, ends[end]) in found:
                heappush(joins, (found[start, ends[end]][0], start, end, ends[end]))
        out, at = [], 0
        while at < size:
            end = ends[at]
            if end - at > 1:
                out.append(found[at, end][1])
            else:
                i = self.single.get(word[at])
                out += self.spell(word[at]) if i is None else [i]
            at = end
        return out

    def spell(self, text: str) -> list[int]:
        """Ids of the bytes of a text."""
        return [self.byte_ids[b] for b in text.encode()]

    def _unit(self, unit: str) -> bytes:
        """Ids of a word with the spaces before it."""
        word = unit.lstrip(" ")
        first, *rest = self.unknown.split(word)
        ids = self.segment(MARK * (len(unit) - len(word)) + first)
        for k, part in enumerate(rest):
            ids += self.segment(part) if k % 2 else self.spell(part)
        found = self.remembered[unit] = np.array(ids, np.int32).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, which begins as if after a space; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        if len(self.remembered) > REMEMBERED:
            self.remembered.clear()
        known = self.remembered
        return np.frombuffer(b"".join([known.get(u) or self._unit(u) for u in UNITS.findall(" " + text)]), np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of a sequence of ids."""
        output = self.output
        return b"".join([output[i] for i in ids]).decode("utf-8", "replace")[1:]


def encode(docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """``doc_id``, ``ids``, ``n_pieces`` and ``round_trip`` of every document.

    ``round_trip`` says that decoding the ids gives the text back. A null or
    empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, texts = shared.value, [t or "" for t in batch.column("text").to_pylist()]
        ids = [own.encode(t) for t in texts]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        same = [own.decode(i.tolist()) == t for i, t in zip(ids, texts)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
             pa.array(np.diff(ends).astype(np.int64)), pa.array(same)],
            ["doc_id", "ids", "n_pieces", "round_trip"])
    return docs.select("doc_id", "text").mapInArrow(map_slices("text", work), (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_pieces long, "
        "round_trip boolean"))
