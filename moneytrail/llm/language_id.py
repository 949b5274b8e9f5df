"""Language identification by a bidirectional recurrent network over bytes.

Gated recurrent units read each stretch of text forwards and backwards, label
every byte position with language probabilities, and the document's language
is the one with the highest mean log probability. The network is trained here
with numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.text_arrays import map_slices, text_bytes

# Texts are read in stretches of this many bytes, all of a batch side by side.
STRETCH = 48
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class LanguageModel:
    """Parameters of the network and the languages it tells apart."""

    def __init__(self, languages: Sequence[str], hidden: int = 8, seed: int = 7):
        self.languages, self.hidden = list(languages), hidden
        rng, h = np.random.default_rng(seed), hidden
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"out": draw(2 * h, len(self.languages), scale=0.3),
                  "out_b": np.zeros(len(self.languages), np.float32)}
        for side in ("f", "b"):
            # One row per byte value: what the byte adds to the two gates and the new state.
            self.p["in_" + side] = draw(256, 3 * h, scale=0.3)
            self.p["gates_" + side] = draw(h, 2 * h, scale=0.3)
            self.p["state_" + side] = draw(h, h, scale=0.3)

    def _run(self, x: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        """States at every position of ``x`` (positions by stretches), read from one side."""
        p, h = self.p, self.hidden
        state = np.zeros((x.shape[1], h), np.float32)
        states = np.empty((len(x), x.shape[1], h), np.float32)
        trace = []
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            given = p["in_" + side][x[t]]
            gates = _sigmoid(given[:, :2 * h] + state @ p["gates_" + side])
            stay, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h:] + (reset * state) @ p["state_" + side])
            if keep:
                trace.append((t, state, stay, reset, new))
            state = new + stay * (state - new)
            states[t] = state
        return states, trace

    def _log_probs(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self.p["out"] + self.p["out_b"]
        logits -= logits.max(-1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(-1, keepdims=True))

    def positions(self, x: np.ndarray) -> np.ndarray:
        """Log probability of each language at every position of every stretch."""
        return self._log_probs(np.concatenate(
            [self._run(x, side, False)[0] for side in ("f", "b")], axis=-1))

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all positions and its gradients, back through time."""
        h, (runs, traces) = self.hidden, zip(*[self._run(x, side, True) for side in ("f", "b")])
        states = np.concatenate(runs, axis=-1)
        logp = self._log_probs(states)
        loss = -logp[:, np.arange(len(y)), y].mean()
        slope = np.exp(logp)
        slope[:, np.arange(len(y)), y] -= 1
        slope /= x.size
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"] = np.einsum("tbh,tbl->hl", states, slope)
        g["out_b"] = slope.sum((0, 1))
        back = slope @ self.p["out"].T
        for k, side in enumerate(("f", "b")):
            later = np.zeros((x.shape[1], h), np.float32)
            for t, before, stay, reset, new in reversed(traces[k]):
                d = later + back[t][:, k * h:(k + 1) * h]
                d_new = d * (1 - stay) * (1 - new ** 2)
                d_mixed = d_new @ self.p["state_" + side].T
                d_gates = np.concatenate([d * (before - new) * stay * (1 - stay),
                                          d_mixed * before * reset * (1 - reset)], axis=1)
                g["state_" + side] += (reset * before).T @ d_new
                g["gates_" + side] += before.T @ d_gates
                np.add.at(g["in_" + side], x[t], np.concatenate([d_gates, d_new], axis=1))
                later = d * stay + d_mixed * reset + d_gates @ self.p["gates_" + side].T
        return float(loss), g

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and mean probability of each text, over all its bytes."""
        data, offsets = text_bytes(texts)
        size = np.diff(offsets)
        n = -(-size // STRETCH)
        rows = np.repeat(np.arange(len(size)), n)
        start = offsets[:-1][rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)) * STRETCH
        total = np.zeros((len(size), len(self.languages)))
        for a in range(0, len(rows), 4096):
            at = start[a:a + 4096] + np.arange(STRETCH)[:, None]
            inside = at < offsets[rows[a:a + 4096] + 1]
            x = np.where(inside, data[np.minimum(at, len(data) - 1)], 32)
            np.add.at(total, rows[a:a + 4096], (self.positions(x) * inside[..., None]).sum(0))
        chance = np.exp(total / np.maximum(size, 1)[:, None])
        chance /= chance.sum(1, keepdims=True)
        best = chance.argmax(1)
        found = [self.languages[k] if any(map(str.isalpha, t or "")) else UNDETERMINED
                 for k, t in zip(best, texts.to_pylist())]
        return found, np.where([x == UNDETERMINED for x in found], 0.0, chance[np.arange(len(best)), best])


def fit(texts: Sequence[str], languages: Sequence[str], steps: int = 300, width: int = 256,
        rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Train on stretches drawn at random from whole texts, each language as often as any other.

    Languages without any text are left out.
    """
    names = sorted({k for t, k in zip(texts, languages) if t}) or [UNDETERMINED]
    model, rng = LanguageModel(names), np.random.default_rng(seed)
    pools = [np.frombuffer(b"\n".join(t.encode() for t, k in zip(texts, languages) if k == name), np.uint8)
             for name in names]
    if len(names) < 2:
        return model
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.p.items()}
    for step in range(1, steps + 1):
        y = rng.integers(0, len(names), width)
        x = np.stack([np.resize(pools[k][(a := rng.integers(0, max(1, len(pools[k]) - STRETCH))):a + STRETCH],
                                STRETCH) for k in y], axis=1)
        _, gradient = model.gradients(x, y)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in gradient.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            model.p[k] -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def held_out(key: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """True for documents that no training sees: a fixed share by the checksum of their id."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def train(docs: DataFrame, docs_per_language: int = 300, most_languages: int = 200, **options) -> LanguageModel:
    """Fit on about ``docs_per_language`` documents of each language outside the held-out fold.

    The sample is chosen by id hash, so it's the same at every run; its size
    is bounded by the two limits.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    counts = (rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect())
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = F.lit(False)
    for r in counts:
        chosen |= (F.col("lang") == r["lang"]) & (share < docs_per_language / r["count"])
    sample = rows.where(chosen).select("doc_id", "lang", "text").toPandas().sort_values(["doc_id", "text"])
    return fit(sample["text"].tolist(), sample["lang"].tolist(), **options)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text.

    A null text or one without a letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, chance = shared.value.predict(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(chance, pa.float64())],
            ["doc_id", "lang_pred", "score"])
    return docs.select("doc_id", "text").mapInArrow(map_slices("text", work), (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"))
