"""Whitened components against a direct decomposition; the vectors are made up here."""

from __future__ import annotations

import numpy as np
import pytest

from moneytrail.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n long, x string, component int"


def table(spark, vectors):
    """A table that also has columns named like those of the result."""
    rows = [(i, v, 7, "x", 3) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def expected(kept: np.ndarray, k: int):
    x = np.floor(1024 * kept.astype(np.float32).astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    return ((len(x) * x - x.sum(0)) ** 2).sum(1), centred @ vectors / np.sqrt(values), values / centred.var(0).sum()


@pytest.mark.parametrize("size, spread", [(5, 1.0), (60, 1.03), (60, 1.5)])
def test_equals_a_direct_decomposition(spark, size, spread):
    draw = np.random.default_rng(size)
    good = draw.standard_normal((300, size)) * spread ** -np.arange(size)
    good[7] = good[8]
    odd = [None, [], [None] + [0.5] * (size - 1), [float("nan")] * size, [float("inf")] * size, [1e30] * size, [1.0]]
    found = whiten(table(spark, [*good.tolist(), *odd]), block=20).toPandas().sort_values(["vec_id", "component"])
    k = min(size, 8)
    deviation, whitened, explained = expected(good, k)
    assert found.vec_id.tolist() == [i for i in range(300) for _ in range(k)]
    assert set(found.n) == {300}
    assert [int(d) for d in found.deviation[::k]] == deviation.tolist()
    got = found.whitened.to_numpy().reshape(300, k)
    assert np.allclose(got * np.sign((got * whitened).sum(0)), whitened, atol=1e-8)
    assert np.allclose(found.explained[:k], explained, rtol=1e-10)
    assert found.identity_error.max() < 1e-10


def test_tables_without_variance(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [None])).count() == 0
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    one_direction = whiten(table(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])).collect()
    assert [r["component"] for r in one_direction] == [1, 1, 1]
