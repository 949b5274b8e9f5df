"""Whitening of embeddings: uncorrelated components of unit variance.

The leading eigenvectors of the covariance come from subspace iteration. Each
pass multiplies a block of directions by the covariance, summed over the
centred vectors where they are stored. A Chebyshev polynomial of such passes
damps the directions below the block; an orthogonal basis and a Rayleigh-Ritz
step follow, until the residuals certify the components. Only matrices of
dimensions by directions reach the driver.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.session import storage_path

# Entries are compared as whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
# Whole numbers beyond this aren't exact as doubles.
LARGEST = float(1 << 53)


class Whitening(NamedTuple):
    """What turns a vector into components: its centre, one direction per column, and their variances."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors as ``vec_id`` and the bytes of their whole numbers.

    Rows go whose vector is null or empty, holds entries that are null, not
    finite or too large for exact whole numbers, or differs in length from
    most others (the shorter length wins a tie).
    """
    whole = F.transform(F.col("embedding").cast("array<double>"),
                        lambda c: F.when(F.abs(c) * SCALE < LARGEST, F.floor(c * SCALE) + SHIFT))
    scaled = vectors.select("vec_id", whole.alias("x")).where("size(x) > 0 and forall(x, c -> c is not null)")
    usual = scaled.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 0

    def pack(batches):
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * (8 * size))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"),
                 pa.Array.from_buffers(pa.binary(), len(batch), [None, offsets.buffers()[1], pa.py_buffer(x)])],
                ["vec_id", "x"])
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return scaled.where(F.size("x") == size).mapInArrow(pack, f"vec_id {kind}, x binary")


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The whole numbers of a batch, one row per vector."""
    column = batch.column("x")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data.view(np.int64).reshape(len(column), -1)


def _summed(stored: DataFrame, work, width: int, kind: str) -> np.ndarray:
    """Sum over all tasks of the matrices that ``work`` makes from batches, added up row by row."""
    def run(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = work(matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), *[pa.array(c) for c in total.T]],
                ["row", *[f"c{k}" for k in range(width)]])
    schema = ", ".join(["row int", *[f"c{k} {kind}" for k in range(width)]])
    rows = (stored.mapInArrow(run, schema).groupBy("row").agg(*[F.sum(f"c{k}").alias(f"c{k}") for k in range(width)])
            .orderBy("row").collect())
    return np.array([r[1:] for r in rows])


def fit(stored: DataFrame, components: int = 8, block: int = 40, tolerance: float = 1e-13) -> Whitening | None:
    """The leading components of stored whole vectors; None when there are none.

    ``block`` directions are iterated at once; more of them need fewer passes.
    Where neighbouring variances are so close that a round gains little, the
    block widens, at most to all dimensions, which need no iteration.
    Dimensions without variance give no components.
    """
    totals = _summed(stored, lambda x: np.c_[x.sum(0), np.full(x.shape[1], len(x))], 2, "long")
    if not len(totals):
        return None
    sums, n, size = totals[:, 0], int(totals[0, 1]), len(totals)
    centre = sums / n
    trace = _summed(stored, lambda x: ((x - centre) ** 2).sum(0)[:, None], 1, "double").sum() / n
    random = np.random.default_rng(31)

    def times(q: np.ndarray) -> np.ndarray:
        def work(x):
            c = x - centre
            return c.T @ (c @ q)
        return _summed(stored, work, q.shape[1], "double") / n

    width = min(size, max(block, components))
    q = np.linalg.qr(random.standard_normal((size, width)))[0]
    before = np.inf
    while True:
        vq = times(q)
        ritz = q.T @ vq
        values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        k = min(components, int((values > 1e-12 * max(trace, 1e-300)).sum()))
        error = np.abs(vq[:, :k] - q[:, :k] * values[:k]).max(initial=0) / max(values[0], 1e-300)
        if error <= tolerance or width == size:
            break
        if error > before / 4:
            extra = random.standard_normal((size, min(size, 2 * width) - width))
            width += extra.shape[1]
            q, before = np.linalg.qr(np.c_[q, extra])[0], np.inf
            continue
        before = error
        # Map variances below the block to [-1, 1], where the polynomial stays small.
        half = max(values[-1], 1e-9 * values[0]) / 2
        growth = np.arccosh(max(values[0] / half - 1, 1.01))
        degree = int(np.clip(16 / growth, 2, 16))
        scale = half / (values[0] - half)
        first, sigma = scale, scale
        last, q_next = q, (vq - half * q) * (sigma / half)
        for _ in range(degree - 1):
            new = 1 / (2 / first - sigma)
            last, q_next = q_next, (times(q_next) - half * q_next) * (2 * new / half) - last * (sigma * new)
            sigma = new
        q = np.linalg.qr(q_next)[0]
    q, values = q[:, :k], values[:k]
    spread = (q.T @ vq[:, :k]) / np.sqrt(np.outer(values, values))
    return Whitening(n, sums, q, values, values / trace if trace else values,
                     float(np.abs(spread - np.eye(k)).max(initial=0)))


def whiten(vectors: DataFrame, components: int = 8, block: int = 40) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Columns: vec_id, component, n (usable vectors), deviation (exact sum over
    the dimensions of (n * x - sum of x)^2; null beyond 38 digits), whitened,
    explained (share of the whole variance) and identity_error (largest
    distance of the components' covariance from the identity). Repeated rows
    count and are returned each. A table without usable vectors, or whose
    vectors are all equal, gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    path = storage_path(spark, "whitening", uuid.uuid4().hex)
    whole_vectors(vectors).write.parquet(path)
    stored = spark.read.schema(f"vec_id {kind}, x binary").parquet(path)
    model = fit(stored, components, block)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)
    n, sums, directions, variances, explained, identity_error = model
    k = len(variances)

    def work(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch)
            away = np.abs(n * x.astype(float) - sums).max()
            if away ** 2 * x.shape[1] < 9e18:
                deviation = pa.array(((n * x - sums) ** 2).sum(1)).cast(pa.decimal128(38, 0))
            else:
                exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
                deviation = pa.array([d if d < 10 ** 38 else None for d in exact], pa.decimal128(38, 0))
            whitened = (x - sums / n) @ directions / np.sqrt(variances)
            row = pa.array(np.repeat(np.arange(len(batch)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(len(row), n)), deviation.take(row), pa.array(whitened.ravel()),
                 pa.array(np.tile(explained, len(batch))), pa.array(np.full(len(row), identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return stored.mapInArrow(work, schema)
