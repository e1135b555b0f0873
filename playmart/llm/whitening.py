"""Whitening of embeddings: their strongest directions, each scaled to variance one.

The leading eigenvectors of the covariance come from subspace iteration. A pass over
the rows multiplies the covariance with a narrow block, without forming either the
covariance or a copy of the rows. A Chebyshev recurrence over such passes damps the
unwanted end of the spectrum; then QR and a small eigenproblem (Rayleigh-Ritz) give
estimates, until every residual certifies them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import cut

SCALE, SHIFT = 64, 1_000_000
# Whole numbers up to here are exact as doubles; larger entries count as this much.
LARGEST = 2**52
DEGREE = 8
ROUNDS = 60


def whole_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and x, the vector in whole numbers: 64 steps to the unit, shifted by a million.

    Rows whose vector is null, empty or holds a null or non-finite entry go, as do
    those of another length than most (of equally frequent lengths the shorter stays).
    """
    sound = F.expr(f"forall(`{vector}`, e -> e is not null and not isnan(e) and abs(e) < double('infinity'))")
    step = lambda e: F.least(F.greatest(F.floor(e.cast("double") * SCALE).cast("double"), F.lit(float(-LARGEST))), F.lit(float(LARGEST)))
    rows = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & sound)
    rows = rows.select("vec_id", F.transform(vector, lambda e: step(e).cast("long") + SHIFT).alias("x"))
    most = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.where(F.size("x") == (most["d"] if most else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


class _Rows:
    """Passes over the centred rows of ``fit``; each returns one small matrix to the driver."""

    def __init__(self, fit: DataFrame, n: int, sums: np.ndarray):
        self.fit, self.n, self.mean = fit, n, sums / n

    def total(self, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``work`` over all blocks of centred rows, divided by the number of rows."""
        mean = self.mean

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                if batch.num_rows:
                    part = work(_matrix(batch.column(0)) - mean)
                    found = part if found is None else found + part
            if found is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["i", "v"])

        sums = self.fit.select("x").mapInArrow(partial, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).toArrow()
        out = np.zeros(len(sums))
        out[sums["i"].to_numpy()] = sums["v"].to_numpy()
        return out / self.n

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        return self.total(lambda x: x.T @ (x @ block)).reshape(block.shape)

    def trace(self) -> float:
        return float(self.total(lambda x: np.array([np.square(x).sum()]))[0])


def leading_components(times: Callable[[np.ndarray], np.ndarray], size: int, trace: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their unit eigenvectors (columns) of a covariance.

    ``times`` multiplies the covariance of ``size`` dimensions with a block. Values that
    are zero within rounding are left out.
    """
    width = min(size, 2 * count + 8)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    best = None
    for _ in range(ROUNDS):
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = values[:count] > 1e-13 * trace
        residual = np.linalg.norm(image[:, :count] - block[:, :count] * values[:count], axis=0)[wanted].max(initial=0)
        if best is None or residual < best[0]:
            best, stale = (residual, values[:count][wanted], block[:, :count][:, wanted]), 0
        else:
            stale += 1
        # Certified once rounding alone is left: below its size, or no longer falling near it.
        if width == size or residual <= 4e-15 * values[0] or (stale and best[0] <= 1e-12 * values[0]):
            return best[1], best[2]
        # Everything between zero and the block's smallest value is damped, the rest grows.
        half = max(values[-1], 1e-9 * values[0]) / 2
        scale = half / (values[0] - half)
        first = scale
        before, now = block, (image - half * block) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, now = now, 2 * following / half * (times(now) - half * now) - scale * following * before
            scale = following
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"the components did not settle; the largest residual is {best[0]:.3g}")


def whiten(vectors: DataFrame, count: int = 16, vector: str = "embedding") -> DataFrame:
    """The first ``count`` whitened components of every vector of ``vectors`` (vec_id, ``vector``).

    Vectors are taken as whole numbers (see ``whole_vectors``, which also says which rows
    go). The covariance is that of the distinct vectors, so copies have no weight.

    Returns one row per vector and component: vec_id, component (from 1, by falling
    variance), n (distinct vectors), deviation (sum of squares of n * x - sums, exact;
    null beyond 64 bits), whitened, explained (the component's share of the variance)
    and identity_error (how far the covariance of the whitened vectors is from the
    identity). Components without variance are left out: one distinct vector gives no rows.
    Repeated rows are each returned. Memory on the driver is bounded by dimensions
    times ``2 * count + 8``.
    """
    rows = cut(whole_vectors(vectors, vector))
    fit = cut(rows.select("x").distinct())
    totals = fit.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s"), F.count("v").alias("n")).orderBy("i").toArrow()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not len(totals):
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums = totals["n"][0].as_py(), totals["s"].to_numpy()
    passes = _Rows(fit, n, sums)
    trace = passes.trace()
    if trace == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    values, axes = leading_components(passes.covariance_times, len(sums), trace, min(count, len(sums)))
    weights = axes / np.sqrt(values)
    spread = passes.total(lambda x: (x @ weights).T @ (x @ weights)).reshape(len(values), -1)
    error = float(np.abs(spread - np.eye(len(values))).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            reach = n * max(abs(int(x.max())), abs(int(x.min()))) + int(np.abs(sums).max())
            if reach < 2**62 and int(np.abs(n * x - sums).max()) ** 2 * len(sums) < 2**63:
                deviation = np.square(n * x - sums).sum(axis=1)
            else:
                exact = (sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x)
                deviation = [v if v < 2**63 else None for v in exact]
            white = (x - sums / n) @ weights
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(deviation, pa.int64()), pa.FixedSizeListArray.from_arrays(white.ravel(), white.shape[1]).cast(pa.list_(pa.float64()))],
                ["vec_id", "deviation", "white"],
            )

    white = rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(projected, "vec_id long, deviation long, white array<double>")
    parts = white.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(v / trace)) for v in values])
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
