"""Whiten embeddings on their leading principal components."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import stored

#: Extra columns of the iterated block; more columns need fewer passes, each with more arithmetic.
GUARD = 32
#: Residual of an eigenvector, as a share of the largest eigenvalue, at which it is certified.
TOLERANCE = 1e-14
#: The filter may lift the first component over the last by this factor, so that rounding keeps the last.
LIFT = 1e8
#: Filters after which a fit that is not yet certified is an error.
MAX_ROUNDS = 200


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with per-dimension ``sums``; unit ``components`` as columns, falling ``variances``."""

    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    identity_error: float


def whole_steps(df: DataFrame, column: str, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Replace ``column`` by longs ``floor(scale * entry) + shift``; rows without a full, finite vector go.

    A vector that is null, empty, or holds a null, NaN or infinite entry is
    dropped, and so is one whose length isn't the most common one (of equally
    common lengths, the longest counts).
    """
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    whole = df.where(F.col(column).isNotNull() & (F.size(column) > 0)
                     & F.forall(F.col(column).cast("array<double>"), entry))
    lengths = (whole.groupBy(F.size(column).alias("size")).count()
               .orderBy(F.desc("count"), F.desc("size")).limit(1).collect())
    return (whole.where(F.size(column) == (lengths[0]["size"] if lengths else 0))
            .withColumn(column, F.transform(F.col(column).cast("array<double>"),
                                            lambda c: F.floor(c * scale).cast("long") + shift)))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1), values.dtype)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch: its whole matrix as offsets from its smallest entry, in the narrowest type."""
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column(0))
            low = int(x.min())
            kind = np.min_scalar_type(int(x.max()) - low)
            yield pa.RecordBatch.from_pydict({
                "low": pa.array([low], pa.int64()), "kind": [kind.str], "data": [(x - low).astype(kind).tobytes()]})


def _summed(blocks: DataFrame, dims: int, part: Callable[[np.ndarray, int], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part(offsets, low)`` over all blocks; tasks add up theirs, Spark adds up the tasks'.

    Only the sums, whose size depends on the number of dimensions, reach the driver.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for low, width, data in zip(*(c.to_pylist() for c in batch.columns)):
                value = part(np.frombuffer(data, width).reshape(-1, dims), low)
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    cells = (blocks.select("low", "kind", "data").mapInArrow(task, f"place long, value {kind}")
             .groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place"))
    return cells["value"].to_numpy()


def fit_whitening(vectors: DataFrame, column: str, n_components: int = 16, seed: int = 7) -> Whitening:
    """Fit on the distinct vectors of ``column`` (arrays of longs of one length).

    The leading eigenvectors of their covariance come from a block of
    directions that is filtered by a Chebyshev polynomial of the covariance,
    which damps the unwanted part of the spectrum, then made orthonormal and
    rotated to the best estimates inside the block, until every wanted
    residual is at the level of rounding.  Each power of the polynomial is one
    pass over the data that multiplies the centred vectors with the block; the
    covariance itself is never built.

    Components without variance are left out, so fewer than ``n_components``
    come back if the vectors have fewer dimensions or span fewer; none for
    fewer than two distinct vectors.
    """
    distinct = vectors.select(column).distinct()
    blocks = stored(distinct.mapInArrow(_packed, "low long, kind string, data binary"), "whole-steps")
    first = vectors.select(F.size(column).alias("dims")).head()
    if first is None:
        return Whitening(0, np.zeros(0, np.int64), 0.0, np.zeros(0), np.zeros((0, 0)), 0.0)
    dims = first["dims"]

    def counted(x: np.ndarray, low: int) -> np.ndarray:
        return np.append(x.sum(0, dtype=np.int64) + low * len(x), len(x))

    *sums, n = (int(v) for v in _summed(blocks, dims, counted, "long"))
    sums = np.array(sums, np.int64)
    whole, rest = sums // n, (sums % n) / n  # the mean, split so that centring loses no digit

    def centred(x: np.ndarray, low: int) -> np.ndarray:
        return (x.astype(np.int64) + (low - whole)).astype(np.float64) - rest

    def spread(x: np.ndarray, low: int) -> np.ndarray:
        return np.array([np.square(centred(x, low)).sum()])

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray, low: int) -> np.ndarray:
            c = centred(x, low)
            return c.T @ (c @ block)
        return _summed(blocks, dims, part, "double").reshape(block.shape) / n

    total = float(_summed(blocks, dims, spread, "double")[0]) / n
    if total == 0:
        return Whitening(n, sums, 0.0, np.zeros(0), np.zeros((dims, 0)), 0.0)
    wanted = min(n_components, dims)
    width = min(dims, wanted + GUARD)
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, width)))[0]
    best = math.inf
    for _ in range(MAX_ROUNDS):
        image = covariance_times(q)
        values, turn = np.linalg.eigh((m := q.T @ image) / 2 + m.T / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = float(np.linalg.norm(image - q * values, axis=0)[:wanted].max() / values[0])
        # done, or no longer improving although close: the rest is rounding
        if residual <= TOLERANCE or best <= 1e-11 and residual > best / 2:
            break
        best = min(best, residual)
        q = np.linalg.qr(_filtered(covariance_times, q, image, values, total, dims))[0]
    else:
        raise ArithmeticError(f"components not certified: residual {best:.1e} after {MAX_ROUNDS} filters")
    keep = values[:wanted] > values[0] * dims * 1e-13
    values, q = values[:wanted][keep], q[:, :wanted][:, keep]
    scaled = q / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(values))).max())
    return Whitening(n, sums, total, values, q, error)


def _filtered(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, image: np.ndarray,
              values: np.ndarray, total: float, dims: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance applied to ``q``; ``image`` is the covariance times ``q``.

    It stays within -1 and 1 on the interval of the unwanted eigenvalues.
    Those outside the block share what the block leaves of the total variance,
    and none is above the block's last, so the smallest is at least what the
    others cannot take.
    """
    top = max(values[-1], values[0] * 1e-6)
    others = dims - q.shape[1]
    low = min(max(0.0, total - values.sum() - (others - 1) * top), 0.9 * top)
    middle, half = (top + low) / 2, (top - low) / 2
    growth = math.acosh(max((values[0] - middle) / half, 1.0 + 1e-9))
    degree = max(1, min(12, int(math.log(LIFT) / growth)))
    before, now = q, (image - middle * q) / half
    for _ in range(degree - 1):
        before, now = now, 2 / half * (times(now) - middle * now) - before
    return now


def whiten(vectors: DataFrame, column: str, model: Whitening, ids: list[str]) -> DataFrame:
    """For each row and component: ``ids``, ``component`` from 1 by falling variance, and ``whitened``.

    ``deviation`` is the exact squared distance from the mean, times ``n``
    squared; ``explained`` the component's share of the variance.  Every row
    gets its values, repeated ones too.  A deviation beyond a long is an error.
    """
    n, sums, dims = model.n, model.sums, len(model.sums)
    whole, rest = (sums // n, (sums % n) / n) if n else (sums, sums)
    k = len(model.variances)
    scaled = model.components / np.sqrt(model.variances)
    explained = model.variances / model.total_variance if k else np.zeros(0)
    error = model.identity_error

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = _matrix(batch.column(batch.num_columns - 1))
            apart = x * n - sums
            if np.square(apart.astype(np.float64)).sum(1).max() >= 2.0**63:
                raise OverflowError("a squared deviation times the squared number of vectors exceeds a long")
            size = len(x)
            place = pa.array(np.repeat(np.arange(size), k))
            values = [c.take(place) for c in batch.columns[:-1]] + [
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                pa.array(np.full(size * k, n)),
                pa.array(np.repeat(np.square(apart).sum(1), k)),
                pa.array((((x - whole) - rest) @ scaled).ravel()),
                pa.array(np.tile(explained, size)),
                pa.array(np.full(size * k, error))]
            yield pa.RecordBatch.from_arrays(values, names=names)

    out = vectors.select(*ids, column)
    added = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    names = [*ids, *(part.split()[0] for part in added.split(", "))]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema.fields[:-1])
    return out.mapInArrow(rows, f"{kinds}, {added}" if ids else added)
