"""Whitens vectors: projects them on their principal components, each with unit variance.

Spark sums the covariance up over all vectors, centred first. Its eigenvectors are found in
single precision, where most of the work is, and then corrected in extended precision by
the matrix multiplications of Ogita and Aishima's refinement, which doubles the right digits
in each step. Where eigenvalues lie too close together for a step to tell them apart, the
small problem within their common space is solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.tables import release_memory

#: Vectors are read as whole numbers: steps of 1/1024, moved by 100000 so that they are positive.
STEPS, OFFSET = 1024, 100_000
#: Larger components count as this, so that whole numbers hold them.
LARGEST = float(1 << 30)
#: Tasks that add up the sums of all others before they reach the driver.
SUMMING_TASKS = 8
#: Components of a smaller part of all variance than this have none but rounding errors.
NO_VARIANCE = 1e-13


def refined_eigenvectors(matrix: np.ndarray, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, right to double precision."""
    size = float(np.abs(matrix).max(initial=0)) or 1.0
    a = (matrix / size).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one, rounding = np.eye(len(a), dtype=np.longdouble), 8 * len(a) * np.finfo(np.longdouble).eps
    for _ in range(steps):
        x, values, noise = _refined(a, x, one)
        if noise <= rounding:
            break
    order = np.argsort(-values, kind="stable")
    x = (x / np.sqrt((x * x).sum(0)))[:, order]
    signs = np.sign(x[np.abs(x).argmax(0), np.arange(len(a))])  # any sign is right; this one doesn't depend on the solver
    return (values[order] * size).astype(np.float64), (x * signs).astype(np.float64)


def _refined(a: np.ndarray, x: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One refinement step: better eigenvectors, their eigenvalues, and how far off the former ones were."""
    x = _split_clusters(a, x, one)
    gap, inner = _fit(a, x, one)
    values = np.diag(inner) / (1 - np.diag(gap))
    apart = values[None, :] - values[:, None]
    noise = _noise(inner, values, gap)
    clear = np.abs(apart) > noise
    correction = np.where(clear, (inner + values[None, :] * gap) / np.where(clear, apart, 1), gap / 2)
    return x + x @ correction, values, noise


def _fit(a: np.ndarray, x: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``x`` lacks to be orthogonal, and the matrix seen from it, which is diagonal if it holds the eigenvectors."""
    inner = x.T @ a @ x
    return one - x.T @ x, (inner + inner.T) / 2


def _noise(inner: np.ndarray, values: np.ndarray, gap: np.ndarray) -> float:
    """Eigenvalues that differ by less can't be told apart by the present eigenvectors."""
    off = np.sqrt(((inner - np.diag(values)) ** 2).sum())
    return 2 * (off + np.abs(values).max(initial=0) * np.sqrt((gap * gap).sum()))


def _split_clusters(a: np.ndarray, x: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Turns the eigenvectors of close eigenvalues within their common space until they belong to single ones."""
    gap, inner = _fit(a, x, one)
    values = np.diag(inner) / (1 - np.diag(gap))
    order = np.argsort(-values, kind="stable")
    x, values = x[:, order], values[order]
    starts = np.flatnonzero(np.append(True, values[:-1] - values[1:] > _noise(inner, np.diag(inner), gap)))
    for first, after in zip(starts, np.append(starts[1:], len(values))):
        if after - first > 1:
            own = _orthogonal(x[:, first:after])
            middle = values[first:after].mean()
            within = own.T @ (a @ own - middle * own)  # without what all have in common, small differences keep their digits
            scale = np.abs(within).max() or np.longdouble(1)
            turn = np.linalg.eigh((within / scale).astype(np.float64))[1][:, ::-1]
            x[:, first:after] = own @ _orthogonal(turn.astype(np.longdouble))
    return x


def _orthogonal(x: np.ndarray) -> np.ndarray:
    """Nearly orthogonal columns made so to extended precision, without leaving their space."""
    for _ in range(3):
        x = x @ (1.5 * np.eye(x.shape[1], dtype=np.longdouble) - x.T @ x / 2)
    return x


def _whole(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``width`` components, all of them finite, and these as rows of whole numbers."""
    sizes = np.diff(vectors.offsets.to_numpy())
    fit = (sizes == width) & ~np.asarray(vectors.is_null())
    at = vectors.offsets.to_numpy()[:-1][fit, None] + np.arange(width)
    values = vectors.values.to_numpy(zero_copy_only=False)[at].astype(np.float64)  # null components are NaN here
    finite = np.isfinite(values).all(1)
    fit[fit] = finite
    return fit, np.floor(STEPS * np.clip(values[finite], -LARGEST, LARGEST)).astype(np.int64) + OFFSET


def _summed(vectors: DataFrame, width: int, kind: type, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all vectors, whose rows it gets batch by batch.

    Each task adds up its own, a few tasks add up theirs, and the driver only these few.
    """

    def row(total) -> pa.RecordBatch:
        return pa.record_batch([pa.array([np.asarray(total, kind).tobytes()], pa.binary())], ["total"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield row(sum((part(_whole(batch["vector"], width)[1]) for batch in batches), start=part(np.zeros((0, width), np.int64))))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.frombuffer(total.as_buffer(), kind) for batch in batches for total in batch["total"]]
        if found:
            yield row(np.sum(found, 0))

    tasks = vectors.select("vector").mapInArrow(parts, "total binary").repartition(SUMMING_TASKS)
    found = [np.frombuffer(x.total, kind) for x in tasks.mapInArrow(totals, "total binary").collect()]
    return np.sum(found, 0) if found else np.asarray(part(np.zeros((0, width), np.int64)), kind).ravel()


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector, learned from all of them."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def apply(self, whole: np.ndarray) -> np.ndarray:
        """Centred rows on the components, over each one's standard deviation; NaN on one without variance."""
        there = self.explained > NO_VARIANCE
        deviations = np.sqrt(np.where(there, self.values, np.nan))
        return (whole - self.sums / max(self.n, 1)) @ self.components / deviations

    def deviations(self, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row, the sum of (n x - S)^2, and whether a long holds it."""
        apart = self.n * whole - self.sums
        return (apart * apart).sum(1), (apart.astype(np.float64) ** 2).sum(1) < 2.0**63 * 0.999


def _learn(vectors: DataFrame, width: int, most: int) -> Whitening:
    counted = _summed(vectors, width, np.int64, lambda whole: np.append(whole.sum(0), len(whole)))
    n, sums = int(counted[-1]), counted[:-1]
    mean = sums / max(n, 1)

    def products(whole: np.ndarray) -> np.ndarray:
        centred = whole - mean
        return centred.T @ centred

    covariance = _summed(vectors, width, np.float64, products).reshape(width, width) / max(n, 1)
    values, components = refined_eigenvectors(covariance)
    explained = values / (np.trace(covariance) or 1)
    return Whitening(n, sums, components[:, :most], values[:most], explained[:most])


def whiten(vectors: DataFrame, embedding: str = "embedding", most: int = 8) -> DataFrame:
    """A row for each vector and each of its first ``most`` principal components.

    Vectors are read in steps of 1/1024. ``component`` counts from 1, the one of most variance.
    ``whitened`` is the centred vector's part on it, scaled to unit variance over all vectors,
    and ``explained`` the component's share of all variance. ``n`` is the number of vectors that
    this was learned from. ``deviation`` is n^2 times the vector's squared distance from their mean,
    in whole numbers, or null where a long can't hold it. ``identity_error`` is the largest entry
    by which the covariance of ``whitened`` differs from the identity.

    Vectors that are null or empty, or hold a null or non-finite component, are left out, as
    are those of another length than most have. Equal vectors count each. On a component
    without any variance, ``whitened`` is null. Other columns stay, except those of these names and
    ``embedding``. The vectors are read several times, so give a table or a settled DataFrame.
    """
    source = vectors.withColumn("vector", F.col(embedding).cast("array<double>")).drop(embedding)
    size = F.size("vector")
    common = source.filter(size > 0).groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    width = common["size"] if common else 1
    model = _learn(source, width, most)
    shown = np.flatnonzero(model.explained > NO_VARIANCE)

    def products(whole: np.ndarray) -> np.ndarray:
        white = model.apply(whole)[:, shown]
        return white.T @ white

    covariance = _summed(source, width, np.float64, products).reshape(len(shown), len(shown)) / max(model.n, 1)
    error = float(np.abs(covariance - np.eye(len(shown))).max(initial=0))

    added = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}
    kept = [field for field in source.schema if field.name != "vector" and field.name not in added]
    schema = T.StructType([*kept, *(T.StructField(name, T._parse_datatype_string(kind)) for name, kind in added.items())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit, whole = _whole(batch["vector"], width)
            components = len(model.values)
            deviation, held = model.deviations(whole)
            white = model.apply(whole).ravel()
            again = np.repeat(np.flatnonzero(fit), components)
            columns = [batch[field.name].take(pa.array(again)) for field in kept]
            yield pa.record_batch(
                [
                    *columns,
                    pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(whole))),
                    pa.array(np.full(len(again), model.n)),
                    pa.array(np.repeat(deviation, components), mask=np.repeat(~held, components)),
                    pa.array(white, mask=np.isnan(white)),
                    pa.array(np.tile(model.explained, len(whole))),
                    pa.array(np.full(len(again), error)),
                ],
                schema.names,
            )
            release_memory()

    return source.select(*(field.name for field in kept), "vector").mapInArrow(rows, schema)
