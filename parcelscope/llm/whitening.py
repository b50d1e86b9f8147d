"""Whitening of vectors by an incremental eigendecomposition.

Each partition keeps the eigenvalues and eigenvectors of the vectors seen so far.
A new vector changes them by a rank-one update: its distance from the mean turns
the eigenvalues into the roots of a secular equation, one between each two
neighbours.  Partitions then merge in groups: one spectrum goes into the other
direction by direction.  Last, all vectors are projected on the merged basis, and
the eigenvectors within it (Rayleigh-Ritz) make up for what rounding moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import stored

MERGED_AT_ONCE = 8


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds no null, infinite or NaN entry."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``root[i] - poles[j]`` for the roots of ``1 + sum(weights**2 / (poles - x)) = 0``, poles ascending.

    A root is found as a distance from the nearer pole, which keeps small distances exact.
    """
    squares = weights**2
    ends = np.append(poles[1:], poles[-1] + squares.sum())
    middle = (poles + ends) / 2
    left = 1 + (squares / (poles - middle[:, None])).sum(1) > 0
    left[-1] = True
    nearer = np.where(left, poles, ends)
    far = poles - nearer[:, None]
    low = np.where(left, 0.0, middle - ends)
    high = np.where(left, middle - poles, 0.0)
    high[-1] = squares.sum()
    for _ in range(48):
        at = (low + high) / 2
        above = 1 + (squares / (far - at[:, None])).sum(1) > 0
        high, low = np.where(above, at, high), np.where(above, low, at)
    return (low + high)[:, None] / 2 - far


def add_direction(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs (ascending) of ``vectors @ diag(values) @ vectors.T + outer(added, added)``."""
    weights = added @ vectors
    size = max(values[-1], weights @ weights)
    least = 1e-15 * size
    if size == 0:
        return values, vectors
    vectors = vectors.copy()
    # Deflation: of equal eigenvalues one takes the whole weight, the others stay as they are.
    for i in np.flatnonzero(np.diff(values) <= least):
        length = np.hypot(weights[i], weights[i + 1])
        if length > 0:
            c, s = weights[i + 1] / length, weights[i] / length
            vectors[:, i], vectors[:, i + 1] = c * vectors[:, i] - s * vectors[:, i + 1], s * vectors[:, i] + c * vectors[:, i + 1]
            weights[i], weights[i + 1] = 0.0, length
    moved = np.flatnonzero(np.abs(weights) * np.sqrt(size) > least)
    if not len(moved):
        return values, vectors
    poles = values[moved]
    gaps = _secular_roots(poles, weights[moved])
    # The weights for which these roots are exact; with them the new vectors stay orthogonal.
    others = np.where(np.tri(len(moved), k=-1, dtype=bool).T, poles[:, None], np.append(poles[1:], 0.0)[:, None]) - poles
    others[-1] = 1.0
    exact = np.sqrt(np.abs(np.prod(gaps / others, axis=0))) * np.sign(weights[moved])
    turned = exact[:, None] / -gaps.T
    turned /= np.sqrt((turned**2).sum(0))
    vectors[:, moved] = vectors[:, moved] @ turned
    values = values.copy()
    values[moved] = poles + np.diag(gaps)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """The number of vectors, their mean, and the eigenpairs of their scatter around it."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add(self, vector: np.ndarray) -> None:
        self.merge(Spectrum(1, vector, np.zeros(0), np.zeros((len(vector), 0))))

    def merge(self, other: Spectrum) -> None:
        total = self.count + other.count
        if not other.count:
            return
        apart = other.mean - self.mean
        directions = [*(other.vectors * np.sqrt(np.maximum(other.values, 0))).T]
        if self.count:
            directions.append(apart * np.sqrt(self.count * other.count / total))
        for direction in directions:
            self.values, self.vectors = add_direction(self.values, self.vectors, direction)
        self.mean = self.mean + apart * (other.count / total)
        self.count = total


@dataclass
class Whitening:
    """The mean, the components (one a column, most variance first), their variances and the total variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors around the mean on each component, in units of its standard deviation (NaN without variance)."""
        spread = np.sqrt(np.where(self.variances > 1e-12 * self.total_variance, self.variances, np.nan))
        return (vectors - self.mean) @ self.components / spread


def _rows(batch: pa.RecordBatch | pa.Table, dimensions: int) -> np.ndarray:
    lists = batch["embedding"]
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    rows = np.zeros((len(lists), dimensions))
    rows[np.arange(dimensions) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


_SPECTRUM = "part bigint, count bigint, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def _told(part: int, s: Spectrum) -> dict[str, list]:
    return {"part": [part], "count": [s.count], "mean": [s.mean], "eigenvalues": [s.values], "eigenvectors": [s.vectors.ravel()]}


def merged_spectrum(vectors: DataFrame, dimensions: int) -> Spectrum:
    """The spectrum of all vectors, merged from those of the partitions."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(dimensions)
        for batch in batches:
            for row in _rows(batch, dimensions):
                spectrum.add(row)
        yield pa.RecordBatch.from_pydict(_told(TaskContext.get().partitionId(), spectrum))

    def merge(group: pa.Table) -> pa.Table:
        spectrum = Spectrum.empty(dimensions)
        rows = sorted(group.to_pylist(), key=lambda row: row["part"])
        for row in rows:
            spectrum.merge(Spectrum(
                row["count"], np.array(row["mean"]), np.array(row["eigenvalues"]),
                np.array(row["eigenvectors"]).reshape(dimensions, dimensions),
            ))
        return pa.Table.from_pydict(_told(rows[0]["part"] // MERGED_AT_ONCE, spectrum))

    spectra = stored(vectors.select("embedding").mapInArrow(update, _SPECTRUM), "spectra")
    parts = (spectra.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        spectra = spectra.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE)).applyInArrow(merge, _SPECTRUM)
        parts = -(-parts // MERGED_AT_ONCE)
    last = Spectrum.empty(dimensions)
    for row in spectra.collect():
        last.merge(Spectrum(row["count"], np.array(row.mean), np.array(row.eigenvalues), np.array(row.eigenvectors).reshape(dimensions, -1)))
    return last


def _mean_product(vectors: DataFrame, seen: object, width: int, dimensions: int) -> np.ndarray:
    """The mean over all vectors of ``outer(y, y)``, where y is what ``seen`` makes of a vector."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((width, width)), 0
        for batch in batches:
            y = seen(_rows(batch, dimensions))
            total, count = total + y.T @ y, count + len(y)
        yield pa.RecordBatch.from_pydict({"count": [count], "product": [total.ravel()]})

    parts = vectors.select("embedding").mapInArrow(multiply, "count bigint, product array<double>")
    cells = parts.select("count", F.posexplode("product").alias("cell", "value")).groupBy("cell").agg(
        (F.sum("value") / F.sum("count")).alias("mean")
    )
    return np.array([row["mean"] for row in cells.orderBy("cell").collect()]).reshape(width, width)


def fit(vectors: DataFrame) -> Whitening | None:
    """The whitening of all ``vectors`` (``embedding``, finite numbers); None if there are none.

    Every row counts, repeated ones too.  Vectors shorter than the longest end in zeros.
    """
    dimensions = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if not dimensions:
        return None
    sums = vectors.agg(F.count("*"), *[F.sum(F.coalesce(F.get("embedding", i), F.lit(0)).cast("double")) for i in range(dimensions)]).first()
    count, mean = sums[0], np.array(sums[1:]) / sums[0]
    basis = np.linalg.qr(merged_spectrum(vectors, dimensions).vectors[:, ::-1])[0]
    within = _mean_product(vectors, lambda rows: (rows - mean) @ basis, dimensions, dimensions)
    variances, turned = np.linalg.eigh((within + within.T) / 2)
    return Whitening(count, mean, basis @ turned[:, ::-1], np.maximum(variances[::-1], 0), float(np.trace(within)))


def identity_error(vectors: DataFrame, model: Whitening, count: int) -> float:
    """How far the covariance of the first whitened components is from the identity, at most."""
    count = min(count, len(model.mean))
    found = _mean_product(vectors, lambda rows: np.nan_to_num(model.apply(rows)[:, :count]), count, len(model.mean))
    varies = np.diag(found) > 0
    return float(np.abs(found - np.diag(varies)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening | None, count: int = 8) -> DataFrame:
    """Every row's first ``count`` whitened components.

    Returns a row for each row of ``vectors`` (``embedding``, finite numbers) and
    component, with the other columns of ``vectors`` and: component (from 1),
    whitened (null where all vectors agree) and explained, the component's share
    of all variance.  These replace columns of the same names.
    """
    made = "component int, whitened double, explained double"
    others = [f for f in vectors.schema.fields if f.name not in ("embedding", "component", "whitened", "explained")]
    shares = model.variances[:count] / model.total_variance if model and model.total_variance else np.zeros(0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if model else ():
            seen = model.apply(_rows(batch, len(model.mean)))[:, :count]
            rows, width = seen.shape
            again = batch.take(pa.array(np.repeat(np.arange(rows), width)))
            yield pa.RecordBatch.from_arrays([
                *[again[f.name] for f in others], pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                pa.array(seen.ravel(), from_pandas=True), pa.array(np.tile(shares if len(shares) else np.zeros(width), rows)),
            ], [*[f.name for f in others], "component", "whitened", "explained"])

    return vectors.select("embedding", *[f.name for f in others]).mapInArrow(
        project, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in others], made])
    )
