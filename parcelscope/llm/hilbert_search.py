"""Approximate nearest vectors by several shifted Hilbert curves.

Each curve orders all vectors by their place on a Hilbert curve through a random
projection.  Vectors that are close tend to be near each other on some curve, so a
query is compared, on every curve, with the vectors in its own range of keys and in
the two next to it, and the best of all curves are kept.  Every vector is on every
curve.  The ranges are equal shares of the vectors, cut at keys of a sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.storage import stored

DIMENSIONS = 8
BITS = 8


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of grid cells (numbers below ``2 ** bits``)."""
    axes = cells.astype(np.uint32).T.copy()
    top = 1 << (bits - 1)
    # From coarse to fine, turn each part of the grid so that the curve enters where it left the last.
    for shift in range(bits - 1, 0, -1):
        bit, below = np.uint32(1 << shift), np.uint32((1 << shift) - 1)
        for axis in axes:
            flip = (axis & bit) > 0
            swap = np.where(flip, 0, (axes[0] ^ axis) & below).astype(np.uint32)
            axes[0] ^= np.where(flip, below, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    while top > 1:
        turn ^= np.where((axes[-1] & np.uint32(top)) > 0, np.uint32(top - 1), np.uint32(0))
        top >>= 1
    axes ^= turn
    key = np.zeros(axes.shape[1], np.uint64)
    for shift in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << np.uint64(1) | (axis >> np.uint32(shift) & np.uint32(1)).astype(np.uint64)
    return key


@dataclass
class Curve:
    """A projection, the levels that make its axes even, and the keys that cut the curve into ranges."""

    projection: np.ndarray
    levels: np.ndarray
    cuts: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        seen = vectors @ self.projection
        return hilbert_keys(np.column_stack([np.searchsorted(l, s) for l, s in zip(self.levels, seen.T)]), BITS)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cuts, self.keys(vectors), side="right")


def draw_curves(sample: np.ndarray, curves: int, ranges: int, seed: int) -> list[Curve]:
    rng = np.random.default_rng(seed)
    drawn = []
    for _ in range(curves):
        projection = rng.normal(size=(sample.shape[1], DIMENSIONS))
        # The shift: levels begin at another share of the vectors on each curve.
        shares = (np.arange(1, 1 << BITS) + rng.uniform(-0.5, 0.5)) / (1 << BITS)
        curve = Curve(projection, np.quantile(sample @ projection, shares, axis=0).T, np.array([], np.uint64))
        keys = np.sort(curve.keys(sample))
        curve.cuts = keys[len(keys) * np.arange(1, ranges) // ranges]
        drawn.append(curve)
    return drawn


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of numbers as rows in double precision; short ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), int(lengths.max(initial=0))))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or NaN component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int):
    """(query row, vector row, cosine) of the best vectors for each query, its own id left out."""
    lengths, sizes = np.sqrt((queries**2).sum(1)), np.sqrt((vectors**2).sum(1))
    for at in range(0, len(queries), 256):
        part = slice(at, at + 256)
        near = queries[part] @ vectors.T / (lengths[part, None] * sizes)
        near[own[part, None] == ids] = -np.inf
        least = np.partition(near, -count, axis=1)[:, -count] if len(ids) > count else np.full(len(near), -2.0)
        q, v = np.nonzero(near >= np.maximum(least - 1e-9, -2.0)[:, None])
        # Summed again row by row: equal vectors then get equal cosines, whatever block they are in.
        yield q + at, v, np.clip((queries[q + at] * vectors[v]).sum(1) / (lengths[q + at] * sizes[v]), -1, 1)


def nearest(
    vectors: DataFrame, queries: Column, count: int = 5, curves: int = 16, ranges: int = 48,
    least_range: int = 200, sample_size: int = 20_000, seed: int = 3,
) -> DataFrame:
    """The ``count`` nearest vectors by cosine that the curves find for each query.

    ``vectors`` has vec_id and embedding; ``queries`` is a condition on it.  A
    query is compared with about ``3 / ranges`` of all vectors on each curve
    (ranges hold ``least_range`` vectors at least).  Vectors without a direction
    take no part, and repeated rows count once.  Returns query_id, rank (from 1),
    vec_id and score, ties in order of vec_id.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        "vec_id", "embedding", queries.alias("asks")
    ).distinct()
    # Of equal vectors only the smallest ids can be among the nearest.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    told = stored(
        usable.withColumn("place", place).where(F.col("place") <= count + 1).select("vec_id", "embedding", F.lit(False).alias("asks"))
        .unionByName(usable.where("asks")), "vectors",
    )
    total = told.where("NOT asks").count()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * sample_size / max(total, 1)
    sample = _matrix(told.where(~F.col("asks") & share).select("embedding").toArrow()["embedding"]) if total else np.zeros((0, 1))
    ranges = max(1, min(ranges, total // least_range)) if len(sample) else 1
    drawn = draw_curves(sample, curves if ranges > 1 else 1, ranges, seed) if len(sample) else []
    sent = vectors.sparkSession.sparkContext.broadcast(drawn)

    def place_on_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, asks = _matrix(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False)
            for number, curve in enumerate(sent.value):
                home = curve.ranges(rows[:, : curve.projection.shape[0]])
                for step in (-1, 0, 1):
                    at = np.flatnonzero((asks | (step == 0)) & (home + step >= 0) & (home + step < ranges))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(home[at] + step + number * ranges), *batch.take(pa.array(at)).columns],
                        ["cell", "vec_id", "embedding", "asks"],
                    )

    def compare(cell: pa.Table) -> pa.Table:
        rows, ids = _matrix(cell["embedding"]), cell["vec_id"].to_numpy()
        asks = cell["asks"].to_numpy()
        found = list(_best(rows[asks], ids[asks], rows[~asks], ids[~asks], count)) if asks.any() and not asks.all() else []
        q, v, score = (np.concatenate(parts) for parts in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query_id": ids[asks][q], "vec_id": ids[~asks][v], "score": score})

    kind = told.schema["embedding"].dataType.simpleString()
    placed = told.mapInArrow(place_on_curves, f"cell bigint, vec_id bigint, embedding {kind}, asks boolean")
    found = placed.groupBy("cell").applyInArrow(compare, "query_id bigint, vec_id bigint, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
