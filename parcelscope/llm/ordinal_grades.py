"""Quality grades from a cumulative-link regression on rated texts.

One set of weights over hashed text features gives each text a position; ordered
thresholds turn it into the probability of each grade or better.  Features are
letter triples (as shares of the text) and how much of the text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.long_texts import in_parts

BUCKET_BITS = 14
# After the triples' buckets come steps of the shares of repeated words and of repeated runs of four
# words, and of the number of words: one bucket for each step, so that effects need not be straight.
SHARES = np.array([0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.75])
SIZES = np.array([1, 5, 10, 20, 40, 80, 160, 320, 640])
EXTRA = 2 * (len(SHARES) + 1) + len(SIZES) + 1


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each letter triple, where each text's begin, and each text's extra features."""
    joined = "".join(["  " + t + " " for t in texts])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[(codes < 32) | (codes == 160)] = 32
    sizes = np.array([len(t) + 3 for t in texts])
    begins = np.cumsum(sizes) - sizes
    spread = codes * np.uint32(73856093)
    spread[:-1] ^= codes[1:] * np.uint32(19349663)
    spread[:-2] ^= codes[2:] * np.uint32(83492791)
    buckets = (spread * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)

    # A word's hash is the sum of its letters' hashes, each turned by its place.
    space = codes == 32
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    shares, counts = np.zeros((2, len(texts))), np.zeros(len(texts))
    if len(starts):
        place = np.arange(len(codes), dtype=np.uint64)
        begin = np.repeat(starts, np.diff(np.append(starts, len(codes)))).astype(np.uint64)
        letters = np.where(space[starts[0] :], np.uint64(0), codes[starts[0] :].astype(np.uint64) * (
            np.uint64(0x9E3779B97F4A7C15) * (2 * (place[starts[0] :] - begin) + np.uint64(1))))
        words = np.add.reduceat(letters, starts - starts[0])
        runs = words.copy()
        for k in (1, 2, 3):
            runs[:-k] = runs[:-k] * np.uint64(31) + words[k:]
        bounds = np.searchsorted(starts, np.append(begins, len(codes)))
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b > a:
                shares[:, i] = [1 - len(np.unique(x[a:b])) / (b - a) for x in (words, runs)]
                counts[i] = b - a
    extra = np.column_stack([
        np.eye(len(steps) + 1)[np.digitize(x, steps)] for steps, x in ((SHARES, shares[0]), (SHARES, shares[1]), (SIZES, counts))
    ])
    return buckets, begins, extra


@dataclass
class Grades:
    """Weights shared by all grades, and a rising threshold for each grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def positions(self, texts: list[str]) -> np.ndarray:
        buckets, begins, extra = _features(texts)
        sizes = np.diff(np.append(begins, len(buckets)))
        return np.add.reduceat(self.weights[buckets], begins) / sizes + extra @ self.weights[-EXTRA:]

    def at_least(self, positions: np.ndarray) -> np.ndarray:
        """Column j: the probability of grade j + 1 or better."""
        return 1 / (1 + np.exp(-np.clip(positions[:, None] - self.thresholds, -30, 30)))


def fit(texts: list[str], grades: list[int], steps: int = 300, ridge: float = 1e-5) -> Grades:
    """Fit to rated texts; grades are numbers from 0.  Classes weigh the same, however many texts they have.

    Without texts of two grades at least, every text gets the one grade there is (or 0).
    """
    rated = np.array(grades, int)
    top = max(int(rated.max(initial=0)), 1)
    width = (1 << BUCKET_BITS) + EXTRA
    if len(np.unique(rated)) < 2:
        sure = np.where(np.arange(1, top + 1) <= rated.max(initial=0), -30.0, 30.0)
        return Grades(np.zeros(width), sure)
    rows, columns, values = [], [], []
    for i, text in enumerate(texts):
        buckets, _, extra = _features([text])
        column, count = np.unique(buckets, return_counts=True)
        columns += [column, np.arange(width - EXTRA, width)]
        values += [count / len(buckets), extra[0]]
        rows.append(np.full(len(column) + EXTRA, i))
    row, column, value = np.concatenate(rows), np.concatenate(columns).astype(np.int64), np.concatenate(values)
    # Rare triples would need huge weights; scaled by their usual size, all learn at one pace.
    scale = np.sqrt(np.bincount(column, value**2, width) / len(texts)) + 1e-4
    value = value / scale[column]

    counts = np.bincount(rated, minlength=top + 1)
    importance = 1 / (counts[rated] * (counts > 0).sum())
    above = rated[:, None] >= np.arange(1, top + 1)
    weights, cuts = np.zeros(width), np.linspace(-1, 1, top)
    state = [np.zeros(width + top), np.zeros(width + top)]
    for step in range(1, steps + 1):
        position = np.bincount(row, value * weights[column], len(texts))
        # Each threshold is a yes-or-no question on the same position.
        error = (1 / (1 + np.exp(-np.clip(position[:, None] - cuts, -30, 30))) - above) * importance[:, None]
        slope = np.append(np.bincount(column, value * error.sum(1)[row], width) + ridge * weights, -error.sum(0))
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        move = 0.03 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, cuts = weights - move[:width], np.maximum.accumulate(cuts - move[width:])
    return Grades(weights / scale, cuts)


def fit_on(documents: DataFrame, ratings: DataFrame, each: int = 700, max_chars: int = 20_000) -> Grades:
    """Train on rated documents: at most ``each`` for every grade, chosen by hash.

    ``ratings`` has doc_id and grade (from 0; nulls are ignored).  Texts above
    ``max_chars`` characters are left out of training, so the sample's size is bounded.
    """
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    # Only low hashes, about twice as many as wanted, are ordered: a common grade never fills a task.
    sizes = F.broadcast(rated.groupBy("grade").agg(F.count("*").alias("size")))
    highest = (2 * each / F.col("size") - 0.5) * 2.0**64
    low = rated.join(sizes, "grade").where(F.xxhash64("doc_id").cast("double") <= highest).drop("size")
    place = F.row_number().over(Window.partitionBy("grade").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = low.withColumn("place", place).where(F.col("place") <= each).drop("place")
    # The chosen ids are few, so texts are looked up without moving the documents.
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    rows = sorted(texts.join(F.broadcast(chosen), "doc_id").distinct().collect())
    return fit([r.text for r in rows], [r.grade for r in rows])


def with_grades(documents: DataFrame, model: Grades) -> DataFrame:
    """Each document's grades: doc_id, expected_grade, and at_least (probability of grade 1, 2, ... or better).

    Whole texts count; a very long one is read in parts, weighted by length.  A
    null text counts as empty.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            total, size = np.zeros(len(texts)), np.zeros(len(texts))
            for rows, parts in in_parts(texts):
                lengths = np.array([len(p) + 1 for p in parts])
                np.add.at(total, rows, sent.value.positions(parts) * lengths)
                np.add.at(size, rows, lengths)
            chances = sent.value.at_least(total / np.maximum(size, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chances.sum(1)), pa.array(list(chances), pa.list_(pa.float64()))],
                ["doc_id", "expected_grade", "at_least"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, expected_grade double, at_least array<double>")
