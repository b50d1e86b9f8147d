"""Toxicity scores from a subsequence string-kernel support vector machine.

Two words are alike if they share runs of three to six letters, also with another
letter in between (which counts less).  So ``idioot`` stays close to an insult seen
in training, and so do new endings of a known stem.  Signs within a word are
ignored, repeated letters count once, and single letters in a row are one word.
A word that looks somewhat like an insult is judged again without each of its
letters, in case one was put in.

A document is toxic if one of its words is, but labels are on documents.
Training therefore alternates between picking the worst word of each toxic
document and fitting the machine to tell these from words of clean documents.
The machine works on kernel values with landmark words (Nyström).  As the kernel
is a product of counts of such runs, the fitted machine is the same as one weight
for each run, and scoring a text is a sum of weights for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.long_texts import FEW_CHARS, in_parts

# Places of a run's letters after its first; one letter may be skipped.  A skip has the weight DECAY.
DECAY = 0.9
RUNS = [
    [k for k in range(1, size + (skip > 0)) if k != skip]
    for size, skips in ((3, (0, 1, 2)), (4, (0, 1, 2, 3)), (5, (0, 1, 2, 3, 4)), (6, (0,)))
    for skip in skips
]
BUCKET_BITS = 20
# Words with at least this score are judged again without each of their letters, and must then reach the second.
DOUBTFUL, CERTAIN = 0.05, 0.9
# Longer words are no insults with a letter put in.
LONGEST_WORD = 30
# Odd numbers that spread letters over the buckets, one for each place of a run, and one to finish.
MULTIPLIERS = np.array([73856093, 19349663, 83492791, 49979693, 67867979, 86028121], np.uint32)
SPREAD = np.uint32(2654435761)


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points with a space before each text, and where each text begins.

    Disguises are undone: ASCII punctuation and symbols are left out, a letter
    repeated at once stands once, and single letters with spaces between are joined.
    """
    joined = " " + " ".join([t.lower() for t in texts])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[codes < 32] = 32
    sizes = np.array([len(t.lower()) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    sign = (codes < 127) & (codes != 32) & ~((codes >= 48) & (codes < 58)) & ~((codes >= 97) & (codes < 123))
    codes, begins = _without(codes, begins, sign)
    again = np.append(False, (codes[1:] == codes[:-1]) & (codes[1:] != 32))
    codes, begins = _without(codes, begins, again)
    spaces = np.flatnonzero(codes == 32)
    single = np.diff(np.append(spaces, len(codes))) == 2
    between = np.zeros(len(codes), bool)
    between[spaces[1:][single[1:] & single[:-1]]] = True
    between[begins] = False
    return _without(codes, begins, between)


def _without(codes: np.ndarray, begins: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points that stay, and where the texts then begin."""
    return codes[~gone], begins - np.cumsum(gone)[begins]


def _words(text: str) -> tuple[np.ndarray, list[str]]:
    """A text's code points and the words in them."""
    codes, _ = _codes([text])
    return codes, codes.tobytes().decode("utf-32-le", "surrogatepass").split(" ")[1:]


def _runs(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.float32]]:
    """For each kind of run: whether it lies inside one word (its leading space included), its bucket, its weight."""
    spread = [codes * m for m in MULTIPLIERS]
    for places in RUNS:
        count = len(codes) - places[-1]
        if count > 0:
            bucket = spread[0][:count].copy()
            for k, place in enumerate(places, 1):
                bucket ^= spread[k][place : place + count]
            bucket *= SPREAD
            bucket >>= np.uint32(32 - BUCKET_BITS)
            yield word[:count] == word[places[-1] :], bucket, np.float32(DECAY ** (places[-1] - len(places)))


@dataclass
class ToxicWords:
    """One weight for each bucket of runs, and the scale that turns a document's worst word into a score."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The machine's value of each word (zero for empty ones), and where the words begin."""
        space = codes == 32
        starts = np.flatnonzero(space)
        word = np.cumsum(space, dtype=np.int32)
        value, norm = np.zeros(len(codes), np.float32), np.zeros(len(codes), np.float32)
        for inside, bucket, weight in _runs(codes, word):
            value[: len(bucket)] += self.weights[bucket] * (inside * weight)
            norm[: len(bucket)] += inside * (weight * weight)
        total, norm = np.add.reduceat(value, starts), np.add.reduceat(norm, starts)
        return total / np.sqrt(np.maximum(norm, 1e-9)), starts

    def worst(self, texts: list[str]) -> np.ndarray:
        """The largest word value in each text."""
        codes, begins = _codes(texts)
        values, starts = self.word_scores(codes)
        if self.slope > 0:
            low, high = ((np.log(p / (1 - p)) - self.offset) / self.slope for p in (DOUBTFUL, CERTAIN))
            doubtful = np.flatnonzero((values >= low) & (values < -self.offset / self.slope))
            values[doubtful] = np.maximum(values[doubtful], self._without_a_letter(codes, starts, doubtful, high))
        return np.maximum.reduceat(values, np.searchsorted(starts, begins))

    def _without_a_letter(self, codes: np.ndarray, starts: np.ndarray, words: np.ndarray, least: float) -> np.ndarray:
        """The largest value that each of ``words`` has with one inner letter left out, if it is at least ``least``."""
        found = np.full(len(words), -np.inf, np.float32)
        ends = np.append(starts[1:], len(codes))
        sizes = (ends - starts)[words]
        for size in np.unique(sizes[(sizes > 5) & (sizes <= LONGEST_WORD)]).tolist():
            own = np.flatnonzero(sizes == size)
            letters = codes[starts[words[own], None] + np.arange(size)]
            for gone in range(2, size - 1):
                values, _ = self.word_scores(np.delete(letters, gone, axis=1).ravel())
                found[own] = np.maximum(found[own], np.where(values >= least, values, -np.inf))
        return found

    def scores(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _profiles(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of runs in words: (word number, bucket, value scaled to the word's length), entry by entry."""
    codes, begins = _codes(words)
    word = np.cumsum(codes == 32)
    rows, buckets, values = [], [], []
    for inside, bucket, weight in _runs(codes, word):
        at = np.flatnonzero(inside)
        rows.append(word[at] - 1)
        buckets.append(bucket[at])
        values.append(np.full(len(at), weight, np.float32))
    row, bucket, value = np.concatenate(rows), np.concatenate(buckets).astype(np.int64), np.concatenate(values)
    norm = np.sqrt(np.bincount(row, value * value, len(words)))
    return row, bucket, value / norm[row]


def _support_vectors(words: list[str], toxic: np.ndarray, landmarks: list[str], steps: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine on kernel values with the landmarks (squared hinge loss)."""
    row, bucket, value = _profiles(landmarks)
    used, column = np.unique(bucket, return_inverse=True)
    marks = np.zeros((len(landmarks), len(used)), np.float32)
    np.add.at(marks, (row, column), value)
    size, turn = np.linalg.eigh(marks @ marks.T)
    kept = size > 1e-6 * size[-1]
    whiten = turn[:, kept] / np.sqrt(size[kept])

    kernel = []
    for at in range(0, len(words), 500):
        row, bucket, value = _profiles(words[at : at + 500])
        found = np.minimum(np.searchsorted(used, bucket), len(used) - 1)
        known = used[found] == bucket
        profiles = np.zeros((min(500, len(words) - at), len(used)), np.float32)
        np.add.at(profiles, (row[known], found[known]), value[known])
        kernel.append(profiles @ marks.T)
    inputs = np.column_stack([np.concatenate(kernel) @ whiten, np.ones(len(words))])

    sign = np.where(toxic, 1.0, -1.0)
    importance = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    ridge = 1e-4
    rate = 1 / (2 * np.linalg.norm(inputs * np.sqrt(importance)[:, None], 2) ** 2 + ridge)
    weights = ahead = np.zeros(inputs.shape[1])
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (inputs @ ahead))
        new = ahead - rate * (ridge * ahead - 2 * inputs.T @ (importance * sign * short))
        ahead, weights = new + step / (step + 3) * (new - weights), new
    by_bucket = np.zeros(1 << BUCKET_BITS, np.float32)
    by_bucket[used] = marks.T @ whiten @ weights[:-1]
    return by_bucket


def _scale(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the documents' worst words, both classes weighing the same."""
    importance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    inputs = np.column_stack([worst, np.ones(len(worst))])
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        slope = inputs.T @ (importance * (p - toxic)) + 1e-3 * at * [1, 0]
        bend = (inputs * (importance * p * (1 - p))[:, None]).T @ inputs + np.diag([1e-3, 1e-9])
        at = at - np.linalg.solve(bend, slope)
    return float(at[0]), float(at[1])


def fit(texts: list[str], toxic: list[bool], landmarks: int = 300, rounds: int = 4, seed: int = 5) -> ToxicWords:
    """Train on labelled texts.  Without texts of both kinds, every score is 0 (or 1 if all are toxic)."""
    labels = np.array(toxic, bool)
    if not labels.any() or labels.all():
        return ToxicWords(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, 30.0 if len(labels) and labels.all() else -30.0)
    rng = np.random.default_rng(seed)
    told = [_words(t) for t in texts]
    clean_words = set().union(*[words for (_, words), label in zip(told, labels) if not label])

    # To begin with, a run weighs as much as it is more common in toxic documents; one document is no evidence.
    seen = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for (codes, _), label in zip(told, labels):
        word = np.cumsum(codes == 32)
        seen[int(label), np.concatenate([b[inside] for inside, b, _ in _runs(codes, word)] or [[]]).astype(np.int64)] += 1
    clean, bad = seen / [[(~labels).sum()], [labels.sum()]] + 0.5 / len(labels)
    weights = np.where(seen[1] > 1, np.log(bad / clean), 0).astype(np.float32)
    for _ in range(rounds):
        witnesses: set[str] = set()
        others: dict[str, float] = {}
        for (codes, words), label in zip(told, labels):
            values = ToxicWords(weights).word_scores(codes)[0]
            order = np.argsort(-values)
            if label:
                witnesses.update([w for w in (words[i] for i in order[:20].tolist()) if w and w not in clean_words][:1])
            else:
                others.update((words[i], values[i]) for i in (*order[:3].tolist(), int(rng.integers(len(words)))) if words[i])
        if not witnesses or not others:
            break
        toxic_words, hard = sorted(witnesses), sorted(others, key=lambda w: (-others[w], w))
        marks = [*rng.permutation(toxic_words)[: landmarks // 2].tolist(), *hard[: landmarks // 2]]
        chosen = [*toxic_words, *hard]
        weights = _support_vectors(chosen, np.arange(len(chosen)) < len(toxic_words), marks)
    model = ToxicWords(weights, 0.0)
    model.slope, model.offset = _scale(model.worst(texts), labels)
    return model


def fit_on(documents: DataFrame, labels: DataFrame, each: int = 600, max_chars: int = 20_000) -> ToxicWords:
    """Train on labelled documents: at most ``each`` toxic and twice as many clean ones, chosen by hash.

    ``labels`` has doc_id and toxic (1 or 0; others are ignored).  Texts above
    ``max_chars`` characters are left out of training, so the sample's size is bounded.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [marked.where(F.col("toxic") == label).orderBy(*order).limit(most) for label, most in ((1, each), (0, 2 * each))]
    # The chosen ids are few, so texts are looked up without moving the documents.
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    rows = sorted(texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").distinct().collect())
    return fit([r.text for r in rows], [r.toxic == 1 for r in rows])


def with_toxicity(documents: DataFrame, model: ToxicWords, column: str = "score") -> DataFrame:
    """Add ``column`` (0 to 1) for the whole text, in place of any such column; a null text counts as empty."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop(column)
    names = [*documents.columns, column]
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst = np.full(batch.num_rows, -np.inf, np.float32)
            for rows, parts in in_parts((text.as_py() or "" for text in batch.column(at)), together=FEW_CHARS):
                np.maximum.at(worst, rows, sent.value.worst(parts))
            columns = [*batch.columns, pa.array(sent.value.scores(worst).astype(np.float64))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.mapInArrow(run, documents.withColumn(column, F.lit(0.0)).schema)
