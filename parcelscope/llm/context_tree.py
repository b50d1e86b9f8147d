"""Language-model scores by context-tree weighting over bytes.

Each byte is told bit by bit, and each bit is predicted from the bytes before it.
Every context, from none to the longest, has a Krichevsky-Trofimov estimate, and
the contexts of all lengths are mixed with the weights that their success on the
training texts earned.  The score is the log10 probability of a text; divided by
its bytes it is a code length.

The tree is a set of tables, one for each context length: a node's key is the
context's bytes (nearest lowest) above the bits told so far.  The longest contexts,
by far the most, stay in bytes and are split into bits only inside tasks, which
hold all contexts that share all but their last byte.  Texts then meet just the
predictions that they need, block by block.  What moves between blocks and these
tasks is arrays, one for each block and share of the keys, not a row for each key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, pi
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.blocks import in_blocks
from parcelscope.llm.storage import stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
END = b"\n"
# More words and contexts recur within a large block; the texts in it are worked through in slices.
BLOCK_BYTES = 32_000_000
# The keys that so much text may hold go to one task together.
SHARE_BYTES = 4_000_000
LOG_PI, HALF_LOG_TWO_PI = log(pi), 0.5 * log(2 * pi)


def spelled(text: bytes) -> bytes:
    """The words in lower case with one space between them, then an end that no word contains."""
    return b" ".join(text.translate(LOWER).split()) + END


def contexts(texts: list[bytes], depth: int) -> np.ndarray:
    """Each byte (lowest) with the ``depth`` bytes before it, nearest lowest; zeros stand before a text."""
    told = np.frombuffer(b"".join(bytes(depth) + text for text in texts), np.uint8)
    keys = np.zeros(len(told) - depth, np.int64)
    for back in range(depth, -1, -1):
        keys = keys << 8 | told[depth - back : len(told) - back]
    sizes = np.array([len(text) for text in texts])
    starts = np.cumsum(sizes + depth) - sizes
    is_text = np.ones(len(told), bool)
    is_text[starts[:, None] - np.arange(1, depth + 1)] = False
    return keys[is_text[depth:]]


def slices(texts: list[bytes], limit: int = 4_000_000) -> Iterator[list[bytes]]:
    """The texts in runs of about ``limit`` bytes; a longer text is a run of its own."""
    runs = np.cumsum([len(text) for text in texts]) // limit
    starts = np.flatnonzero(np.diff(runs, prepend=-1)).tolist()
    return (texts[start:end] for start, end in zip(starts, [*starts[1:], len(texts)]))


def summed(keys: np.ndarray, *numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys with the sums of their numbers."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[new], *[np.add.reduceat(x[order], new) if len(new) else x for x in numbers]


def packed(numbers: np.ndarray) -> bytes:
    """The first bytes of all 64-bit numbers, then the second and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _runs(shares: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each share that occurs: the places where it does, in order, and the share."""
    order = np.argsort(shares, kind="stable")
    starts = np.flatnonzero(np.diff(shares[order], prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(order)]):
        yield order[start:end], int(shares[order[start]])


def log_gamma(z, log):
    """The natural logarithm of the gamma function for ``z`` above zero (a column or an array)."""
    steps, far = z, z + 8
    for i in range(1, 8):
        steps = steps * (z + i)
    series = 1 / (12 * far) - 1 / (360 * far * far * far) + 1 / (1260 * far * far * far * far * far)
    return (far - 0.5) * log(far) - far + HALF_LOG_TWO_PI + series - log(steps)


def estimate(zeros, ones, log):
    """The log probability that a Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5, log) + log_gamma(ones + 0.5, log) - log_gamma(zeros + ones + 1.0, log) - LOG_PI


def _bits(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each context and each of its byte's eight bits: the node before the bit, and the bit."""
    byte, steps = (seen & 255)[:, None], np.arange(8)
    return seen[:, None] - byte + (byte + 256 >> steps + 1), byte >> steps & 1


def _longest(seen: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nodes of the longest contexts with their zeros and ones."""
    nodes, bits = _bits(seen)
    times = np.repeat(times, 8)
    return summed(nodes.ravel(), times * (1 - bits.ravel()), times * bits.ravel())


def _share(context, shares: int):
    """Where a context goes (a column or an array): its farthest byte, cut off before, and the byte told do not matter."""
    return context % 1_000_003 % shares


def predictions(asked: DataFrame, depth: int, shares: int) -> DataFrame:
    """The log10 chance of each byte in its context of one byte or more, for each block that asks.

    ``asked`` has ``block``, ``share`` (as ``_share`` tells it), and packed: ``keys``, the
    block's contexts (as ``contexts`` makes them), and ``n``, how often its training
    texts hold each.  Contexts with n = 0 get predictions too: they change no other.
    Returns block, keys and values.
    """
    shared = (1 << 8 * depth) - 1

    def counted(part: pa.Table) -> tuple[np.ndarray, ...]:
        return summed(*[np.concatenate([unpacked(data) for data in part[name].to_pylist()]) for name in ("keys", "n")])

    def fold(part: pa.Table) -> pa.Table:
        nodes, zeros, ones = _longest(*counted(part))
        node, zeros, ones, below = summed(nodes & shared, zeros, ones, estimate(zeros, ones, np.log))
        return pa.table({"node": node, "zeros": zeros, "ones": ones, "below": below})

    nodes = asked.groupBy("share").applyInArrow(fold, "node bigint, zeros bigint, ones bigint, below double")
    levels = []
    for length in range(depth - 1, -1, -1):
        # Half the weight is the node's own estimate, half is its longer contexts'.
        nodes = stored(nodes.withColumn("own", estimate(F.col("zeros"), F.col("ones"), F.log)), "contexts")
        levels.append(nodes)
        weighted = F.greatest("own", "below") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("below")))) - log(2)
        nodes = nodes.groupBy(F.col("node").bitwiseAND((1 << 8 * length) - 1).alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum(weighted).alias("below")
        )

    one = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    share = 1 / (1 + F.exp(F.col("below") - F.col("own")))
    mixed = levels[-1].select("node", (share * one).alias("chance"), (1 - share).alias("left"))
    for length, level in enumerate(reversed(levels[:-1]), 1):
        above = mixed.select(F.col("node").alias("shorter"), F.col("chance").alias("so_far"), F.col("left").alias("open"))
        shorter = F.col("node").bitwiseAND((1 << 8 * length) - 1)
        mixed = level.withColumn("shorter", shorter).join(above, "shorter").select(
            "node", (F.col("so_far") + F.col("open") * share * one).alias("chance"), (F.col("open") * (1 - share)).alias("left")
        )

    def finish(part: pa.Table, above: pa.Table) -> pa.Table:
        seen, times = counted(part)
        nodes, zeros, ones = _longest(seen, times)
        places = pd.Index(above["node"].to_numpy()).get_indexer(nodes & shared)
        chance = above["chance"].to_numpy()[places] + above["left"].to_numpy()[places] * (ones + 0.5) / (zeros + ones + 1)
        told, bits = _bits(seen)
        found = chance[np.searchsorted(nodes, told)]
        log_chances = np.log10(np.where(bits == 1, found, 1 - found)).sum(1)
        values = [packed(log_chances[np.searchsorted(seen, unpacked(keys))]) for keys in part["keys"].to_pylist()]
        return pa.table({"block": part["block"], "keys": part["keys"], "values": pa.array(values, pa.binary())})

    mixed = mixed.withColumn("share", _share(F.shiftright("node", 8), shares).cast("int"))
    return asked.groupBy("share").cogroup(mixed.groupBy("share")).applyInArrow(
        finish, "block bigint, keys binary, values binary"
    )


def word_counts(asked: DataFrame) -> DataFrame:
    """How often all training texts hold the words of each block that asks.

    ``asked`` has ``block``, ``share``, ``words`` (with spaces between) and ``n``, packed:
    how often the block's training texts hold each.  Returns block, words (just those that
    training texts hold) and values; total and distinct add up to all words and all different ones.
    """

    def count(part: pa.Table) -> pa.Table:
        lists = [words.split(b" ") for words in part["words"].to_pylist()]
        times: Counter[bytes] = Counter()
        for words, own in zip(lists, part["n"].to_pylist()):
            for word, n in zip(words, unpacked(own).tolist()):
                if n:
                    times[word] += n
        known = [[word for word in words if word in times] for words in lists]
        rest = [0] * (len(lists) - 1)
        return pa.table({
            "block": part["block"], "words": pa.array([b" ".join(words) for words in known], pa.binary()),
            "values": pa.array([packed(np.array([times[word] for word in words], np.int64)) for words in known], pa.binary()),
            "total": [times.total(), *rest], "distinct": [len(times), *rest],
        })

    return asked.groupBy("share").applyInArrow(count, "block bigint, words binary, values binary, total bigint, distinct bigint")


def with_scores(documents: DataFrame, learns: Column, depth: int = 5) -> DataFrame:
    """Log10 probabilities of whole texts under a model of the texts where ``learns`` holds.

    ``documents`` has doc_id and text.  Words are compared in lower case (A-Z
    only) and white space counts as one space; a null text is an empty one, which
    holds just its end.  Repeated rows are scored and learned from each time.
    Returns doc_id, n_tokens (words and the end), n_known (tokens that the
    training texts hold), train_tokens, base_score (by word counts, one added to
    each), score, and bits_per_byte, the code length.  Without training texts
    every bit has the chance one half.  ``depth`` is 1 to 6 bytes.
    """
    texts = documents.select(
        "doc_id", F.coalesce(learns, F.lit(False)).alias("learns"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = size // SHARE_BYTES + 1
    shared = (1 << 8 * depth) - 1

    def list_keys(block: pa.RecordBatch) -> dict[str, pa.Array]:
        known: Counter[bytes] = Counter()
        new: set[bytes] = set()
        spelled_out = [spelled(text) for text in block["text"].to_pylist()]
        parts = [(np.zeros(0, np.int64),) * 2]
        for learn in (True, False):
            chosen = [text for text, own in zip(spelled_out, block["learns"].to_pylist()) if own == learn]
            for texts in slices(chosen):
                for text in texts:
                    known.update(text.split()) if learn else new.update(text.split())
                seen = contexts(texts, depth)
                seen.sort()
                starts = np.flatnonzero(np.diff(seen, prepend=-1))
                parts.append((seen[starts], np.diff(starts, append=len(seen)) * learn))
            if learn:
                known[END] = len(chosen)
        words = [*known, *(new - known.keys())]
        times = np.zeros(len(words), np.int64)
        times[: len(known)] = list(known.values())
        # An end closes each text, so they need no other mark between them.
        rows = [(block["doc_id"].to_pylist(), pa.compress(b"".join(spelled_out), "zstd", asbytes=True), None, None, None, None)]
        for chosen, share in _runs(np.array([crc32(word) % shares for word in words])):
            rows.append((None, None, share, b" ".join([words[i] for i in chosen.tolist()]), None, packed(times[chosen])))
        seen, times = summed(*[np.concatenate(x) for x in zip(*parts)])
        for chosen, share in _runs(_share((seen & shared) >> 8, shares)):
            rows.append((None, None, share, None, packed(seen[chosen]), packed(times[chosen])))
        kinds = (pa.list_(block["doc_id"].type), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        names = ("doc_ids", "texts", "share", "words", "keys", "n")
        return {name: pa.array(x, of) for name, x, of in zip(names, zip(*rows), kinds)}

    kind = documents.schema["doc_id"].dataType.simpleString()
    asked = in_blocks(
        texts, list_keys, f"doc_ids array<{kind}>, texts binary, share int, words binary, keys binary, n binary", BLOCK_BYTES, keep=False
    )[1]
    words = stored(word_counts(asked.where("words IS NOT NULL").select("block", "share", "words", "n")), "words", "zstd")
    total, distinct = words.agg(*[F.coalesce(F.sum(name), F.lit(0)) for name in ("total", "distinct")]).first()
    chances = predictions(asked.where("keys IS NOT NULL").select("block", "share", "keys", "n"), depth, shares)
    found = asked.where("texts IS NOT NULL").select("block", "doc_ids", "texts").unionByName(
        words.select("block", "words", "values").unionByName(chances, allowMissingColumns=True), allowMissingColumns=True
    )

    def score(entries: pa.Table) -> pa.Table:
        known: dict[bytes, int] = {}
        keys, chances = [], []
        columns = [entries[name].to_pylist() for name in ("doc_ids", "texts", "words", "keys", "values")]
        for ids, texts, words, contexts_of, values in zip(*columns):
            if texts is not None:
                doc_ids = pa.array(ids, entries["doc_ids"].type.value_type)
                spelled_out = pa.CompressedInputStream(pa.BufferReader(texts), "zstd").read().splitlines(keepends=True)
            elif words is not None:
                known.update(zip(words.split(b" "), unpacked(values).tolist()))
            else:
                keys.append(unpacked(contexts_of))
                chances.append(unpacked(values, np.float64))
        places, chances = pd.Index(np.concatenate(keys)), np.concatenate(chances)
        lengths = np.array([len(text) for text in spelled_out])
        scores, rows = [], []
        for texts in slices(spelled_out, 1_000_000):
            ends = np.cumsum([len(text) for text in texts])
            scores.append(np.add.reduceat(chances[places.get_indexer(contexts(texts, depth))], [0, *ends[:-1]]))
        scores = np.concatenate(scores)
        for text in spelled_out:
            counts = np.array([known.get(word, 0) for word in (*text.split(), END)])
            rows.append((len(counts), np.count_nonzero(counts), np.log10((counts + 1) / (total + distinct + 1)).sum()))
        sizes, n_known, base = zip(*rows)
        return pa.table({
            "doc_id": doc_ids, "n_tokens": sizes, "n_known": n_known, "train_tokens": np.full(len(sizes), total),
            "base_score": base, "score": scores, "bits_per_byte": -scores / np.log10(2) / lengths,
        })

    return found.groupBy("block").applyInArrow(
        score, f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double"
    )
