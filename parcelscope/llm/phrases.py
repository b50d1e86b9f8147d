"""Fixed phrases of each language: word sequences that occur together more than chance has it.

Words that occur often get numbers; all others, like punctuation, break a text.
Sequences of two words, then of three and so on, are counted in quotient filters:
each batch of texts makes one, and equal parts of all filters merge.  A sequence
is counted only if its beginning and end (all but one word) may be frequent
themselves.  A fixed table of bits tells that: it may let through too many, never
too few, so the counts of frequent phrases are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm import quotient_filter
from parcelscope.llm.blocks import in_blocks
from parcelscope.llm.storage import stored

# A-Z in lower case, and every mark or line end that separates pieces as a full stop.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
PART_WORDS = 2_000_000
TABLE_BITS = 26


def words_and_breaks(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with ``b"."`` between its pieces."""
    return text.translate(PLAIN).replace(b".", b" . ").split()


def _numbered(words: DataFrame, buckets: int = 1024) -> DataFrame:
    """Add ``id``: 1, 2, 3 and so on, without sorting all words in one task."""
    bucket = F.pmod(F.xxhash64("of", "word"), F.lit(buckets))
    sizes = {r.bucket: r["count"] for r in words.groupBy(bucket.alias("bucket")).count().collect()}
    before = np.cumsum([0, *[sizes.get(i, 0) for i in range(buckets - 1)]]).tolist()
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("of", "word"))
    start = F.get(F.array(*[F.lit(x).cast("bigint") for x in before]), F.col("bucket"))
    return words.withColumn("bucket", bucket).withColumn("id", start + place).drop("bucket")


def encoded(documents: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The texts as numbers of frequent words, those words, and the number of all words of each language."""
    texts = documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )

    def list_words(block: pa.RecordBatch) -> dict[str, pa.Array]:
        counts: dict[str, Counter[bytes]] = {}
        for lang, text in zip(block["lang"].to_pylist(), block["text"].to_pylist()):
            counts.setdefault(lang, Counter()).update(words_and_breaks(text))
        rows = [(lang, word, n) for lang, found in counts.items() for word, n in found.items() if word != b"."]
        of, words, times = zip(*rows) if rows else ((), (), ())
        return {"of": pa.array(of, pa.string()), "word": pa.array(words, pa.binary()), "n": pa.array(times, pa.int64())}

    blocks, asked = in_blocks(texts, list_words, "of string, word binary, n bigint")
    counted = stored(asked.groupBy("of", "word").agg(F.sum("n").alias("n")), "words")
    frequent = stored(_numbered(counted.where(F.col("n") >= min_count)), "words")
    known = asked.join(frequent.select("of", "word", "id"), ["of", "word"]).select("block", "of", "word", "id")

    def encode(block: pa.Table, entries: pa.Table) -> pa.Table:
        numbers: dict[str, dict[bytes, int]] = {}
        for lang, word, number in zip(*[entries[name].to_pylist() for name in ("of", "word", "id")]):
            numbers.setdefault(lang, {})[word] = number
        rows = []
        for lang, text in zip(block["lang"].to_pylist(), block["text"].to_pylist()):
            own = numbers.get(lang, {})
            rows.append(np.array([own.get(word, 0) for word in words_and_breaks(text)], np.int32))
        return pa.table({"words": pa.array(rows, pa.list_(pa.int32()))})

    numbered = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(encode, "words array<int>")
    return stored(numbered.where(F.size("words") > 1), "texts"), frequent, counted.groupBy("of").agg(F.sum("n").alias("n"))


def _places(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Where the table of bits tells of a sequence."""
    return ((high * np.uint64(0x9E3779B97F4A7C15) ^ low) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _table_of(frequent: DataFrame, layout: quotient_filter.Layout) -> np.ndarray:
    """The table of bits for frequent sequences: never more than ``2 ** TABLE_BITS`` bits, however many there are."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, layout.words)
            yield pa.RecordBatch.from_pydict({"place": _places(*layout.permute(list(rows.T)))})

    marked = frequent.select("words").mapInArrow(mark, "place bigint")
    cells = marked.groupBy(F.shiftright("place", 3).cast("int").alias("cell")).agg(
        F.expr("CAST(bit_or(shiftleft(1, CAST(place & 7 AS INT))) AS SHORT)").alias("bits")
    ).toArrow()
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table


def frequent_sequences(
    texts: DataFrame, known: DataFrame | None, length: int, word_bits: int, part_bits: int, min_count: int
) -> DataFrame:
    """Sequences of ``length`` words that occur ``min_count`` times or more: words and a.

    ``known`` holds the frequent sequences that are one word shorter (not needed for two words).
    """
    layout = quotient_filter.Layout(length, word_bits, part_bits)
    shorter = quotient_filter.Layout(length - 1, word_bits, part_bits)
    spark = texts.sparkSession
    table = spark.sparkContext.broadcast(None if known is None else _table_of(known, shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            # A zero after each text keeps sequences within it.
            words = np.insert(lists.flatten().to_numpy(zero_copy_only=False), ends, 0)
            places = [words[i : len(words) - length + 1 + i] for i in range(length)]
            at = np.flatnonzero(np.logical_and.reduce([p != 0 for p in places]))
            if table.value is not None and len(at):
                parts = _places(*shorter.permute([words[i : len(words) - length + 2 + i] for i in range(length - 1)]))
                may_be = table.value[parts >> 3] >> (parts & 7).astype(np.uint8) & 1
                at = at[(may_be[at] & may_be[at + 1]) > 0]
            if len(at):
                yield layout.write(*layout.counted(*layout.permute([p[at] for p in places])))

    def merge(part: pa.Table) -> pa.Table:
        high, low, counters = layout.merged(part.to_pylist())
        often = counters >= min_count
        found = np.column_stack(layout.restore(high[often], low[often])).astype(np.int32)
        return pa.table({"words": pa.array(list(found), pa.list_(pa.int32())), "a": counters[often]})

    filters = texts.mapInArrow(count, quotient_filter.SCHEMA)
    return stored(filters.groupBy("part").applyInArrow(merge, "words array<int>, a bigint"), "sequences")


def _whole(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def mine_phrases(documents: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, percent: int = 100) -> DataFrame:
    """The best phrases of two to ``max_words`` words in each language.

    ``documents`` has text and lang; a null text is empty, a null lang is ``und``.
    Texts are compared in lower case (A-Z only); phrases do not cross punctuation
    (``.,;:!?``) or line ends.  A phrase that occurs ``min_count`` times or more
    scores ``1000 * a * n / (l * r)``, rounded down: a counts the phrase, n all
    words, l and r the two parts at the cut that scores lowest.  A phrase within a
    longer one that has ``percent`` of its occurrences is left out.  Repeated rows
    count each time.  Returns lang, rank, phrase, a, l, r, n and score.  At most 33
    million words may be frequent; more raise an error.
    """
    texts, words, totals = encoded(documents, min_count)
    count, total = words.count(), totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    word_bits = count.bit_length()
    if word_bits > quotient_filter.MAX_WORD_BITS:
        raise ValueError(f"{count} words occur {min_count} times or more; phrases hold at most 33 million different ones")
    part_bits = (total // PART_WORDS).bit_length()
    found, known = [words.select(F.array(F.col("id").cast("int")).alias("words"), F.col("n").alias("a"))], None
    for length in range(2, max_words + 1):
        known = frequent_sequences(texts, known, length, word_bits, part_bits, min_count)
        found.append(known)
    counted = reduce(DataFrame.unionByName, found)
    longer = reduce(DataFrame.unionByName, found[2:], found[1])

    # Every contiguous part of two words or more; those that nearly always come within the longer phrase go.
    size = F.size("words")
    spans = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))"
    )
    covered = longer.where(size > 2).select(F.explode(spans).alias("words"), F.col("a").alias("within")).groupBy("words").agg(
        F.max("within").alias("within")
    )
    left = longer.join(covered, "words", "left").where(F.expr(f"within IS NULL OR 100 * within < {percent} * a"))

    cut = left.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.expr("slice(words, 1, k)").alias("first"), F.expr("slice(words, k + 1, size(words) - k)").alias("rest"),
        F.get("words", 0).cast("bigint").alias("id"),
    )
    scored = (
        cut.join(counted.select(F.col("words").alias("first"), F.col("a").alias("l")), "first")
        .join(counted.select(F.col("words").alias("rest"), F.col("a").alias("r")), "rest")
        .join(words.select("id", F.col("of").alias("lang")), "id")
        .join(totals.select(F.col("of").alias("lang"), "n"), "lang")
        .withColumn("above", _whole(_whole(F.col("a")) * _whole(F.col("n")) * 1000))
        .withColumn("score", F.expr("above div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))"))
    )
    lowest = scored.groupBy("words").agg(
        F.min(F.struct("score", "k", "lang", "a", "l", "r", "n")).alias("best")
    ).select("words", "best.*")
    spelled = lowest.select("words", F.posexplode("words").alias("place", "id")).join(
        words.select(F.col("id").cast("int").alias("id"), F.col("word").cast("string").alias("word")), "id"
    ).groupBy("words").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    phrase = F.array_join(F.transform("spelled", lambda x: x["word"]), " ")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    named = lowest.join(spelled, "words").withColumn("phrase", phrase)
    return named.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
