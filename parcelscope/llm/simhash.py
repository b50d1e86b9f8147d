"""Near-duplicate groups of texts by SimHash fingerprints.

A text's fingerprint has bit i set if more than half of its word shingles'
hashes have it set.  Fingerprints that differ in few bits are linked, and linked
texts form groups.  Copies share a fingerprint, so only distinct fingerprints are
compared, in the leaves of vantage-point trees (see ``vantage_forest``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelscope.llm.components import connected_components
from parcelscope.llm.storage import stored
from parcelscope.llm.vantage_forest import grow_forest, link_leaf

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text, with A-Z read as a-z; 0 without words."""
    raw = np.frombuffer(text.lower(), np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    starts = ~space
    starts[1:] &= space[:-1]
    keep = ~space
    keep[:-1] |= starts[1:]
    first = int(starts.argmax()) if len(raw) else 0
    keep[:first] = False
    flat = np.where(space, np.uint8(32), raw)[keep]
    if not len(flat):
        return 0
    gaps = np.flatnonzero(flat == 32)
    begin, end = np.append(0, gaps + 1), np.append(gaps, len(flat))
    shingles = max(1, len(begin) - shingle_words + 1)
    begin, end = begin[:shingles], end[-shingles:]
    flat = flat.tobytes()
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, BLOCK):
        spans = zip(begin[at : at + BLOCK].tolist(), end[at : at + BLOCK].tolist())
        hashes = np.fromiter((xxh64_intdigest(flat[i:j], SEED) for i, j in spans), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0])


def with_fingerprints(texts: DataFrame, text: str, shingle_words: int) -> DataFrame:
    """Replace column ``text`` by ``fingerprint`` (bigint); null texts count as empty."""
    kept = [f for f in texts.schema.fields if f.name != text]
    schema = texts.select(*[f.name for f in kept]).withColumn("fingerprint", F.lit(0).cast("bigint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            prints = [fingerprint(t or b"", shingle_words) for t in batch.column(at).cast(pa.binary()).to_pylist()]
            columns = [batch.column(i) for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(prints, pa.int64())], names=schema.names)

    return texts.select(*[f.name for f in kept], text).mapInArrow(run, schema)


def close_links(prints: DataFrame, max_bits: int, leaf_size: int = 2000, sample_size: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Vantage points come from a sample of about ``sample_size`` fingerprints,
    chosen by hash; every fingerprint is placed in the trees and compared.
    """
    spark = prints.sparkSession
    distinct = prints.select("fingerprint").distinct()
    total = distinct.count()
    chosen = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < 1_000_000 * sample_size / max(total, 1))
    sample = np.sort(np.array([r[0] for r in chosen.collect()], np.int64)).view(np.uint64)
    forest = spark.sparkContext.broadcast(grow_forest(sample, total, leaf_size, max_bits))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for number, tree in enumerate(forest.value):
                row, leaf, home = tree.visits(values.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * len(forest.value) + number), pa.array(values[row]), pa.array(home)],
                    names=["leaf", "fingerprint", "home"],
                )

    def compare(leaf: pa.Table) -> pa.Table:
        a, b = link_leaf(
            leaf["fingerprint"].to_numpy().view(np.uint64), leaf["home"].to_numpy(zero_copy_only=False), max_bits
        )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    placed = distinct.mapInArrow(place, "leaf bigint, fingerprint bigint, home boolean")
    return placed.groupBy("leaf").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct fingerprint's group: the smallest fingerprint it is linked to, itself included."""
    groups = connected_components(close_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    return prints.select("fingerprint").distinct().join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("group")
    )


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    prints = stored(with_fingerprints(texts, "text", shingle_words), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = firsts.join(near_duplicate_groups(prints, max_bits), "fingerprint")
    components = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(components, "group").drop("first"), "fingerprint")


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    Takes columns ``doc_id`` and ``text``; others are ignored.  Returns one row
    for each input row: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id in the group (null if the whole group has none).  Texts
    without words, nulls included, have fingerprint zero and form a group like
    any other.
    """
    return _grouped(documents, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Keep one document of each near-duplicate group, whole and with all its columns.

    The smallest doc_id stays (one without an id only if the whole group has
    none), then the smallest text hash; of rows alike in both, any one.
    """
    found = _grouped(documents, shingle_words, max_bits).groupBy("group", "doc_id", "text_key").count()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "count")).alias("kept")
    kept = stored(found.groupBy("group").agg(first).select("kept.doc_id", "kept.text_key", "kept.count"), "kept")
    keyed = documents.withColumn("text_key__", F.xxhash64("text"))

    def rows_of(keys: DataFrame) -> DataFrame:
        same = keyed["doc_id"].eqNullSafe(keys["doc_id"]) & (keyed["text_key__"] == keys["text_key"])
        return keyed.join(keys, same, "left_semi")

    repeated = rows_of(kept.where("count > 1")).dropDuplicates(["doc_id", "text_key__"])
    return rows_of(kept.where("count = 1")).unionByName(repeated).drop("text_key__")
