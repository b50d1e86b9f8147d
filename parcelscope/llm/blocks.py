"""Texts in blocks of bounded size, each given just the entries of a large table that it needs.

A join of every word with a table of all words shuffles a row per word, and a
broadcast needs a table of bounded size.  Here a task cuts its texts into blocks
and lists each block's distinct keys; the keys are joined with the table, and the
entries found go to the block's texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import stored

BLOCK_BYTES = 8_000_000


def in_blocks(
    texts: DataFrame, list_keys: Callable[[pa.RecordBatch], dict[str, pa.Array]], keys: str, block_bytes: int = BLOCK_BYTES,
    keep: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """The texts with their ``block``, and the keys of each block.

    ``texts`` has ``text`` as binary, never null.  ``list_keys`` gives a block's
    keys as columns of the schema ``keys``.  Both are stored together, so that a
    repeated task cannot number blocks anew.  A text above ``block_bytes`` is a
    block of its own.  Without ``keep`` the first table is empty, for callers whose
    keys hold all that they need of the texts.
    """
    columns = texts.columns
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
            starts = np.flatnonzero(np.diff(ends // block_bytes, prepend=-1)) if len(ends) else []
            for start, end in zip(starts, [*starts[1:], len(ends)]):
                part = batch.slice(start, end - start)
                if keep:
                    yield _filled(schema, {"block": pa.repeat(block, len(part)), **dict(zip(columns, part.columns))})
                found = list_keys(part)
                yield _filled(schema, {"block": pa.repeat(block, len(next(iter(found.values())))), **found})
                block += 1

    spark = texts.sparkSession
    layout = f"block bigint, {own}, {keys}"
    schema = spark.createDataFrame([], layout).toArrow().schema
    told = stored(texts.mapInArrow(cut, layout), "blocks", "zstd")
    names = [f for f in told.columns if f not in ("block", *columns)]
    # The new name lets a caller group both by block and bring them together.
    asked = told.where("text IS NULL").select(F.col("block").alias("block"), *names)
    return told.where("text IS NOT NULL").select("block", *columns), asked


def _filled(schema: pa.Schema, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """A batch of ``schema`` in which columns not given are null."""
    rows = len(columns["block"])
    return pa.RecordBatch.from_arrays(
        [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema
    )
