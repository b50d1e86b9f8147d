"""Streaming deduplication of scans: the newest batch's copy of each scan wins.

Unlike ``dropDuplicates``, which keeps the first copy seen, this keeps per
(parcel, status, event time) the greatest (batch, office, courier), so a later
re-landing with a larger batch id replaces an earlier copy.  A micro-batch compares
only its own copies; those of different micro-batches meet when the table is read, so
the stream keeps no state that grows with all scans ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from parcelscope.operators.latest import latest_by
from parcelscope.operators.typed import type_scans
from parcelscope.sources.lake import SCAN_SCHEMA
from parcelscope.streaming.changelog import append_batches, current_rows, store_base

KEYS = ("parcel_id", "status", "event_ms")
NEWEST_COPY = ("ingest_id", "office", "courier", "day")
DEDUP_SCHEMA = StructType(
    [
        StructField("parcel_id", StringType()),
        StructField("status", IntegerType()),
        StructField("event_ms", LongType()),
        StructField("office", StringType()),
        StructField("courier", StringType()),
        StructField("ingest_id", LongType()),
        StructField("day", DateType()),
    ]
)


def start_scan_dedup(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the dedup stream over landing files under ``source`` (drains what is there)."""
    reader = spark.readStream.schema(SCAN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scans = type_scans(reader.parquet(source))
    return (
        scans.select(*DEDUP_SCHEMA.names).writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_batches(sink, lambda batch: latest_by(batch, KEYS, NEWEST_COPY)))
        .trigger(availableNow=True)
        .start()
    )


def read_scan_dedup(spark: SparkSession, sink: str) -> DataFrame:
    """The deduplicated scans as of the last finished micro-batch."""
    return current_rows(spark, sink, KEYS, DEDUP_SCHEMA, order=NEWEST_COPY)


def store_scan_dedup_base(spark: SparkSession, sink: str) -> None:
    """Store the scans deduplicated so far, so that later reads skip the batches they came from."""
    store_base(spark, sink, KEYS, DEDUP_SCHEMA, NEWEST_COPY)
