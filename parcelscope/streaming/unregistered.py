"""Parcels that travel without a waybill, found while their scans arrive.

Both tables are streams.  A scan waits in Spark's join state until a waybill of its
parcel comes or can no longer come in time; then it is reported.  Watermarks let
Spark forget scans and waybills that nothing can match any more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelscope.functions.times import MS_PER_DAY, MS_PER_HOUR, key_of, ms_of, ms_to_timestamp, utc_date_of_ms
from parcelscope.operators.typed import type_scans, type_waybills
from parcelscope.sources.lake import SCAN_SCHEMA, WAYBILL_SCHEMA

# Rows land on their day or up to a week later; older ones are ignored.
LATE_DAYS = 7
WATERMARK = f"{LATE_DAYS + 1} days"
# A waybill counts for this long after its entry.
WAYBILL_DAYS = 80
REPORT = "parcel_id string, status int, event_ms bigint, due_ms bigint"


def on_time(ms: Column) -> Column:
    """Whether a row landed on the day of its time or up to ``LATE_DAYS`` later."""
    return F.date_diff("day", utc_date_of_ms(ms)).between(0, LATE_DAYS)


def start_unregistered_parcels(
    spark: SparkSession, scans: str, waybills: str, sink: str, checkpoint: str, hours: int = 24
) -> StreamingQuery:
    """Start the stream over landing files (drains what is there; a restart goes on where it stopped).

    A scan is due ``hours`` after its time.  It is reported if no waybill of its
    parcel was entered between ``WAYBILL_DAYS`` before it and its due time.  Files
    must land in order of their day.
    """
    event, entered = F.col("event_ms"), F.col("entered_ms")
    scanned = type_scans(spark.readStream.schema(SCAN_SCHEMA).parquet(scans)).where(on_time(event)).select(
        "parcel_id", "status", "event_ms", ms_to_timestamp(event).alias("scanned_at")
    )
    # A waybill without an entry time counts from the start of its landing day.
    entered = F.coalesce(entered, F.unix_date("day").cast("bigint") * MS_PER_DAY)
    registered = type_waybills(spark.readStream.schema(WAYBILL_SCHEMA).parquet(waybills)).where(on_time(entered)).select(
        F.col("parcel_id").alias("registered_id"), ms_to_timestamp(entered).alias("entered_at")
    )
    in_time = F.expr(
        f"parcel_id = registered_id AND entered_at >= scanned_at - INTERVAL {WAYBILL_DAYS} DAYS "
        f"AND entered_at <= scanned_at + INTERVAL {hours} HOURS"
    )
    joined = scanned.withWatermark("scanned_at", WATERMARK).join(registered.withWatermark("entered_at", WATERMARK), in_time, "left_outer")
    missing = joined.where("registered_id IS NULL").select(
        "parcel_id", "status", "event_ms", (event + hours * MS_PER_HOUR).alias("due_ms")
    )
    return (
        missing.writeStream.format("parquet").outputMode("append").option("path", sink)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def land_closing_rows(spark: SparkSession, scans: str, waybills: str, end_ms: int) -> None:
    """End both streams: with these rows everything due by ``end_ms`` is reported, though nothing else arrives.

    The rows lie far enough after ``end_ms`` to move the watermarks past it.  Rows that land later count as too late.
    """
    land_closing_row(spark, scans, SCAN_SCHEMA, end_ms, "event_ms", {"status": "0"})
    land_closing_row(spark, waybills, WAYBILL_SCHEMA, end_ms, "entered_ms", {})


def land_closing_row(spark: SparkSession, folder: str, schema: StructType, end_ms: int, time: str, values: dict[str, str]) -> None:
    """Land a row of no parcel whose time, in column ``time``, moves a stream's watermark past ``end_ms``."""
    day = dt.datetime.fromtimestamp(end_ms / 1000, dt.timezone.utc).date() + dt.timedelta(days=LATE_DAYS + 2)
    at = str(ms_of(dt.datetime.combine(day, dt.time())))
    row = {"parcel_id": "", "ingest_id": at, "partition": key_of(day), time: at} | values
    spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema).write.mode("append").partitionBy(
        "partition"
    ).parquet(folder)


def read_unregistered_parcels(spark: SparkSession, sink: str, end_ms: int) -> DataFrame:
    """Scans due by ``end_ms`` without a waybill, each once."""
    return spark.read.schema(REPORT).parquet(sink).where(F.col("due_ms") <= end_ms).distinct()
