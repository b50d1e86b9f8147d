"""Landing typed scans into the raw lake as all-text, day-partitioned Parquet.

Each landing writes a new folder ``<root>/landing=<attempt>/partition=yyyyMMdd/``;
the newest complete landing is the current data set, so a new landing replaces
the previous one for readers without deleting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.numbers import long_to_float_text
from parcelscope.functions.times import day_key, utc_date_of_ms
from parcelscope.sources.files import glob
from parcelscope.sources.lake import SCAN_SCHEMA
from parcelscope.sources.snapshots import new_attempt_id


def to_raw_scans(typed: DataFrame, batch_ms: int) -> DataFrame:
    """Typed scans as the lake's text rows, tagged with batch ``batch_ms``.

    Status is written as integer digits, times and the batch id as float text
    (digits then ``.0``); the partition is the UTC day of the event time.
    """
    return typed.select(
        "parcel_id",
        F.col("status").cast("string").alias("status"),
        long_to_float_text("event_ms").alias("event_ms"),
        "office",
        "courier",
        F.lit(f"{batch_ms}.0").alias("ingest_id"),
        day_key(utc_date_of_ms("event_ms")).alias("partition"),
    )


def land_scans(typed: DataFrame, root: str, batch_ms: int) -> str:
    """Write a landing of typed scans (with event times) by day; returns its folder."""
    folder = f"{root.rstrip('/')}/landing={new_attempt_id()}"
    to_raw_scans(typed.where(F.col("event_ms").isNotNull()), batch_ms).write.partitionBy("partition").mode(
        "errorifexists"
    ).parquet(folder)
    return folder


def read_current_landing(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete landing under ``root``, partition as text."""
    markers = glob(spark, f"{root.rstrip('/')}/landing=*/_SUCCESS")
    if not markers:
        return spark.createDataFrame([], SCAN_SCHEMA)
    return spark.read.schema(SCAN_SCHEMA).parquet(markers[-1][: -len("/_SUCCESS")])
