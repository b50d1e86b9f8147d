"""Typing raw text tables at the edge: scans, waybills and the office directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.numbers import text_to_int, text_to_long
from parcelscope.functions.times import parse_day_key, utc_date_of_ms

TYPED_SCAN_COLUMNS = ("parcel_id", "status", "event_ms", "office", "courier", "ingest_id", "day")
TYPED_WAYBILL_COLUMNS = (
    "parcel_id",
    "origin_office",
    "dest_office",
    "sent_ms",
    "fee",
    "entered_ms",
    "weight",
    "cod",
    "goods_code",
    "service_code",
    "ingest_id",
    "day",
    "send_date",
)


def type_scans(raw: DataFrame) -> DataFrame:
    """Parse status, event time and batch id; drop scans without a status.

    Text columns are copied unchanged (the text ``NULL`` stays text); ``day`` is
    the landing day.  Repeated rows stay.
    """
    return raw.select(
        "parcel_id",
        text_to_int("status").alias("status"),
        text_to_long("event_ms").alias("event_ms"),
        "office",
        "courier",
        text_to_long("ingest_id").alias("ingest_id"),
        parse_day_key("partition").alias("day"),
    ).where(F.col("status").isNotNull())


def type_waybills(raw: DataFrame) -> DataFrame:
    """Parse times, money and weight; add the UTC send date.  One row per input row."""
    sent_ms = text_to_long("sent_ms")
    return raw.select(
        "parcel_id",
        "origin_office",
        "dest_office",
        sent_ms.alias("sent_ms"),
        text_to_long("fee").alias("fee"),
        text_to_long("entered_ms").alias("entered_ms"),
        text_to_long("weight").alias("weight"),
        text_to_long("cod").alias("cod"),
        "goods_code",
        "service_code",
        text_to_long("ingest_id").alias("ingest_id"),
        parse_day_key("partition").alias("day"),
        utc_date_of_ms(sent_ms).alias("send_date"),
    )


def load_offices(raw: DataFrame) -> DataFrame:
    """One row per office code, conflicts resolved.

    Whole-row repeats collapse.  Where an office has several distinct rows the
    smallest by (branch, district, district_name) is kept, comparing text by
    code point with null after every value; ``variants`` counts the distinct
    rows.  Names are kept as they are.
    """
    nulls_last = F.struct(
        F.col("branch").isNull(),
        F.col("branch"),
        F.col("district").isNull(),
        F.col("district"),
        F.col("district_name").isNull(),
        F.col("district_name"),
    )
    return (
        raw.select("office", "branch", "district", "district_name")
        .distinct()
        .groupBy("office")
        .agg(F.min(nulls_last).alias("_k"), F.count(F.lit(1)).alias("variants"))
        .select(
            "office",
            F.col("_k.branch").alias("branch"),
            F.col("_k.district").alias("district"),
            F.col("_k.district_name").alias("district_name"),
            "variants",
        )
    )
