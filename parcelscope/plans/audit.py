"""Data-quality audits of journeys and waybills."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelscope.functions.times import MS_PER_DAY, floor_div
from parcelscope.operators.parcels import scan_replay_dedup
from parcelscope.operators.waybills import latest_waybill
from parcelscope.plans.lake import Lake
from parcelscope.policy import (
    JOURNEY_MAX_RETURNS,
    JOURNEY_STARTS,
    JOURNEY_TRANSITIONS,
    STATUS_CANCELLED,
    STATUS_RETURNED,
)

# Waybill rules: entry within 3 minutes of sending, weight bands per goods
# code (grams), and the accepted range of fee and cash on delivery (VND).
MAX_ENTRY_LAG_MS = 180_000
WEIGHT_BANDS = {"TH": (10, 100), "HH": (100, 10_000)}
MONEY_RANGE = (10_000, 1_000_000)


def _allowed_step(prev: Column, cur: Column) -> Column:
    return reduce(lambda a, b: a | b, [(prev == f) & (cur == t) for f, t in JOURNEY_TRANSITIONS])


def journey_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check each parcel's timed, deduplicated journey: start, transitions and returns.

    Consecutive scans are paired without a window over a parcel's whole
    history: ``lag`` runs within (parcel, event day), and the first scan of a
    day is paired with the last scan of the parcel's previous day through a
    compact table of per-day first and last scans (one row per parcel and day,
    built by partial aggregation).  No task has to hold more than one parcel's
    scans of one day.  Days are plain numbers, so times beyond any date keep
    their place too.
    """
    rows = (
        scan_replay_dedup(Lake(spark, root).scans())
        .where(F.col("event_ms").isNotNull())
        .select("parcel_id", "event_ms", "status", floor_div(F.col("event_ms"), MS_PER_DAY).alias("d"))
    )
    in_day = Window.partitionBy("parcel_id", "d").orderBy("event_ms", "status")
    stepped = rows.select(
        "parcel_id", "d", "event_ms", "status", F.lag("status").over(in_day).alias("prev_status")
    )
    allowed = _allowed_step(F.col("prev_status"), F.col("status"))
    # Per parcel and day (already the window's partitioning, so no shuffle):
    # first and last scan, scans, returns and bad steps inside the day.
    edges = stepped.groupBy("parcel_id", "d").agg(
        F.min(F.struct("event_ms", "status")).alias("first"),
        F.max(F.struct("event_ms", "status")).alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status").isin(STATUS_CANCELLED, STATUS_RETURNED)).alias("returns"),
        F.count_if(F.col("prev_status").isNotNull() & ~allowed).alias("bad"),
    )
    by_day = Window.partitionBy("parcel_id").orderBy("d")
    linked = edges.withColumn("prev_status", F.lag(F.col("last.status")).over(by_day)).withColumn(
        "status", F.col("first.status")
    )
    across = F.col("prev_status").isNotNull() & ~allowed
    out = linked.groupBy("parcel_id").agg(
        F.min("first").alias("_first"),
        F.sum("n").cast("bigint").alias("n_scans"),
        F.sum("returns").cast("bigint").alias("n_returns"),
        (F.sum("bad") + F.count_if(across)).cast("bigint").alias("n_bad_steps"),
    )
    n_bad = F.col("n_bad_steps")
    first_status = F.col("_first.status")
    bad_start = ~first_status.isin(*JOURNEY_STARTS)
    return out.select(
        "parcel_id",
        first_status.alias("first_status"),
        "n_scans",
        bad_start.alias("bad_start"),
        "n_bad_steps",
        "n_returns",
        (~bad_start & (n_bad == 0) & (F.col("n_returns") <= JOURNEY_MAX_RETURNS)).alias("ok"),
    )


def _outside(c: Column, lo: int, hi: int) -> Column:
    """True when ``c`` is null or outside ``lo..hi`` (inclusive)."""
    return F.coalesce(~c.between(lo, hi), F.lit(True))


def waybill_audit(spark: SparkSession, root: str) -> DataFrame:
    """Six waybill checks with the number of failing ids or latest waybills each."""
    lake = Lake(spark, root)
    scanned = lake.raw("scans").select("parcel_id").distinct().withColumn("_scanned", F.lit(True))
    # One pass over the waybills: the latest row per parcel carries the
    # parcel's row count, which also answers the repeated-id check.
    latest = latest_waybill(lake.waybills(), with_versions=True).join(scanned, "parcel_id", "left")
    goods = F.col("goods_code")
    weight = F.col("weight")
    weight_fail = reduce(
        lambda a, b: a | b,
        [(goods == code) & _outside(weight, lo, hi) for code, (lo, hi) in WEIGHT_BANDS.items()],
    )
    cod = F.col("cod")
    checks = latest.agg(
        F.count_if(F.col("n_versions") > 1).alias("duplicate_id"),
        F.count_if(F.col("_scanned").isNull()).alias("no_scan"),
        F.count_if(_outside(F.col("entered_ms") - F.col("sent_ms"), 0, MAX_ENTRY_LAG_MS)).alias("slow_entry"),
        F.count_if(weight_fail).alias("weight_band"),
        F.count_if(_outside(F.col("fee"), *MONEY_RANGE)).alias("fee_range"),
        F.count_if(cod.isNull() | ((cod != 0) & ~cod.between(*MONEY_RANGE))).alias("cod_range"),
    )
    names = ["duplicate_id", "no_scan", "slow_entry", "weight_band", "fee_range", "cod_range"]
    return checks.unpivot([], names, "check", "n_failed").select("check", F.col("n_failed").cast("bigint"))
