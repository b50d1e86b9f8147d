"""Operational analytics over scans and waybills: volumes, dispatches, outcomes, timings.

Every job is a handful of partial aggregates and joins keyed by parcel or by
report group; exact distinct counts use Spark's distinct aggregation (spread by
the counted key), approximate ones use sketches that merge map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType
from pyspark.sql.window import Window

from parcelscope.functions.times import MS_PER_HOUR, day_key, minus_months, utc_date_of_ms
from parcelscope.operators.geography import attach_office
from parcelscope.operators.parcels import scan_replay_dedup
from parcelscope.operators.quantiles import exact_median
from parcelscope.operators.waybills import latest_waybill
from parcelscope.plans.lake import Lake
from parcelscope.policy import (
    STATUS_CANCELLED,
    STATUS_DELIVERED,
    STATUS_HANDOVER_CREATED,
    STATUS_HANDOVER_RECEIVED,
    STATUS_OUT_FOR_DELIVERY,
    STATUS_RETURNED,
)
from parcelscope.session import run_folder


def _timed_dedup(lake: Lake) -> DataFrame:
    return scan_replay_dedup(lake.scans()).where(F.col("event_ms").isNotNull())


def daily_scan_volume(spark: SparkSession, root: str) -> DataFrame:
    """Scans and distinct parcels per UTC event day and status (deduplicated, timed scans)."""
    rows = _timed_dedup(Lake(spark, root)).withColumn("day", utc_date_of_ms("event_ms"))
    out = rows.groupBy("day", "status").agg(
        F.count(F.lit(1)).alias("n_scans"), F.count_distinct("parcel_id").alias("n_parcels")
    )
    return out.select("day", day_key("day").alias("day_key"), "status", "n_scans", "n_parcels")


def period_over_period_scans(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The day's scan volume against the day, week, month and year before."""
    lake = Lake(spark, root)
    day = lake.as_of(as_of)
    periods = [
        ("current", day),
        ("day_1", day - dt.timedelta(days=1)),
        ("day_7", day - dt.timedelta(days=7)),
        ("month_1", minus_months(day, 1)),
        ("year_1", minus_months(day, 12)),
    ]
    period_df = spark.createDataFrame(
        periods, StructType([StructField("period", StringType()), StructField("period_date", DateType())])
    )
    dates = [d for _, d in periods]
    counts = (
        scan_replay_dedup(lake.scans())
        .select(utc_date_of_ms("event_ms").alias("period_date"))
        .where(F.col("period_date").isin(*dates))
        .groupBy("period_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # At most five dates, so the counts are at most five rows.
    joined = period_df.join(F.broadcast(counts), "period_date", "left").select(
        "period", "period_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_scans")
    )
    # Five rows only, so one window over all of them is cheap.
    current = F.max(F.when(F.col("period") == "current", F.col("n_scans"))).over(Window.partitionBy())
    ratio = F.when(F.col("n_scans") != 0, current / F.col("n_scans"))
    return joined.select("period", "period_date", "n_scans", ratio.cast("double").alias("ratio"))


def courier_daily_dispatches(spark: SparkSession, root: str) -> DataFrame:
    """Parcels taken out for delivery per courier and UTC day."""
    rows = _timed_dedup(Lake(spark, root)).where(
        (F.col("status") == STATUS_OUT_FOR_DELIVERY) & F.col("courier").isNotNull()
    )
    return rows.groupBy("courier", utc_date_of_ms("event_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("n_dispatches"),
        F.count_distinct("parcel_id").alias("n_parcels"),
        F.count_distinct("office").alias("n_offices"),
    )


def delivery_outcome_rates(spark: SparkSession, root: str) -> DataFrame:
    """Delivery, cancellation and return rates of dispatched parcels per destination branch."""
    lake = Lake(spark, root)
    status = F.col("status")
    outcomes = lake.scans().groupBy("parcel_id").agg(
        F.bool_or(status == STATUS_OUT_FOR_DELIVERY).alias("dispatched"),
        F.bool_or(status == STATUS_DELIVERED).alias("delivered"),
        F.bool_or(status == STATUS_CANCELLED).alias("cancelled"),
        F.bool_or(status == STATUS_RETURNED).alias("returned"),
    ).where("dispatched")
    dest = latest_waybill(lake.waybills()).select("parcel_id", "dest_office")
    rows = attach_office(outcomes.join(dest, "parcel_id"), lake.offices(),
                         "dest_office", {"branch": "dest_branch"})
    out = rows.groupBy("dest_branch").agg(
        F.count(F.lit(1)).alias("n_dispatched"),
        F.count_if("delivered").alias("n_delivered"),
        F.count_if("cancelled").alias("n_cancelled"),
        F.count_if("returned").alias("n_returned"),
    )
    return out.withColumn("delivered_rate", (F.col("n_delivered") / F.col("n_dispatched")).cast("double"))


def return_reentry_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Parcels that re-entered the network (a 300 scan) after their first cancellation or return."""
    rows = _timed_dedup(Lake(spark, root))
    status = F.col("status")
    first_return = (
        rows.where(status.isin(STATUS_CANCELLED, STATUS_RETURNED))
        .groupBy("parcel_id")
        .agg(F.min(F.struct("event_ms", "status")).alias("_r"))
        .select("parcel_id", F.col("_r.status").alias("return_status"), F.col("_r.event_ms").alias("return_ms"))
    )
    handovers = rows.where(status == STATUS_HANDOVER_CREATED).select(
        "parcel_id", F.col("event_ms").alias("reentry_ms"), F.col("office").alias("reentry_office")
    )
    later = first_return.join(handovers, "parcel_id").where(F.col("reentry_ms") > F.col("return_ms"))
    first_later = later.groupBy("parcel_id", "return_status", "return_ms").agg(
        F.min(F.struct("reentry_ms", F.col("reentry_office").isNull().alias("n"), "reentry_office")).alias("_e")
    )
    return first_later.select(
        "parcel_id",
        "return_status",
        "return_ms",
        F.col("_e.reentry_ms").alias("reentry_ms"),
        F.col("_e.reentry_office").alias("reentry_office"),
        ((F.col("_e.reentry_ms") - F.col("return_ms")) / F.lit(float(MS_PER_HOUR))).alias("hours_to_reentry"),
    )


def lane_transit_times(spark: SparkSession, root: str) -> DataFrame:
    """Median and longest send-to-delivery hours per origin and destination branch pair."""
    lake = Lake(spark, root)
    directory = lake.offices()
    latest = (
        latest_waybill(lake.waybills())
        .where(F.col("sent_ms").isNotNull())
        .select("parcel_id", "origin_office", "dest_office", "sent_ms")
    )
    lanes = attach_office(latest, directory, "origin_office", {"branch": "origin_branch"})
    lanes = attach_office(lanes, directory, "dest_office", {"branch": "dest_branch"})
    delivered = (
        lake.scans()
        .where((F.col("status") == STATUS_DELIVERED) & F.col("event_ms").isNotNull())
        .groupBy("parcel_id")
        .agg(F.min("event_ms").alias("delivered_ms"))
    )
    hours = (F.col("delivered_ms") - F.col("sent_ms")) / F.lit(float(MS_PER_HOUR))
    rows = lanes.join(delivered, "parcel_id").select("origin_branch", "dest_branch", hours.alias("h")).where(
        F.col("h") >= 0
    )
    # The median takes two passes over these few columns; stored, they are computed once.
    folder = run_folder(spark, "lane_hours")
    rows.write.parquet(folder)
    out = exact_median(
        spark.read.schema(rows.schema).parquet(folder),
        ["origin_branch", "dest_branch"],
        "h",
        "median_hours",
        [F.count(F.lit(1)).alias("n_parcels"), F.max("h").alias("max_hours")],
    )
    return out.select("origin_branch", "dest_branch", "n_parcels", "median_hours", "max_hours")


def office_dwell_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of handover-to-dispatch hours per office.

    Dwell at an office is its earliest 500 scan minus the latest 400 scan at the
    same office not after it.  Quantiles come from mergeable sketches, so a hub
    office with a large share of scans is summarised map-side.
    """
    rows = _timed_dedup(Lake(spark, root)).where(F.col("office").isNotNull())
    status = F.col("status")
    dispatch = (
        rows.where(status == STATUS_OUT_FOR_DELIVERY)
        .groupBy("parcel_id", "office")
        .agg(F.min("event_ms").alias("dispatch_ms"))
    )
    received = rows.where(status == STATUS_HANDOVER_RECEIVED).select(
        "parcel_id", "office", F.col("event_ms").alias("received_ms")
    )
    pairs = (
        dispatch.join(received, ["parcel_id", "office"])
        .where(F.col("received_ms") <= F.col("dispatch_ms"))
        .groupBy("parcel_id", "office", "dispatch_ms")
        .agg(F.max("received_ms").alias("received_ms"))
    )
    dwell = (F.col("dispatch_ms") - F.col("received_ms")) / F.lit(float(MS_PER_HOUR))
    q = F.percentile_approx(dwell, [0.5, 0.9], accuracy)
    out = pairs.groupBy("office").agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("_q"))
    return out.select("office", "n_pairs", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def office_daily_distinct_parcels_approx(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Scans and approximate distinct parcels per office and UTC day.

    The sketches have up to 2 ** ``lg_k`` registers but start small, which suits
    the many offices with a few scans a day.
    """
    rows = Lake(spark, root).scans().where(F.col("event_ms").isNotNull() & F.col("office").isNotNull())
    return rows.groupBy("office", utc_date_of_ms("event_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("n_scans"),
        F.hll_sketch_estimate(F.hll_sketch_agg("parcel_id", lg_k)).alias("approx_parcels"),
    )


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: rows, untimed rows, rows landed after their event day and the worst lag."""
    rows = Lake(spark, root).scans().select("day", utc_date_of_ms("event_ms").alias("event_date"))
    lag = F.datediff("day", "event_date")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("event_date").isNull()).alias("n_untimed"),
        F.count_if(lag > 0).alias("n_late"),
        F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast("int").alias("max_lag_days"),
        F.count_if(lag < 0).alias("n_future"),
    )


def misrouted_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Handovers received at offices other than the parcel's delivery office, per office."""
    lake = Lake(spark, root)
    received = scan_replay_dedup(lake.scans()).where(
        (F.col("status") == STATUS_HANDOVER_RECEIVED) & F.col("office").isNotNull()
    )
    dest = latest_waybill(lake.waybills()).where(F.col("dest_office").isNotNull()).select("parcel_id", "dest_office")
    wrong = received.join(dest, "parcel_id").where(F.col("office") != F.col("dest_office"))
    return wrong.groupBy("office").agg(
        F.count(F.lit(1)).alias("n_scans"), F.count_distinct("parcel_id").alias("n_parcels")
    )


def weighted_day_count(first: dt.date, last: dt.date, w_week: float, w_sat: float, w_sun: float) -> float:
    """Weekdays times ``w_week`` plus Saturdays times ``w_sat`` plus Sundays times ``w_sun``."""
    total = 0.0
    d = first
    while d <= last:
        total += w_sat if d.weekday() == 5 else w_sun if d.weekday() == 6 else w_week
        d += dt.timedelta(days=1)
    return total


def month_to_date_daily_average(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    w_week: float = 1.0,
    w_sat: float = 0.5,
    w_sun: float = 0.0,
) -> DataFrame:
    """Distinct delivered parcels this month per branch, divided by weighted working days."""
    lake = Lake(spark, root)
    day = lake.as_of(as_of)
    first = day.replace(day=1)
    divisor = weighted_day_count(first, day, w_week, w_sat, w_sun)
    event_date = utc_date_of_ms("event_ms")
    delivered = lake.scans().where(
        (F.col("status") == STATUS_DELIVERED) & event_date.between(F.lit(first), F.lit(day))
    )
    rows = attach_office(delivered, lake.offices(), "office", {"branch": "branch"})
    out = rows.groupBy("branch").agg(F.count_distinct("parcel_id").alias("n_delivered"))
    avg = F.col("n_delivered") / F.lit(divisor) if divisor else F.lit(None)
    return out.select("branch", "n_delivered", F.lit(divisor).cast("double").alias("divisor"),
                      avg.cast("double").alias("avg_per_day"))


def orphan_scans(spark: SparkSession, root: str) -> DataFrame:
    """Parcels that have scans but no waybill row at all."""
    lake = Lake(spark, root)
    per_parcel = lake.scans().groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("n_scans"),
        F.min("event_ms").alias("first_event_ms"),
        F.max("event_ms").alias("last_event_ms"),
    )
    known = lake.raw("waybills").select("parcel_id")
    return per_parcel.join(known, "parcel_id", "left_anti")


def courier_dispatch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per courier and UTC day: parcels taken out, and how many were later delivered,
    cancelled or returned (any such scan after the dispatch scan).

    A dispatch has a later outcome exactly when the parcel's latest scan of that
    outcome is after it, so one per-parcel aggregate of outcome times serves
    every dispatch of the parcel.
    """
    lake = Lake(spark, root)
    status = F.col("status")
    # Copies of a scan share its time, so the latest times need no deduplication.
    latest = lake.scans().groupBy("parcel_id").agg(
        F.max(F.when(status == STATUS_DELIVERED, F.col("event_ms"))).alias("delivered_ms"),
        F.max(F.when(status == STATUS_CANCELLED, F.col("event_ms"))).alias("cancelled_ms"),
        F.max(F.when(status == STATUS_RETURNED, F.col("event_ms"))).alias("returned_ms"),
    )
    # The earliest dispatch of a parcel that day has a later outcome if any of them has.
    dispatches = (
        _timed_dedup(lake)
        .where((status == STATUS_OUT_FOR_DELIVERY) & F.col("courier").isNotNull())
        .groupBy("parcel_id", "courier", utc_date_of_ms("event_ms").alias("day"))
        .agg(F.min("event_ms").alias("event_ms"))
    )

    def later(c: str):
        return F.count_if(F.col(c) > F.col("event_ms"))

    return dispatches.join(latest, "parcel_id").groupBy("courier", "day").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        later("delivered_ms").alias("n_delivered"),
        later("cancelled_ms").alias("n_cancelled"),
        later("returned_ms").alias("n_returned"),
    )


def hub_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated timed scans per office, UTC hour of day and status, with distinct parcels.

    A time-of-day load profile for shift planning; the busiest office (the
    sorting hub) is aggregated map-side like any other.
    """
    rows = _timed_dedup(Lake(spark, root)).where(F.col("office").isNotNull())
    hour = F.floor(F.pmod(F.col("event_ms"), F.lit(86_400_000)) / F.lit(3_600_000)).cast("int")
    return rows.groupBy("office", hour.alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("n_scans"), F.count_distinct("parcel_id").alias("n_parcels")
    )
