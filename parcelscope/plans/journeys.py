"""Scans in their context: the waybill in force, couriers' sessions and parcels' routes."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions.times import MS_PER_HOUR
from parcelscope.operators.ordered import as_of_join
from parcelscope.operators.parcels import scan_replay_dedup
from parcelscope.plans.lake import Lake
from parcelscope.policy import STATUS_DELIVERED


def scan_waybill_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Each scan with its parcel's waybill as it stood at that moment.

    A handover before an amendment is held against the address of its time, so it
    does not look misrouted.  Scans without a time, or before the first entry,
    have no waybill.
    """
    lake = Lake(spark, root)
    scans = scan_replay_dedup(lake.scans()).select("parcel_id", "status", "event_ms", "office")
    in_force = as_of_join(scans, lake.waybills(), "parcel_id", "event_ms", ("entered_ms", "ingest_id", "dest_office"), "waybill")
    return in_force.select(
        *scans.columns, F.col("waybill.entered_ms").alias("waybill_entered_ms"), F.col("waybill.dest_office").alias("dest_office"),
        F.coalesce(F.col("office") == F.col("waybill.dest_office"), F.lit(False)).alias("at_destination"),
    )


def courier_work_sessions(spark: SparkSession, root: str, gap_hours: float = 4) -> DataFrame:
    """Couriers' working sessions: scans that follow each other within ``gap_hours``, to plan shifts."""
    scans = scan_replay_dedup(Lake(spark, root).scans()).where("courier IS NOT NULL AND event_ms IS NOT NULL")
    in_order = Window.partitionBy("courier").orderBy("event_ms")
    follows = F.col("event_ms") - F.lag("event_ms").over(in_order) < int(gap_hours * MS_PER_HOUR)
    starts = scans.withColumn("starts", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("event_ms")))
    sessions = starts.withColumn("start_ms", F.last("starts", ignorenulls=True).over(in_order))
    return sessions.groupBy("courier", "start_ms").agg(
        F.max("event_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("n_scans"),
        F.count_distinct("parcel_id").alias("n_parcels"),
        F.count_distinct(F.when(F.col("status") == STATUS_DELIVERED, F.col("parcel_id"))).alias("n_delivered"),
        F.count_distinct("office").alias("n_offices"),
    )


def parcel_routes(scans: DataFrame) -> DataFrame:
    """The offices of each delivered parcel in order; an office scanned again at once counts once.

    A route is the parcel's result, so it holds all the parcel's offices.
    """
    stops = scans.where("event_ms IS NOT NULL AND office IS NOT NULL").groupBy("parcel_id").agg(
        F.array_sort(F.collect_list(F.struct("event_ms", "status", "office"))).alias("stops"),
        F.bool_or(F.col("status") == STATUS_DELIVERED).alias("delivered"),
    )
    offices = F.transform("stops", lambda stop: stop["office"])
    return stops.where("delivered").select("parcel_id", offices.alias("offices")).select(
        "parcel_id", F.filter("offices", lambda office, i: (i == 0) | (office != F.get("offices", i - 1))).alias("offices")
    )


def frequent_parcel_routes(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    """Office sequences that many delivered parcels pass through, with other offices between or not.

    For planning direct lorries and hubs.  A sequence must be in two routes at least.
    """
    routes = parcel_routes(scan_replay_dedup(Lake(spark, root).scans())).persist()
    total = routes.count()
    if not total:
        return spark.createDataFrame([], "offices array<string>, n_parcels bigint, share double")
    # Half a route less, so that rounding cannot ask for one more.
    least = max(2, ceil(min_share * total - 1e-9)) - 0.5
    steps = routes.select(F.transform("offices", lambda office: F.array(office)).alias("sequence"))
    miner = PrefixSpan(minSupport=min(1.0, least / total), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(steps).where(F.size("sequence") > 1)
    return found.select(
        F.flatten("sequence").alias("offices"), F.col("freq").alias("n_parcels"), (F.col("freq") / total).alias("share")
    ).where(F.col("n_parcels") > 1)
