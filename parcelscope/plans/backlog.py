"""The backlog: parcels at their delivery office not yet out for delivery.

A parcel is backlog on a day when, within the scan look-back, it has no
closing status (>= 500) and no disqualifying status (107, 201), its latest scan
is a timed handover received (400), it has a waybill in the waybill look-back,
and that scan's office is the destination on its latest waybill.

Plan shape: scans and waybills are each reduced to one row per parcel by a
partially-aggregated ``groupBy(parcel_id)``; both sides are then hash
partitioned on ``parcel_id`` so their join adds no shuffle; the office
directory is broadcast (size checked) for the three geography lookups; the
summary is one more partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.labels import fill_unknown, goods_type_label
from parcelscope.operators.geography import attach_office
from parcelscope.operators.parcels import backlog_candidates
from parcelscope.operators.waybills import latest_waybill
from parcelscope.plans.lake import Lake
from parcelscope.policy import DEFAULT_POLICY, DOCUMENTED_POLICY, Policy

DETAIL_COLUMNS = (
    "parcel_id",
    "origin_office",
    "origin_branch",
    "origin_district",
    "origin_district_name",
    "dest_office",
    "dest_branch",
    "dest_district",
    "dest_district_name",
    "current_office",
    "current_branch",
    "goods_type",
    "status",
    "last_event_ms",
    "sent_ms",
    "entered_ms",
    "cod",
    "fee",
    "weight",
)
DETAIL_TEXT_COLUMNS = tuple(c for c in DETAIL_COLUMNS if c not in (
    "status", "last_event_ms", "sent_ms", "entered_ms", "cod", "fee", "weight"))
SUMMARY_KEYS = ("current_branch", "current_office", "goods_type")


def backlog_at_destination(candidates: DataFrame, latest_waybills: DataFrame) -> DataFrame:
    """Candidates with a latest waybill, flagged when they sit at its delivery office."""
    joined = candidates.join(latest_waybills.select("parcel_id", "dest_office"), "parcel_id")
    at_dest = F.coalesce(F.col("current_office") == F.col("dest_office"), F.lit(False))
    return joined.select(
        "parcel_id", "current_office", "dest_office", "last_event_ms", at_dest.alias("at_destination")
    )


def enrich_backlog(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Attach current branch and origin/destination geography; decode goods types."""
    out = attach_office(rows, directory, "current_office", {"branch": "current_branch"})
    out = attach_office(
        out,
        directory,
        "origin_office",
        {"branch": "origin_branch", "district": "origin_district", "district_name": "origin_district_name"},
    )
    out = attach_office(
        out,
        directory,
        "dest_office",
        {"branch": "dest_branch", "district": "dest_district", "district_name": "dest_district_name"},
    )
    return out.withColumn("goods_type", goods_type_label("goods_code"))


def detail_projection(
    df: DataFrame, report_date: dt.date, policy: Policy = DEFAULT_POLICY, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The published detail columns, with the report date and the unknown marker.

    ``keep`` names further input columns to carry after the detail columns.
    """
    typed = df.select(
        *[F.col(c) for c in DETAIL_TEXT_COLUMNS if c in df.columns],
        F.col("status").cast("bigint").alias("status"),
        *[F.col(c).cast("bigint").alias(c) for c in ("last_event_ms", "sent_ms", "entered_ms", "cod", "fee", "weight")],
        F.lit(report_date).alias("report_date"),
        *keep,
    )
    return fill_unknown(typed.select(*DETAIL_COLUMNS, "report_date", *keep), policy.unknown, DETAIL_TEXT_COLUMNS)


def apply_documented_rules(joined: DataFrame, policy: Policy) -> DataFrame:
    """Id-pattern, main-service and holding-office exclusions (documented rules).

    Rows without a ``service_code`` column had their service judged earlier.
    """
    pid = F.col("parcel_id")
    keep = F.lit(True)
    for p in policy.excluded_id_prefixes:
        keep = keep & ~pid.startswith(p)
    for s in policy.excluded_id_suffixes:
        keep = keep & ~pid.endswith(s)
    if policy.excluded_services and "service_code" in joined.columns:
        keep = keep & ~F.coalesce(F.col("service_code").isin(*policy.excluded_services), F.lit(False))
    if policy.holding_offices:
        keep = keep & ~F.col("current_office").isin(*policy.holding_offices)
    return joined.where(keep)


def backlog_rows(
    scans: DataFrame, waybills: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backlog parcels joined to their latest waybill, before enrichment (all waybill columns)."""
    candidates = backlog_candidates(scans, policy)
    # The landing day and send date do not decide between otherwise equal
    # waybill rows, so they are dropped before the shuffle.
    latest = latest_waybill(waybills.drop("day", "send_date"))
    joined = candidates.join(latest, "parcel_id").where(
        F.col("current_office") == F.col("dest_office")
    )
    if policy.documented:
        joined = apply_documented_rules(joined, policy)
    return joined


def backlog_detail_of(
    scans: DataFrame,
    waybills: DataFrame,
    directory: DataFrame,
    as_of: dt.date,
    policy: Policy = DEFAULT_POLICY,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Backlog detail from typed scans and waybills already cut to their look-backs."""
    rows = backlog_rows(scans, waybills, policy)
    return detail_projection(enrich_backlog(rows, directory), as_of, policy, keep)


def backlog_summary_of(detail: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Counts per report date, current branch, office and goods type; nulls form a marked group."""
    filled = fill_unknown(detail.select("report_date", *SUMMARY_KEYS, "parcel_id"), policy.unknown, SUMMARY_KEYS)
    return filled.groupBy("report_date", *SUMMARY_KEYS).agg(F.count("parcel_id").alias("parcel_count"))


def detail_for_day(
    lake: Lake,
    as_of: dt.date,
    policy: Policy = DEFAULT_POLICY,
    directory: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Full backlog detail for ``as_of``, reading each table's rebuild look-back."""
    scans = lake.scans(as_of, policy.scan_days_rebuild)
    waybills = lake.waybills(as_of, policy.waybill_days_rebuild)
    directory = directory if directory is not None else lake.offices()
    return backlog_detail_of(scans, waybills, directory, as_of, policy, keep)


# Jobs over a dataset root.  Each takes (spark, root) plus optional parameters.


def backlog_detail(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Full backlog detail as of a day: one enriched row per backlog parcel."""
    lake = Lake(spark, root)
    return detail_for_day(lake, lake.as_of(as_of))


def backlog_summary(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Backlog counts per report date, current branch, current office and goods type."""
    return backlog_summary_of(backlog_detail(spark, root, as_of))


def documented_backlog(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Backlog under the documented business rules (extra exclusions and the 202 fallback)."""
    lake = Lake(spark, root)
    return detail_for_day(lake, lake.as_of(as_of), DOCUMENTED_POLICY)


def backlog_candidates_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Open parcels whose latest scan in the look-back is a handover received."""
    lake = Lake(spark, root)
    day = lake.as_of(as_of)
    return backlog_candidates(lake.scans(day, DEFAULT_POLICY.scan_days_rebuild))


def backlog_at_destination_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Backlog candidates with their latest waybill and whether they sit at its delivery office."""
    lake = Lake(spark, root)
    day = lake.as_of(as_of)
    cands = backlog_candidates(lake.scans(day, DEFAULT_POLICY.scan_days_rebuild))
    return backlog_at_destination(cands, latest_waybill(lake.waybills(day, DEFAULT_POLICY.waybill_days_rebuild)))


def status_202_fallback(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Backlog candidates judged by the scan before a latest 202, with a had-202 flag."""
    lake = Lake(spark, root)
    day = lake.as_of(as_of)
    scans = lake.scans(day, DEFAULT_POLICY.scan_days_rebuild)
    policy = Policy(skip_status=DOCUMENTED_POLICY.skip_status)
    had = F.bool_or(F.col("status") == policy.skip_status).alias("had_202")
    return backlog_candidates(scans, policy, (had,))
