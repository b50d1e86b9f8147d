"""Reports over the backlog detail and summary: drill-down, search, age, money, rules.

The summary has at most one row per (branch, office, goods type), a size set by
the office directory rather than by the data volume, so the few global
orderings here run over a bounded table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelscope.functions.times import MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, floor_div
from parcelscope.plans.backlog import backlog_summary_of, detail_for_day
from parcelscope.plans.lake import Lake
from parcelscope.policy import (
    DEFAULT_POLICY,
    DOCUMENTED_EXCLUDED_STATUSES,
    EXCLUDED_ID_PREFIXES,
    EXCLUDED_ID_SUFFIXES,
    EXCLUDED_SERVICES,
    HOLDING_OFFICES,
)

# Waiting-time buckets: (label, upper bound in seconds, exclusive); the last has none.
AGE_BUCKETS = (("lt_1d", 86_400), ("1d_3d", 259_200), ("3d_7d", 604_800), ("ge_7d", None))


def _summary(spark: SparkSession, root: str, as_of: str | None) -> DataFrame:
    lake = Lake(spark, root)
    return backlog_summary_of(detail_for_day(lake, lake.as_of(as_of)))


def _report_ms(lake: Lake, as_of: str | None, report_ms: int | None) -> tuple[dt.date, int]:
    day = lake.as_of(as_of)
    if report_ms is None:
        report_ms = int(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(),
                                            tzinfo=dt.timezone.utc).timestamp() * 1000)
    return day, report_ms


def summary_drilldown(
    spark: SparkSession, root: str, as_of: str | None = None, branch: str | None = None, office: str | None = None
) -> DataFrame:
    """Summary rows of one branch, and of one office within it; an office alone is ignored."""
    summary = _summary(spark, root, as_of)
    if branch is None:
        return summary
    rows = summary.where(F.col("current_branch") == branch)
    return rows.where(F.col("current_office") == office) if office is not None else rows


def branch_office_lists(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Branches with backlog, each with its offices (ascending) and parcel total."""
    summary = _summary(spark, root, as_of)
    return summary.groupBy("current_branch").agg(
        F.sort_array(F.collect_set("current_office")).alias("offices"),
        F.sum("parcel_count").cast("bigint").alias("n_parcels"),
    )


def summary_search_sort(spark: SparkSession, root: str, as_of: str | None = None, text: str = "000") -> DataFrame:
    """Summary rows containing ``text`` (any case) in branch, office or goods type, ranked by count."""
    summary = _summary(spark, root, as_of)
    if text:
        needle = F.lit(text.lower())
        hit = None
        for c in ("current_branch", "current_office", "goods_type"):
            cond = F.contains(F.lower(F.col(c)), needle)
            hit = cond if hit is None else hit | cond
        summary = summary.where(F.coalesce(hit, F.lit(False)))
    order = Window.orderBy(F.desc("parcel_count"), "current_branch", "current_office", "goods_type")
    return summary.withColumn("rank", F.row_number().over(order))


def _age(detail: DataFrame, report_ms: int) -> DataFrame:
    r = F.lit(report_ms).cast("bigint")
    age_s = floor_div(r - F.col("last_event_ms"), 1000)
    return detail.select(
        "parcel_id",
        "current_branch",
        "current_office",
        "last_event_ms",
        age_s.alias("age_seconds"),
        floor_div(age_s, 86_400).alias("age_days"),
        floor_div(r - F.col("entered_ms"), 1000).alias("since_entry_seconds"),
    )


def backlog_age(spark: SparkSession, root: str, as_of: str | None = None, report_ms: int | None = None) -> DataFrame:
    """How long each backlog parcel has waited since its handover was received."""
    lake = Lake(spark, root)
    day, r = _report_ms(lake, as_of, report_ms)
    return _age(detail_for_day(lake, day), r)


def backlog_age_buckets(
    spark: SparkSession, root: str, as_of: str | None = None, report_ms: int | None = None
) -> DataFrame:
    """Backlog parcels per branch and waiting-time bucket, with the oldest age."""
    lake = Lake(spark, root)
    day, r = _report_ms(lake, as_of, report_ms)
    ages = _age(detail_for_day(lake, day), r)
    bucket = None
    for label, upper in AGE_BUCKETS:
        if upper is None:
            bucket = bucket.otherwise(label)
        else:
            cond = F.col("age_seconds") < upper
            bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    return ages.groupBy("current_branch", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_parcels"), F.max("age_seconds").alias("oldest_age_seconds")
    )


def handover_deadline_breach(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    days: int = 1,
    hours: int = 0,
    minutes: int = 0,
    report_ms: int | None = None,
) -> DataFrame:
    """Backlog parcels whose dispatch deadline (handover plus a shift) is before the report time."""
    lake = Lake(spark, root)
    day, r = _report_ms(lake, as_of, report_ms)
    shift = days * MS_PER_DAY + hours * MS_PER_HOUR + minutes * MS_PER_MINUTE
    detail = detail_for_day(lake, day)
    deadline = (F.col("last_event_ms").cast("decimal(38,0)") + F.lit(shift).cast("decimal(38,0)"))
    rows = detail.select("parcel_id", "current_branch", "current_office", deadline.alias("_d")).where(
        F.col("_d") < F.lit(r)
    )
    overdue = F.floor((F.lit(r).cast("decimal(38,0)") - F.col("_d")) / F.lit(MS_PER_MINUTE))
    return rows.select(
        "parcel_id",
        "current_branch",
        "current_office",
        F.col("_d").cast("bigint").alias("deadline_ms"),
        overdue.cast("bigint").alias("overdue_minutes"),
    )


def cod_held_in_backlog(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Cash on delivery and fees held in the backlog per current branch."""
    lake = Lake(spark, root)
    detail = detail_for_day(lake, lake.as_of(as_of))
    return detail.groupBy("current_branch").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        F.count_if(F.col("cod") > 0).alias("n_cod_parcels"),
        F.coalesce(F.sum("cod"), F.lit(0)).cast("bigint").alias("cod_total"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast("bigint").alias("fee_total"),
    )


def extended_status_exclusion(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Backlog parcels marked when they ever had a documented excluded status."""
    lake = Lake(spark, root)
    day = lake.as_of(as_of)
    detail = detail_for_day(lake, day).select("parcel_id", "current_office")
    hits = (
        lake.scans(day, DEFAULT_POLICY.scan_days_rebuild)
        .where(F.col("status").isin(*DOCUMENTED_EXCLUDED_STATUSES))
        .select("parcel_id")
        .distinct()
        .withColumn("excluded", F.lit(True))
    )
    return detail.join(hits, "parcel_id", "left").select(
        "parcel_id", "current_office", F.coalesce("excluded", F.lit(False)).alias("excluded")
    )


def parcel_id_pattern_exclusion(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Backlog parcels marked when their id has an excluded prefix or suffix."""
    lake = Lake(spark, root)
    pid = F.col("parcel_id")
    hit = F.lit(False)
    for p in EXCLUDED_ID_PREFIXES:
        hit = hit | pid.startswith(p)
    for s in EXCLUDED_ID_SUFFIXES:
        hit = hit | pid.endswith(s)
    return detail_for_day(lake, lake.as_of(as_of)).select("parcel_id", "current_office", hit.alias("excluded"))


def service_exclusion(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Backlog parcels marked when their latest waybill's main service is excluded."""
    lake = Lake(spark, root)
    detail = detail_for_day(lake, lake.as_of(as_of), keep=("service_code",))
    excluded = F.coalesce(F.col("service_code").isin(*EXCLUDED_SERVICES), F.lit(False))
    return detail.select("parcel_id", "current_office", excluded.alias("excluded"), "service_code")


def holding_office_exclusion(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Backlog parcels marked when held at a holding office."""
    lake = Lake(spark, root)
    detail = detail_for_day(lake, lake.as_of(as_of))
    return detail.select(
        "parcel_id", "current_office", F.col("current_office").isin(*HOLDING_OFFICES).alias("excluded")
    )


def split_package_backlog(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Backlog per child package: split parcels give one row per distinct child."""
    lake = Lake(spark, root)
    detail = detail_for_day(lake, lake.as_of(as_of)).select(
        "parcel_id", "current_branch", "current_office", "goods_type"
    )
    children = lake.raw("packages").where(F.col("child_id").isNotNull()).select("parcel_id", "child_id").distinct()
    rows = detail.join(children, "parcel_id", "left")
    return rows.select(
        F.coalesce("child_id", "parcel_id").alias("package_id"),
        "parcel_id",
        "current_branch",
        "current_office",
        "goods_type",
    )


def backlog_day_changes(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Parcels that entered, stayed in or left the backlog since the day before."""
    from parcelscope.plans.series import detail_by_day

    lake = Lake(spark, root)
    day = lake.as_of(as_of)
    yesterday = day - dt.timedelta(days=1)
    # Both days come from one pass over the scans and waybills, and one
    # aggregate per parcel compares them.
    both_days = detail_by_day(lake, yesterday, day).select("parcel_id", "current_office", "report_date")
    today = F.col("report_date") == F.lit(day)
    per_parcel = both_days.groupBy("parcel_id").agg(
        F.bool_or(today).alias("t"),
        F.bool_or(~today).alias("y"),
        F.max_by("current_office", "report_date").alias("current_office"),
    )
    change = F.when(F.col("t") & F.col("y"), "stayed").when(F.col("t"), "entered").otherwise("left")
    return per_parcel.select("parcel_id", change.alias("change"), "current_office")


def documented_backlog_summary(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Backlog counts per branch, office and goods type under the documented business rules."""
    from parcelscope.policy import DOCUMENTED_POLICY

    lake = Lake(spark, root)
    return backlog_summary_of(detail_for_day(lake, lake.as_of(as_of), DOCUMENTED_POLICY), DOCUMENTED_POLICY)


def office_backlog_cover(spark: SparkSession, root: str, as_of: str | None = None, days: int = 7) -> DataFrame:
    """Days of work the backlog represents at each office.

    The backlog count of an office divided by the parcels it sent out for
    delivery per day over the ``days`` days ending ``as_of`` (distinct parcels
    with a 500 scan there, by UTC event day).  Offices without dispatches get
    a null cover.
    """
    from parcelscope.functions.times import utc_date_of_ms
    from parcelscope.policy import STATUS_OUT_FOR_DELIVERY

    lake = Lake(spark, root)
    day = lake.as_of(as_of)
    first = day - dt.timedelta(days=days - 1)
    backlog = detail_for_day(lake, day).groupBy("current_office", "current_branch").agg(
        F.count(F.lit(1)).alias("n_backlog")
    )
    event_day = utc_date_of_ms("event_ms")
    # Re-landed copies share parcel and time, so they need no deduplication
    # for a distinct count; every landing up to as_of may hold such events.
    dispatched = (
        lake.scans(day)
        .where((F.col("status") == STATUS_OUT_FOR_DELIVERY) & event_day.between(F.lit(first), F.lit(day)))
        .groupBy(F.col("office").alias("current_office"))
        .agg(F.count_distinct("parcel_id", event_day).alias("n_dispatch_days"))
    )
    per_day = F.col("n_dispatch_days") / F.lit(float(days))
    return backlog.join(dispatched, "current_office", "left").select(
        "current_branch",
        "current_office",
        "n_backlog",
        (F.coalesce("n_dispatch_days", F.lit(0)) / F.lit(float(days))).alias("dispatched_per_day"),
        F.when(per_day > 0, F.col("n_backlog") / per_day).alias("cover_days"),
    )


def backlog_by_destination_district(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Backlog parcels, cash on delivery and weight per destination branch and district."""
    lake = Lake(spark, root)
    detail = detail_for_day(lake, lake.as_of(as_of))
    return detail.groupBy("dest_branch", "dest_district", "dest_district_name").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        F.coalesce(F.sum("cod"), F.lit(0)).cast("bigint").alias("cod_total"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("weight_total"),
    )
