"""Checkpoints and the intraday refresh.

A nightly rebuild reads the long look-backs (60 days of scans, 80 of
waybills) and stores two day snapshots: the *history* checkpoint (the
deduplicated scans of parcels still open) and the *detail* checkpoint (the
backlog rows).  During the day a refresh reads only those snapshots plus the
last 3 days of scans and 15 days of waybills, so its cost follows the open
backlog and the recent landings rather than the whole look-back.

The refresh reproduces the production behaviour, which differs from a full
recomputation for a few cases: a closed parcel re-scanned later, a parcel
re-addressed after it was checkpointed, a waybill older than the refresh
look-back and a disqualifying scan without an office.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from parcelscope.functions.labels import fill_unknown
from parcelscope.operators.latest import latest_by
from parcelscope.operators.parcels import backlog_candidates, closed_parcel_removal
from parcelscope.operators.waybills import latest_waybill
from parcelscope.plans.backlog import (
    DETAIL_COLUMNS,
    DETAIL_TEXT_COLUMNS,
    apply_documented_rules,
    backlog_detail_of,
    detail_projection,
    enrich_backlog,
)
from parcelscope.plans.lake import Lake
from parcelscope.policy import DEFAULT_POLICY, Policy
from parcelscope.sources.snapshots import newest_common_day, read_day_snapshot, write_day_snapshot

HISTORY_SCHEMA = StructType(
    [
        StructField("parcel_id", StringType()),
        StructField("status", IntegerType()),
        StructField("event_ms", LongType()),
        StructField("office", StringType()),
        StructField("courier", StringType()),
        StructField("ingest_id", LongType()),
    ]
)
DETAIL_SCHEMA = StructType(
    [StructField(c, StringType() if c in DETAIL_TEXT_COLUMNS else LongType()) for c in DETAIL_COLUMNS]
    + [StructField("report_date", DateType())]
)


def history_root(store: str) -> str:
    return f"{store.rstrip('/')}/history_checkpoint"


def detail_root(store: str) -> str:
    return f"{store.rstrip('/')}/detail_checkpoint"


def open_history_compaction_of(scans: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Deduplicated scans of parcels still open: the history checkpoint.

    Scans without status or office are dropped (the text ``NULL`` is kept),
    copies of a scan keep the newest batch (then the greatest office), and
    every scan of a parcel with a status >= 500 is removed.  Parcels with 107
    or 201 stay, so their flag survives into later refreshes.
    """
    kept = scans.where(F.col("status").isNotNull() & F.col("office").isNotNull()).select(
        "parcel_id", "status", "event_ms", "office", "courier", "ingest_id"
    )
    # Most parcels are closed: without them there is little left to compare.
    still_open = closed_parcel_removal(kept, policy.closing_from)
    return latest_by(still_open, ("parcel_id", "status", "event_ms"), ("ingest_id", "office", "courier"))


def open_history_compaction(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """History checkpoint content for a day, from the scan rebuild look-back."""
    lake = Lake(spark, root)
    day = lake.as_of(as_of)
    return open_history_compaction_of(lake.scans(day, DEFAULT_POLICY.scan_days_rebuild))


def rebuild_checkpoints(
    lake: Lake, store: str, as_of: dt.date, policy: Policy = DEFAULT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Compute and store both checkpoints of ``as_of``; returns (history, detail) as stored."""
    scans = lake.scans(as_of, policy.scan_days_rebuild)
    history = open_history_compaction_of(scans, policy)
    detail = backlog_detail_of(
        scans, lake.waybills(as_of, policy.waybill_days_rebuild), lake.offices(), as_of, policy
    )
    write_day_snapshot(history, history_root(store), as_of)
    write_day_snapshot(detail, detail_root(store), as_of)
    spark = lake.spark
    return (
        read_day_snapshot(spark, history_root(store), as_of, HISTORY_SCHEMA),
        read_day_snapshot(spark, detail_root(store), as_of, DETAIL_SCHEMA),
    )


def latest_checkpoints(spark: SparkSession, store: str, as_of: dt.date) -> tuple[dt.date, DataFrame, DataFrame]:
    """The newest day on or before ``as_of`` with both checkpoints complete, and their rows.

    Raises ``LookupError`` when no such day exists in the last 999 days.
    """
    day = newest_common_day(spark, [history_root(store), detail_root(store)], as_of)
    history = read_day_snapshot(spark, history_root(store), day, HISTORY_SCHEMA)
    detail = read_day_snapshot(spark, detail_root(store), day, DETAIL_SCHEMA)
    return day, history, detail


def refresh_state(history: DataFrame, recent_scans: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Backlog candidates over checkpointed history plus recent scans."""
    recent = recent_scans.select(*[f.name for f in HISTORY_SCHEMA.fields])
    return backlog_candidates(history.unionByName(recent), policy)


def carried_rows(detail_checkpoint: DataFrame, state: DataFrame) -> DataFrame:
    """Checkpointed backlog rows updated with today's state; parcels without state retire.

    Adds ``still_backlog``: the updated status is 400 and the parcel sits at its
    stored delivery office.
    """
    current = state.select(
        "parcel_id",
        F.col("status").cast("bigint").alias("_status"),
        F.col("current_office").alias("_office"),
        F.col("last_event_ms").alias("_event_ms"),
    )
    joined = detail_checkpoint.join(current, "parcel_id")
    updated = (
        joined.withColumn("status", F.col("_status"))
        .withColumn("current_office", F.col("_office"))
        .withColumn("last_event_ms", F.col("_event_ms"))
        .drop("_status", "_office", "_event_ms")
    )
    still = F.coalesce(
        (F.col("status") == DEFAULT_POLICY.backlog_status) & (F.col("current_office") == F.col("dest_office")),
        F.lit(False),
    )
    return updated.withColumn("still_backlog", still)


def refresh_detail(
    lake: Lake,
    as_of: dt.date,
    history: DataFrame,
    detail_checkpoint: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Today's backlog from checkpoints plus recent scans and waybills.

    New rows (state joined to the latest recent waybill, at its destination)
    win over carried rows of the same parcel, also where the documented rules
    then leave the parcel out.
    """
    state = refresh_state(history, lake.scans(as_of, policy.scan_days_refresh), policy)
    carried = (
        carried_rows(detail_checkpoint, state)
        .where("still_backlog")
        .select(*DETAIL_COLUMNS)
        .withColumn("report_date", F.lit(as_of))
    )
    recent_waybills = latest_waybill(lake.waybills(as_of, policy.waybill_days_refresh).drop("day", "send_date"))
    new = state.join(recent_waybills, "parcel_id").where(F.col("current_office") == F.col("dest_office"))
    carried = carried.join(new.select("parcel_id"), "parcel_id", "left_anti")
    if policy.documented:
        carried, new = (apply_documented_rules(rows, policy) for rows in (carried, new))
    merged = carried.unionByName(detail_projection(enrich_backlog(new, lake.offices()), as_of, policy))
    return fill_unknown(merged, policy.unknown, DETAIL_TEXT_COLUMNS)


def refresh_from_store(lake: Lake, store: str, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Refresh ``as_of`` from the newest complete checkpoints strictly before it."""
    _, history, detail = latest_checkpoints(lake.spark, store, as_of - dt.timedelta(days=1))
    return refresh_detail(lake, as_of, history, detail, policy)
