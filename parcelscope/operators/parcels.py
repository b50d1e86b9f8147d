"""Per-parcel state from the scan history.

All functions take typed scans (see :func:`parcelscope.operators.typed.type_scans`)
and reduce them with native aggregates grouped by ``parcel_id``, so Spark
combines rows map-side and never needs a parcel's whole history in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.times import utc_date_of_ms
from parcelscope.operators.latest import latest_by
from parcelscope.policy import (
    DEFAULT_POLICY,
    FLAG_STATUSES,
    STATUS_OUT_FOR_DELIVERY,
    Policy,
)

# Order that decides a parcel's latest scan: time, then status, batch, office.
LATEST_SCAN_ORDER = ("event_ms", "status", "ingest_id", "office")


def scan_replay_dedup(scans: DataFrame) -> DataFrame:
    """Keep one row per (parcel, status, event time): the copy from the newest batch.

    Among copies of the same batch the greatest office (nulls lowest), then the
    greatest courier, wins.  A null event time forms its own group.
    """
    return latest_by(
        scans.select("parcel_id", "status", "event_ms", "office", "courier", "ingest_id", "day"),
        keys=("parcel_id", "status", "event_ms"),
        order=("ingest_id", "office", "courier"),
    )


def closed_parcels(scans: DataFrame, closing_from: int = STATUS_OUT_FOR_DELIVERY) -> DataFrame:
    """Distinct ids of parcels with any status >= ``closing_from``, whatever its time."""
    return scans.where(F.col("status") >= closing_from).select("parcel_id").distinct()


def closed_parcel_removal(scans: DataFrame, closing_from: int = STATUS_OUT_FOR_DELIVERY) -> DataFrame:
    """Remove every scan of a parcel that was ever out for delivery or beyond.

    An anti join rather than a per-parcel window: adaptive execution can split
    a hot parcel's rows across tasks in a join, not in a window partition.
    """
    return scans.join(closed_parcels(scans, closing_from), "parcel_id", "left_anti")


def current_parcel_state(scans: DataFrame) -> DataFrame:
    """Each parcel's latest scan: greatest by (event time, status, batch, office), nulls lowest."""
    state = latest_by(
        scans.select("parcel_id", "event_ms", "status", "ingest_id", "office"),
        keys=("parcel_id",),
        order=LATEST_SCAN_ORDER,
        extra_aggs=[F.count(F.lit(1)).alias("n_scans")],
    )
    return state.select("parcel_id", "status", "office", "event_ms", "ingest_id", "n_scans")


def disqualified_parcels(scans: DataFrame, codes: tuple[int, ...] = FLAG_STATUSES) -> DataFrame:
    """Per parcel, the flagged statuses it ever had (ascending) and whether there are any."""
    flagged = F.when(F.col("status").isin(*codes), F.col("status"))
    out = scans.groupBy("parcel_id").agg(F.sort_array(F.collect_set(flagged)).alias("flag_codes"))
    return out.select("parcel_id", (F.size("flag_codes") > 0).alias("flagged"), "flag_codes")


def first_dispatch_office(scans: DataFrame) -> DataFrame:
    """For parcels whose latest status is above 500: office and time of the earliest 500 scan.

    Out-for-delivery scans without a time are ignored; equal times go to the
    smallest office.  The dispatch fields are null when there is no such scan.
    """
    latest = F.max(F.struct(*[F.col(c) for c in LATEST_SCAN_ORDER]))
    dispatch = F.min(
        F.when(
            (F.col("status") == STATUS_OUT_FOR_DELIVERY) & F.col("event_ms").isNotNull(),
            F.struct("event_ms", F.col("office").isNull().alias("no_office"), "office"),
        )
    )
    out = scans.groupBy("parcel_id").agg(latest.alias("_l"), dispatch.alias("_d"))
    return out.where(F.col("_l.status") > STATUS_OUT_FOR_DELIVERY).select(
        "parcel_id",
        F.col("_l.status").alias("latest_status"),
        F.col("_d.office").alias("dispatch_office"),
        F.col("_d.event_ms").alias("dispatch_ms"),
    )


def parcel_histories(deduped: DataFrame) -> DataFrame:
    """Each parcel's scans as one list, newest first, nulls last.

    The first element is the parcel's current scan.  The list is the requested
    result, so it holds the parcel's whole (deduplicated) history.
    """
    ordered = F.sort_array(
        F.collect_list(F.struct(*LATEST_SCAN_ORDER)), asc=False
    )
    history = F.transform(
        ordered,
        lambda x: F.struct(
            x["event_ms"].alias("event_ms"),
            x["status"].alias("status"),
            x["office"].alias("office"),
            x["ingest_id"].alias("ingest_id"),
        ),
    )
    out = deduped.groupBy("parcel_id").agg(history.alias("history"))
    return out.select("parcel_id", "history", F.size("history").cast("bigint").alias("n_scans"))


def ingest_date_derive(scans: DataFrame) -> DataFrame:
    """Event date from the event time, or the landing day where the time is missing."""
    event_date = F.coalesce(utc_date_of_ms("event_ms"), F.col("day"))
    return scans.select(
        "parcel_id",
        "status",
        "event_ms",
        "office",
        event_date.alias("event_date"),
        (F.col("day") > event_date).alias("is_late"),
    )


def excludes(policy: Policy = DEFAULT_POLICY) -> Column:
    """Whether a scan keeps its parcel out of the backlog: a closing or disqualifying status."""
    status = F.col("status")
    return (status >= policy.closing_from) | status.isin(
        *policy.disqualifying_statuses, *policy.extra_excluded_statuses
    )


def backlog_candidates(
    scans: DataFrame, policy: Policy = DEFAULT_POLICY, extra_aggs: tuple = ()
) -> DataFrame:
    """Open parcels whose latest scan is a timed handover received (status 400).

    One aggregate per parcel computes both the exclusion flag (any closing or
    disqualifying status) and the latest scan.  Keeping only the newest batch
    of re-landed copies needs no separate step: the newest copy is also the
    greatest by (time, status, batch), and copies share their status.  With a
    ``skip_status`` (the documented 202 rule) such scans are ignored when
    choosing the latest scan.  ``extra_aggs`` are further per-parcel
    aggregates computed in the same pass and kept as columns.
    """
    scan = F.struct(*[F.col(c) for c in LATEST_SCAN_ORDER])
    if policy.skip_status is not None:
        scan = F.when(F.col("status") != policy.skip_status, scan)
    out = scans.groupBy("parcel_id").agg(
        F.bool_or(excludes(policy)).alias("_out"), F.max(scan).alias("_l"), *extra_aggs
    )
    extra = [c for c in out.columns if c not in ("parcel_id", "_out", "_l")]
    return out.where(
        ~F.col("_out")
        & (F.col("_l.status") == policy.backlog_status)
        & F.col("_l.event_ms").isNotNull()
    ).select(
        "parcel_id",
        F.col("_l.status").alias("status"),
        F.col("_l.office").alias("current_office"),
        F.col("_l.event_ms").alias("last_event_ms"),
        *extra,
    )
