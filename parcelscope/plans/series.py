"""The backlog of every day in a span, computed in one pass.

A day's backlog reads scans landed in the 60 days and waybills landed in the
80 days ending that day.  Rather than recomputing it per day, the data is first
reduced to one row per (parcel, landing day) with mergeable aggregates (any
excluding status, latest scan, latest waybill).  A parcel's state can only
change on a day when one of its landing days enters a look-back or leaves it,
so the state is evaluated on those days only, with range windows over the
parcel's landing days, and holds until its next change.  The per-parcel window
sees at most a few hundred day rows however many scans a parcel has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelscope.functions.times import as_date, utc_date_of_ms
from parcelscope.operators.geography import attach_office
from parcelscope.operators.parcels import LATEST_SCAN_ORDER
from parcelscope.operators.waybills import LATEST_WAYBILL_ORDER
from parcelscope.plans.backlog import detail_projection, enrich_backlog
from parcelscope.plans.lake import Lake
from parcelscope.policy import DEFAULT_POLICY, UNKNOWN, Policy

# Waybill columns carried by the latest-waybill struct, ordering columns first.
WAYBILL_FIELDS = LATEST_WAYBILL_ORDER + (
    "origin_office",
    "sent_ms",
    "fee",
    "weight",
    "cod",
    "goods_code",
    "service_code",
)


def _day_number(c: str) -> F.Column:
    return F.datediff(F.col(c), F.lit(dt.date(1970, 1, 1)))


def backlog_intervals(lake: Lake, first: dt.date, last: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Backlog intervals: (parcel_id, from_day, to_day inclusive) plus its scan and waybill.

    A parcel is in the backlog on every day of an interval, exactly as the
    single-day backlog of that day would find it.
    """
    span = (last - first).days + 1
    return intervals_of(
        lake.scans(last, span + policy.scan_days_rebuild - 1),
        lake.waybills(last, span + policy.waybill_days_rebuild - 1),
        first,
        last,
        policy,
    )


def intervals_of(
    scans: DataFrame, waybills: DataFrame, first: dt.date, last: dt.date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """``backlog_intervals`` over typed rows that a run sees from their ``day`` on.

    The rows must reach back by the policy's look-backs from ``first`` and end on ``last``.
    """
    if policy.skip_status is not None or policy.documented:
        raise ValueError("the day series supports status-based policies only")
    n_scan, n_wb = policy.scan_days_rebuild, policy.waybill_days_rebuild
    status = F.col("status")
    excluded = (status >= policy.closing_from) | status.isin(
        *policy.disqualifying_statuses, *policy.extra_excluded_statuses
    )
    scan_days = scans.groupBy("parcel_id", "day").agg(
        F.bool_or(excluded).alias("x"), F.max(F.struct(*LATEST_SCAN_ORDER)).alias("s")
    )
    wb_days = waybills.groupBy("parcel_id", "day").agg(F.max(F.struct(*WAYBILL_FIELDS)).alias("w"))
    data = scan_days.join(wb_days, ["parcel_id", "day"], "full").withColumn("d", _day_number("day"))
    lo, hi = (first - dt.date(1970, 1, 1)).days, (last - dt.date(1970, 1, 1)).days
    # One pass emits each landing-day row plus markers for the days on which
    # the parcel's state can change: the landing day, the days it leaves each
    # look-back, and the first day of the span.
    no_x = F.lit(None).cast("boolean")
    no_s = F.lit(None).cast(data.schema["s"].dataType)
    no_w = F.lit(None).cast(data.schema["w"].dataType)

    def marker(day: F.Column) -> F.Column:
        return F.struct(day.alias("d"), no_x.alias("x"), no_s.alias("s"), no_w.alias("w"), F.lit(True).alias("m"))

    rows = data.select(
        "parcel_id",
        F.explode(
            F.array(
                F.struct("d", "x", "s", "w", F.lit(False).alias("m")),
                marker(F.col("d")),
                marker(F.when(F.col("s").isNotNull(), F.col("d") + n_scan)),
                marker(F.when(F.col("w").isNotNull(), F.col("d") + n_wb)),
                marker(F.lit(lo)),
            )
        ).alias("r"),
    ).select("parcel_id", "r.*").where(~F.col("m") | F.col("d").between(lo, hi))
    by_day = Window.partitionBy("parcel_id").orderBy("d")
    scan_frame = by_day.rangeBetween(-(n_scan - 1), 0)
    wb_frame = by_day.rangeBetween(-(n_wb - 1), 0)
    # Markers repeat (several rows can name the same day); keep one per day.
    # The rows are already partitioned by parcel, so this adds no shuffle.
    states = (
        rows.select(
            "parcel_id",
            "d",
            "m",
            F.bool_or("x").over(scan_frame).alias("x"),
            F.max("s").over(scan_frame).alias("s"),
            F.max("w").over(wb_frame).alias("w"),
        )
        .where("m")
        .dropDuplicates(["parcel_id", "d"])
    )
    backlog = (
        ~F.coalesce(F.col("x"), F.lit(False))
        & (F.col("s.status") == policy.backlog_status)
        & F.col("s.event_ms").isNotNull()
        & (F.col("s.office") == F.col("w.dest_office"))
    )
    evaluated = states.select(
        "parcel_id",
        "d",
        F.coalesce(backlog, F.lit(False)).alias("b"),
        "s",
        "w",
        F.lead("d").over(Window.partitionBy("parcel_id").orderBy("d")).alias("next_d"),
    )
    intervals = evaluated.where("b").select(
        "parcel_id",
        F.date_add(F.lit(dt.date(1970, 1, 1)), F.col("d")).alias("from_day"),
        F.date_add(F.lit(dt.date(1970, 1, 1)), F.coalesce(F.col("next_d") - 1, F.lit(hi))).alias("to_day"),
        F.col("s.status").alias("status"),
        F.col("s.office").alias("current_office"),
        F.col("s.event_ms").alias("last_event_ms"),
        *[F.col(f"w.{c}").alias(c) for c in WAYBILL_FIELDS],
    )
    return intervals


def detail_by_day(lake: Lake, first: dt.date, last: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Backlog detail rows of every day from ``first`` to ``last``, ``report_date`` per row."""
    intervals = enrich_backlog(backlog_intervals(lake, first, last, policy), lake.offices())
    days = intervals.withColumn("day", F.explode(F.sequence("from_day", "to_day")))
    out = detail_projection(days, first, policy, keep=("day",))
    return out.drop("report_date").withColumnRenamed("day", "report_date")


def backlog_counts_by_day(lake: Lake, first: dt.date, last: dt.date, by_office: bool = False) -> DataFrame:
    """Backlog count per day and current branch (and office), each day seeing only data landed by then."""
    return counts_of_intervals(backlog_intervals(lake, first, last), lake.offices(), last, by_office)


def counts_of_intervals(intervals: DataFrame, offices: DataFrame, last: dt.date, by_office: bool = False) -> DataFrame:
    """Backlog count per day and current branch (and office) from interval boundaries.

    +1 on the first day of an interval and -1 after its last are summed per
    group and accumulated over days, so no per-parcel rows are expanded; each
    group's level is then spread over the days until its next change.
    """
    keys = ["current_branch", "current_office"] if by_office else ["current_branch"]
    intervals = attach_office(intervals, offices, "current_office", {"branch": "current_branch"}).select(
        F.coalesce("current_branch", F.lit(UNKNOWN)).alias("current_branch"),
        F.coalesce("current_office", F.lit(UNKNOWN)).alias("current_office"),
        "from_day",
        "to_day",
    )
    deltas = intervals.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("from_day").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.date_add("to_day", 1).alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).groupBy(*keys, F.col("e.day").alias("day")).agg(F.sum("e.delta").alias("delta"))
    by_group = Window.partitionBy(*keys).orderBy("day")
    level = deltas.select(
        *keys,
        "day",
        F.sum("delta").over(by_group.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.lead("day").over(by_group).alias("next_day"),
    ).where((F.col("n") != 0) & (F.col("day") <= F.lit(last)))
    until = F.least(F.date_sub(F.coalesce("next_day", F.lit(last + dt.timedelta(days=1))), 1), F.lit(last))
    days = level.select(*keys, "n", F.explode(F.sequence("day", until)).alias("report_date"))
    return days.select("report_date", *keys, F.col("n").cast("bigint").alias("parcel_count"))


def daily_backlog_series(
    spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Backlog count per branch for every day of the span, each day seeing only data landed by then."""
    lake = Lake(spark, root)
    first = as_date(first_day) if first_day else lake.first_day()
    return backlog_counts_by_day(lake, first, lake.as_of(last_day))


def office_backlog_series(
    spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Backlog count per branch and office for every day of the span, each day seeing only data landed by then."""
    lake = Lake(spark, root)
    first = as_date(first_day) if first_day else lake.first_day()
    return backlog_counts_by_day(lake, first, lake.as_of(last_day), by_office=True)


def _on_the_day_it_happened(rows: DataFrame, time: str, first: dt.date, last: dt.date, look_back: int) -> DataFrame:
    """Rows placed on the UTC day of ``time`` (the landing day where it gives none), within reach of the span."""
    placed = rows.withColumn("day", F.coalesce(utc_date_of_ms(time), F.col("day")))
    return placed.where(F.col("day").between(first - dt.timedelta(days=look_back - 1), last))


def backlog_restatement(
    spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Each day's backlog per branch as reported then and as known now, and the correction.

    The restated count places scans and waybills on the day they happened, so
    a late landing or a corrected copy counts from that day on.  It reads every
    landing day, since a row of any of them may belong to the span.
    """
    lake = Lake(spark, root)
    first = as_date(first_day) if first_day else lake.first_day()
    last = lake.as_of(last_day)
    restated = intervals_of(
        _on_the_day_it_happened(lake.scans(), "event_ms", first, last, DEFAULT_POLICY.scan_days_rebuild),
        _on_the_day_it_happened(lake.waybills(), "entered_ms", first, last, DEFAULT_POLICY.waybill_days_rebuild),
        first,
        last,
    )
    counts = [
        backlog_counts_by_day(lake, first, last).withColumnRenamed("parcel_count", "reported_count"),
        counts_of_intervals(restated, lake.offices(), last).withColumnRenamed("parcel_count", "restated_count"),
    ]
    both = counts[0].join(counts[1], ["report_date", "current_branch"], "full").fillna(
        0, ["reported_count", "restated_count"]
    )
    return both.withColumn("correction", F.col("restated_count") - F.col("reported_count"))


def backlog_overdue_trend(
    spark: SparkSession,
    root: str,
    first_day: str | None = None,
    last_day: str | None = None,
    deadline_hours: int = 24,
) -> DataFrame:
    """Per day and current office: backlog parcels and those past their dispatch deadline.

    A backlog parcel is overdue on day d when its handover time plus
    ``deadline_hours`` is before the end of d (midnight UTC after d).  Within a
    backlog interval the handover time is fixed, so a parcel turns overdue at
    most once: both counts come from +1/-1 interval boundaries accumulated
    over days, without expanding per-parcel rows.
    """
    lake = Lake(spark, root)
    first = as_date(first_day) if first_day else lake.first_day()
    last = lake.as_of(last_day)
    epoch = dt.date(1970, 1, 1)
    shift_ms = deadline_hours * 3_600_000
    intervals = attach_office(
        backlog_intervals(lake, first, last),
        lake.offices(),
        "current_office",
        {"branch": "current_branch"},
    )
    overdue_from = F.greatest(
        F.col("from_day"),
        F.date_add(F.lit(epoch), F.floor((F.col("last_event_ms") + F.lit(shift_ms)) / F.lit(86_400_000)).cast("int")),
    )
    keys = ["current_branch", "current_office"]
    events = intervals.select(
        F.coalesce("current_branch", F.lit(UNKNOWN)).alias("current_branch"),
        F.coalesce("current_office", F.lit(UNKNOWN)).alias("current_office"),
        F.explode(
            F.array(
                F.struct(F.col("from_day").alias("day"), F.lit(1).alias("b"), F.lit(0).alias("o")),
                F.struct(F.date_add("to_day", 1).alias("day"), F.lit(-1).alias("b"), F.lit(0).alias("o")),
                F.struct(overdue_from.alias("day"), F.lit(0).alias("b"),
                         F.when(overdue_from <= F.col("to_day"), 1).otherwise(0).alias("o")),
                F.struct(F.date_add("to_day", 1).alias("day"), F.lit(0).alias("b"),
                         F.when(overdue_from <= F.col("to_day"), -1).otherwise(0).alias("o")),
            )
        ).alias("e"),
    )
    deltas = events.groupBy(*keys, F.col("e.day").alias("day")).agg(
        F.sum("e.b").alias("db"), F.sum("e.o").alias("do")
    )
    by_group = Window.partitionBy(*keys).orderBy("day")
    running = by_group.rowsBetween(Window.unboundedPreceding, 0)
    level = deltas.select(
        *keys,
        "day",
        F.sum("db").over(running).alias("n_backlog"),
        F.sum("do").over(running).alias("n_overdue"),
        F.lead("day").over(by_group).alias("next_day"),
    ).where((F.col("n_backlog") != 0) & (F.col("day") <= F.lit(last)))
    until = F.least(F.date_sub(F.coalesce("next_day", F.lit(last + dt.timedelta(days=1))), 1), F.lit(last))
    days = level.select(*keys, "n_backlog", "n_overdue", F.explode(F.sequence("day", until)).alias("report_date"))
    return days.select(
        "report_date",
        *keys,
        F.col("n_backlog").cast("bigint").alias("n_backlog"),
        F.col("n_overdue").cast("bigint").alias("n_overdue"),
        (F.col("n_overdue") / F.col("n_backlog")).cast("double").alias("overdue_share"),
    )
