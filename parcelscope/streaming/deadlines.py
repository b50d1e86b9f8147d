"""Alarms for parcels that an office received and did not move on in time.

Scans are read as they land.  Each batch keeps, in one table for the next, the scans
that can still change an alarm.  Its clock is the newest landing day: an alarm is
raised when its deadline passes, not when the parcel is scanned again.  A later scan
closes the alarm, and a scan that lands late can show that there was no reason for it
and withdraws it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelscope.functions.times import MS_PER_DAY, MS_PER_HOUR, floor_div
from parcelscope.operators.typed import type_scans
from parcelscope.policy import STATUS_HANDOVER_CREATED, STATUS_HANDOVER_RECEIVED
from parcelscope.sources.files import exists, glob
from parcelscope.sources.lake import SCAN_SCHEMA
from parcelscope.sources.snapshots import new_attempt_id
from parcelscope.streaming.unregistered import LATE_DAYS, land_closing_row, on_time

# ``standing`` is false where an alarm is withdrawn; the greatest ``revision`` of an alarm counts.
CHANGES = "parcel_id string, received_ms bigint, office string, deadline_ms bigint, moved_ms bigint, standing boolean, revision bigint"
# A scan with the alarm that stands for it, the one told before, whether a later batch needs it, and the clock.
_ALARM = "struct<office: string, moved_ms: bigint>"
WATCHED = (
    "parcel_id string, event_ms bigint, status int, ingest_id bigint, office string, courier string, "
    f"alarm {_ALARM}, told {_ALARM}, open boolean, clock_ms bigint"
)


def due_alarms(scans: dict, shift_ms: int, clock_ms: int) -> dict[int, list]:
    """The rule of :func:`watch` for one parcel: reception time to [office, time of the next scan or None].

    ``scans`` maps (time, status) to (batch, office, courier).
    """
    alarms = {}
    order = sorted(scans)
    for scan, following in zip(order, [*order[1:], None]):
        late_from = following[0] if following else clock_ms
        if scan[1] == STATUS_HANDOVER_RECEIVED and late_from > scan[0] + shift_ms:
            alarms[scan[0]] = [scans[scan][1], following[0] if following else None]
    return alarms


def _can_change(event_ms: Column, clock_ms: Column) -> Column:
    """Whether scans as old as this one can still land."""
    return (floor_div(event_ms, MS_PER_DAY) + LATE_DAYS + 1) * MS_PER_DAY > clock_ms


def watch(scans: DataFrame, shift_ms: int, clock_ms: int) -> DataFrame:
    """Each scan once, with its alarm at ``clock_ms``: the office and the time of the next scan, if any.

    ``scans`` has parcel_id, event_ms, status, ingest_id, office, courier and ``told``,
    the alarm told before (null for new scans).  ``open`` marks what can still change an
    alarm: recent scans, and receptions whose next scan is recent or missing.
    """
    clock = F.lit(clock_ms).cast("bigint")
    copy = F.max(F.struct("ingest_id", "office", "courier")).alias("copy")
    once = scans.groupBy("parcel_id", "event_ms", "status").agg(copy, F.max("told").alias("told"))
    following = F.lead("event_ms").over(Window.partitionBy("parcel_id").orderBy("event_ms", "status"))
    received = F.col("status") == STATUS_HANDOVER_RECEIVED
    late = received & (F.coalesce("following", clock) > F.col("event_ms") + shift_ms)
    unsettled = F.col("following").isNull() | _can_change(F.col("following"), clock)
    return once.withColumn("following", following).select(
        "parcel_id", "event_ms", "status", "copy.*",
        F.when(late, F.struct(F.col("copy.office").alias("office"), F.col("following").alias("moved_ms"))).alias("alarm"),
        "told", (_can_change(F.col("event_ms"), clock) | (received & unsettled)).alias("open"), clock.alias("clock_ms"),
    )


def _watched_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """What the newest batch before ``batch_id`` left: its newest complete attempt."""
    found = {}
    for marker in glob(spark, f"{folder}/batch=*/attempt=*/_SUCCESS"):
        path = marker.removesuffix("/_SUCCESS")
        batch, attempt = path.rsplit("/batch=", 1)[1].split("/attempt=")
        found[int(batch), attempt] = path
    earlier = [key for key in found if key[0] < batch_id]
    return spark.read.schema(WATCHED).parquet(found[max(earlier)]) if earlier else spark.createDataFrame([], WATCHED)


def _batch_writer(spark: SparkSession, sink: str, shift_ms: int) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the stream.

    A batch that runs again after a failure starts from the same table and tells the same changes again.
    """
    folder = f"{sink}_watched"

    def write(batch: DataFrame, batch_id: int) -> None:
        before = _watched_before(spark, folder, batch_id)
        clock_before = before.agg(F.max("clock_ms")).first()[0]
        if clock_before is not None:
            batch = batch.where(F.col("landed_ms") > clock_before)
        newest = batch.agg(F.max("landed_ms")).first()[0]
        if newest is None:
            return
        # One second less than the newest day, so that a day can arrive in several parts.
        clock_ms = newest - 1000
        columns = ["parcel_id", "event_ms", "status", "ingest_id", "office", "courier"]
        known = before.where("open").select(*columns, F.col("alarm").alias("told"))
        new = batch.select(*columns, F.lit(None).cast(_ALARM).alias("told"))
        changed = ~F.col("alarm").eqNullSafe(F.col("told"))
        path = f"{folder}/batch={batch_id}/attempt={new_attempt_id()}"
        watch(known.unionByName(new), shift_ms, clock_ms).where(F.col("open") | changed).write.parquet(path)
        alarm = F.coalesce("alarm", "told")
        spark.read.schema(WATCHED).parquet(path).where(changed).select(
            "parcel_id", F.col("event_ms").alias("received_ms"), alarm["office"].alias("office"),
            (F.col("event_ms") + shift_ms).alias("deadline_ms"), alarm["moved_ms"].alias("moved_ms"),
            F.col("alarm").isNotNull().alias("standing"), F.lit(batch_id).cast("bigint").alias("revision"),
        ).write.mode("append").parquet(sink)

    return write


def start_deadline_alarms(spark: SparkSession, scans: str, sink: str, checkpoint: str, hours: int = 24) -> StreamingQuery:
    """Start the stream over landing files (drains what is there; a restart goes on where it stopped).

    A parcel must move on within ``hours`` of each handover received.  Files must land
    in order of their day, which is the stream's clock: deadlines pass when a later day
    lands.  Scans without a time or landing more than ``LATE_DAYS`` after it are ignored.
    ``<sink>_watched`` holds the parcels' scans of the last days and unmoved receptions,
    one table for each batch; a batch needs only the table before it.
    """
    handled = type_scans(spark.readStream.schema(SCAN_SCHEMA).parquet(scans)).where(
        on_time(F.col("event_ms")) & (F.col("status") >= STATUS_HANDOVER_CREATED)
    ).withColumn("landed_ms", F.unix_date("day").cast("bigint") * MS_PER_DAY)
    return (
        handled.writeStream.foreachBatch(_batch_writer(spark, sink, hours * MS_PER_HOUR))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def land_closing_scan(spark: SparkSession, scans: str, end_ms: int) -> None:
    """End the stream: with this scan every deadline before ``end_ms`` passes, though nothing else arrives."""
    land_closing_row(spark, scans, SCAN_SCHEMA, end_ms, "event_ms", {"status": str(STATUS_HANDOVER_CREATED)})


def read_deadline_alarms(spark: SparkSession, sink: str, end_ms: int) -> DataFrame:
    """Alarms with a deadline before ``end_ms``, with the time the parcel moved on (null: not yet)."""
    alarm = F.max_by(F.struct("office", "deadline_ms", "moved_ms", "standing"), "revision").alias("alarm")
    changes = spark.read.schema(CHANGES).parquet(sink) if exists(spark, sink) else spark.createDataFrame([], CHANGES)
    newest = changes.groupBy("parcel_id", "received_ms").agg(alarm)
    return newest.where((F.col("alarm.deadline_ms") < end_ms) & F.col("alarm.standing")).select(
        "parcel_id", "received_ms", "alarm.office", "alarm.deadline_ms", "alarm.moved_ms"
    )
