"""Streaming backlog: scans and waybills consumed as they land.

Both landing streams are mapped to one shape and aggregated per parcel in the
state store: whether any scan excludes it, its latest scan and its latest
waybill (look-backs are unbounded here).  Each micro-batch decides, for the
parcels it touched, whether they are backlog and appends that decision with
the enriched detail to a change log.  A parcel closed once stays closed.

With a summary sink, each micro-batch also updates the per-group counts in
place: it reads the touched parcels' previous decisions (from earlier batches
only), and appends one net change per (branch, office, goods type) group.  A
group's count is the sum of its changes; a re-run batch writes the same one
row per group again, which the reader collapses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from parcelscope.operators.parcels import LATEST_SCAN_ORDER, excludes
from parcelscope.operators.typed import type_scans, type_waybills
from parcelscope.plans.backlog import backlog_summary_of, detail_projection, enrich_backlog
from parcelscope.plans.incremental import DETAIL_SCHEMA
from parcelscope.plans.series import WAYBILL_FIELDS
from parcelscope.policy import DEFAULT_POLICY, Policy
from parcelscope.sources.files import exists
from parcelscope.sources.lake import SCAN_SCHEMA, WAYBILL_SCHEMA
from parcelscope.streaming.changelog import append_batches, current_rows, store_base

LOG_SCHEMA = StructType(list(DETAIL_SCHEMA.fields) + [StructField("in_backlog", BooleanType())])


def parcel_updates(scans: DataFrame, waybills: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-parcel running state from typed scan and waybill streams (or tables)."""
    scan_struct = F.struct(*LATEST_SCAN_ORDER)
    wb_struct = F.struct(*WAYBILL_FIELDS)
    s = scans.select(
        "parcel_id",
        excludes(policy).alias("x"),
        scan_struct.alias("s"),
        F.lit(None).cast(waybills.select(wb_struct).schema[0].dataType).alias("w"),
    )
    w = waybills.select(
        "parcel_id",
        F.lit(None).cast("boolean").alias("x"),
        F.lit(None).cast(scans.select(scan_struct).schema[0].dataType).alias("s"),
        wb_struct.alias("w"),
    )
    return s.unionByName(w).groupBy("parcel_id").agg(
        F.bool_or("x").alias("x"), F.max("s").alias("s"), F.max("w").alias("w")
    )


def decide(updates: DataFrame, directory: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Backlog decision and enriched detail for updated parcels."""
    in_backlog = F.coalesce(
        ~F.coalesce(F.col("x"), F.lit(False))
        & (F.col("s.status") == policy.backlog_status)
        & F.col("s.event_ms").isNotNull()
        & (F.col("s.office") == F.col("w.dest_office")),
        F.lit(False),
    )
    flat = updates.select(
        "parcel_id",
        F.col("s.status").alias("status"),
        F.col("s.office").alias("current_office"),
        F.col("s.event_ms").alias("last_event_ms"),
        *[F.col(f"w.{c}").alias(c) for c in WAYBILL_FIELDS],
        in_backlog.alias("in_backlog"),
    )
    return detail_projection(enrich_backlog(flat, directory), as_of, policy, keep=("in_backlog",))


SUMMARY_KEYS = ("current_branch", "current_office", "goods_type")
CHANGES_SCHEMA = StructType(
    [StructField(k, StringType()) for k in SUMMARY_KEYS]
    + [StructField("delta", LongType()), StructField("batch_id", LongType())]
)


def batch_writer(
    spark: SparkSession,
    directory: DataFrame,
    as_of: dt.date,
    sink: str,
    summary_sink: str | None = None,
    base_every: int = 100,
):
    """The ``foreachBatch`` function of the stream: (updated parcels, batch id).

    Before every ``base_every``-th batch it stores the backlog so far, which keeps later reads short.
    """
    detail_log = append_batches(sink, lambda batch: decide(batch, directory, as_of))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % base_every == 0:
            store_base(spark, sink, ("parcel_id",), LOG_SCHEMA)
        if summary_sink is None:
            detail_log(batch, batch_id)
            return
        decided = decide(batch, directory, as_of).persist()
        try:
            touched = decided.select("parcel_id")
            before = current_rows(spark, sink, ("parcel_id",), LOG_SCHEMA, before=batch_id, only=touched)
            old = before.where("in_backlog")
            new = decided.where("in_backlog")
            changes = (
                old.select(*SUMMARY_KEYS, F.lit(-1).alias("delta"))
                .unionByName(new.select(*SUMMARY_KEYS, F.lit(1).alias("delta")))
                .groupBy(*SUMMARY_KEYS)
                .agg(F.sum("delta").cast("bigint").alias("delta"))
                .where(F.col("delta") != 0)
            )
            changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(
                "batch_id"
            ).parquet(summary_sink)
            decided.drop("batch_id").withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
                "append"
            ).partitionBy("batch_id").parquet(sink)
        finally:
            decided.unpersist()

    return write


def start_backlog_stream(
    spark: SparkSession,
    scans_source: str,
    waybills_source: str,
    directory: DataFrame,
    sink: str,
    checkpoint: str,
    as_of: dt.date,
    max_files_per_trigger: int | None = None,
    summary_sink: str | None = None,
) -> StreamingQuery:
    """Start the backlog stream over landing files (drains what is there, then stops).

    With ``summary_sink``, group counts are maintained there as well.
    """

    def stream(path, schema):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    updates = parcel_updates(
        type_scans(stream(scans_source, SCAN_SCHEMA)), type_waybills(stream(waybills_source, WAYBILL_SCHEMA))
    )
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(spark, directory, as_of, sink, summary_sink))
        .trigger(availableNow=True)
        .start()
    )


def read_backlog_stream(spark: SparkSession, sink: str) -> DataFrame:
    """Current backlog detail from the stream's change log."""
    current = current_rows(spark, sink, ("parcel_id",), LOG_SCHEMA)
    return current.where("in_backlog").drop("in_backlog")


def read_backlog_stream_summary(spark: SparkSession, sink: str) -> DataFrame:
    """Backlog summary recomputed from the stream's current detail: one row per group."""
    return backlog_summary_of(read_backlog_stream(spark, sink))


def read_summary_counts(spark: SparkSession, summary_sink: str, report_date: dt.date) -> DataFrame:
    """Group counts maintained in place by the stream: one row per non-empty group."""
    changes = (
        spark.read.schema(CHANGES_SCHEMA).parquet(summary_sink)
        if exists(spark, summary_sink)
        else spark.createDataFrame([], CHANGES_SCHEMA)
    ).dropDuplicates(["batch_id", *SUMMARY_KEYS])
    counts = changes.groupBy(*SUMMARY_KEYS).agg(F.sum("delta").cast("bigint").alias("parcel_count"))
    return counts.where(F.col("parcel_count") > 0).select(
        F.lit(report_date).alias("report_date"), *SUMMARY_KEYS, "parcel_count"
    )


def store_backlog_base(spark: SparkSession, sink: str) -> None:
    """Store the backlog so far, so that later reads skip the batches it came from."""
    store_base(spark, sink, ("parcel_id",), LOG_SCHEMA)
