"""Tables that a stream keeps up to date: appended changes, and each key's newest one on reading.

Each micro-batch appends the rows it changed under ``<sink>/batch_id=<n>/``; the current
table is each key's row of its newest batch, or the greatest by columns that the caller names.  Now and then that table is stored as a day
snapshot under ``<sink>_base``, so that a read needs only the snapshot and later batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from parcelscope.operators.latest import latest_by
from parcelscope.sources.files import exists
from parcelscope.sources.snapshots import complete_days, read_day_snapshot, write_day_snapshot


def append_batches(
    sink: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to its own ``batch_id`` folder.

    A batch that runs again after a failure appends the same rows again, which changes nothing on reading.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(sink)

    return write


def _changes(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The newest snapshot and all changes after it, each row with its batch."""
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    log = spark.read.schema(full).parquet(sink) if exists(spark, sink) else spark.createDataFrame([], full)
    days = complete_days(spark, f"{sink}_base")
    if not days:
        return log
    base = read_day_snapshot(spark, f"{sink}_base", max(days), full)
    covered = base.agg(F.max("batch_id")).first()[0]
    return base.unionByName(log.where(F.col("batch_id") > covered))


def current_rows(
    spark: SparkSession,
    sink: str,
    keys: tuple[str, ...],
    schema: StructType,
    before: int | None = None,
    only: DataFrame | None = None,
    order: tuple[str, ...] = ("batch_id",),
) -> DataFrame:
    """The current table: each key's greatest row by ``order``, which is that of its newest batch.

    With ``before``, the table as that batch found it, which must be the newest batch or the next.
    With ``only``, a table of keys, just their rows.
    """
    changes = _changes(spark, sink, schema)
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    if only is not None:
        # Keys that a batch touched may be many: they meet their rows in the tasks, not by way of Spark's driver.
        changes = changes.join(only.hint("merge"), list(keys), "left_semi")
    return latest_by(changes, keys, order).select(*schema.names)


def store_base(
    spark: SparkSession, sink: str, keys: tuple[str, ...], schema: StructType, order: tuple[str, ...] = ("batch_id",)
) -> None:
    """Store the current table without the newest batch, which may yet run again, for faster reads."""
    changes = _changes(spark, sink, schema)
    newest = changes.agg(F.max("batch_id")).first()[0]
    earlier = changes.where(F.col("batch_id") < newest)
    if newest is not None and not earlier.isEmpty():
        write_day_snapshot(latest_by(earlier, keys, order), f"{sink}_base", dt.datetime.now(dt.timezone.utc).date())


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing failures."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
