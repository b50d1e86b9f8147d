"""The publication ledger: versions per metric, allocation, listing and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parcelscope.functions.times import as_date, ms_of, utc_text_of_ms
from parcelscope.plans.lake import Lake
from parcelscope.policy import BACKLOG_METRIC
from parcelscope.sources.lake import LEDGER_SCHEMA


def max_versions(ledger: DataFrame, metrics: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Highest version per metric and the greatest report date among its rows.

    Metrics listed in ``metrics`` that have no rows get version 0 and no date.
    """
    found = ledger.groupBy("metric").agg(F.max(F.struct("version", "report_date")).alias("_m"))
    found = found.select("metric", F.col("_m.version").alias("max_version"), F.col("_m.report_date").alias("max_date"))
    if not metrics:
        return found
    spark = ledger.sparkSession
    asked = spark.createDataFrame([(m,) for m in metrics], StructType([StructField("metric", StringType())]))
    return found.join(asked, "metric", "full").select(
        "metric", F.coalesce("max_version", F.lit(0)).cast("bigint").alias("max_version"), "max_date"
    )


def next_version(ledger: DataFrame, metric: str) -> int:
    """One more than the metric's highest version, or 1 for a metric with none."""
    top = ledger.where(F.col("metric") == metric).agg(F.max("version")).first()[0]
    return (top or 0) + 1


def ledger_row(spark: SparkSession, report_date: dt.date, metric: str, version: int, updated_ms: int) -> DataFrame:
    """A one-row ledger DataFrame."""
    return spark.createDataFrame([(report_date, metric, version, updated_ms)], LEDGER_SCHEMA)


def default_run_ms(day: dt.date) -> int:
    """Run time used when none is given: midnight UTC after the report day."""
    return ms_of(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))


def max_version_lookup(spark: SparkSession, root: str, metrics: tuple[str, ...] = (BACKLOG_METRIC,)) -> DataFrame:
    """Each metric's highest published version and its report date."""
    return max_versions(Lake(spark, root).ledger(), metrics)


def version_allocation(
    spark: SparkSession,
    root: str,
    metric: str = BACKLOG_METRIC,
    as_of: str | None = None,
    run_ms: int | None = None,
) -> DataFrame:
    """The ledger row a new publication of ``metric`` would append."""
    lake = Lake(spark, root)
    day = lake.as_of(as_of)
    ledger = lake.ledger()
    top = ledger.where(F.col("metric") == metric).agg(F.max("version").alias("v"))
    t = run_ms if run_ms is not None else default_run_ms(day)
    return top.select(
        F.lit(day).alias("report_date"),
        F.lit(metric).alias("metric"),
        (F.coalesce("v", F.lit(0)) + 1).cast("bigint").alias("version"),
        F.lit(t).cast("bigint").alias("updated_ms"),
    )


def old_version_listing(
    spark: SparkSession, root: str, metric: str = BACKLOG_METRIC, before: str | None = None
) -> DataFrame:
    """Versions of ``metric`` published before a day (default: the first day of the run month)."""
    lake = Lake(spark, root)
    day = as_date(before) if before else lake.as_of().replace(day=1)
    rows = lake.ledger().where((F.col("metric") == metric) & (F.col("report_date") < F.lit(day)))
    return rows.groupBy("version").agg(F.max("report_date").alias("report_date"))


def freshness(ledger: DataFrame) -> DataFrame:
    """Per metric: highest version, its latest write time and that time as UTC text."""
    top = ledger.groupBy("metric").agg(F.max(F.struct("version", "updated_ms")).alias("_m"))
    return top.select(
        "metric",
        F.col("_m.version").alias("version"),
        F.col("_m.updated_ms").alias("updated_ms"),
        utc_text_of_ms(F.col("_m.updated_ms")).alias("updated_at"),
    )


def freshness_report(spark: SparkSession, root: str) -> DataFrame:
    """When each metric was last published, as a readable UTC time."""
    return freshness(Lake(spark, root).ledger())


