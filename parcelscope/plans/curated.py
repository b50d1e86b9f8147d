"""The clean lake: scans and waybills without copies, loaded day by day from the raw tables.

Each load takes the landing days that are not loaded yet.  Clean scans are stored by the day
of their event, and a load rewrites only the event days that its scans belong to; re-landed
copies keep their event time, so they always meet the copy stored before.  Clean waybills are
one row per parcel and are rewritten as a whole.  Scans without a usable status are set aside
as they came.

A load counts once its report is written, last of all.  What a stopped load left is never read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelscope.functions.numbers import text_to_int
from parcelscope.functions.times import day_key, key_of, parse_day_key, utc_date_of_ms
from parcelscope.operators.latest import latest_by
from parcelscope.operators.typed import type_scans, type_waybills
from parcelscope.operators.waybills import LATEST_WAYBILL_ORDER
from parcelscope.plans.lake import Lake
from parcelscope.session import run_folder
from parcelscope.sources.files import glob
from parcelscope.sources.lake import SCAN_SCHEMA
from parcelscope.sources.snapshots import complete_attempts, complete_days, read_snapshots, write_day_snapshot

SCAN_KEYS = ("parcel_id", "status", "event_ms")
SCAN_ORDER = ("ingest_id", "office", "courier")
CLEAN_SCANS = "parcel_id string, status int, event_ms bigint, office string, courier string, ingest_id bigint, day date"
CLEAN_WAYBILLS = (
    "parcel_id string, origin_office string, dest_office string, sent_ms bigint, fee bigint, entered_ms bigint, weight bigint, "
    "cod bigint, goods_code string, service_code string, ingest_id bigint, day date, send_date date"
)
REPORT = "table_name string, day date, n_read bigint, n_quarantined bigint, n_added bigint, n_changed bigint"


def _folders(spark: SparkSession, store: str, table: str) -> list[str]:
    """Folders that finished loads wrote for ``table``, oldest first."""
    loads = complete_days(spark, f"{store}/loads")
    return [folder for load, folder in sorted(complete_attempts(spark, f"{store}/{table}").items()) if load in loads]


def _read(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def clean_scans(spark: SparkSession, store: str, event_days: set[str] | None = None) -> DataFrame:
    """Scans without copies, of the given event days (``yyyyMMdd``, or ``none`` without a time) or all."""
    newest = {}
    for load in _folders(spark, store, "scans"):
        for folder in glob(spark, f"{load}/event_day=*"):
            newest[folder.rsplit("=", 1)[1]] = folder
    return _read(spark, [f for day, f in newest.items() if event_days is None or day in event_days], CLEAN_SCANS)


def clean_waybills(spark: SparkSession, store: str) -> DataFrame:
    """Each parcel's latest waybill."""
    return _read(spark, _folders(spark, store, "waybills")[-1:], CLEAN_WAYBILLS)


def quarantined_scans(spark: SparkSession, store: str) -> DataFrame:
    """Raw scans without a usable status, repeats included."""
    folders = _folders(spark, store, "quarantine")
    return spark.read.schema(SCAN_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCAN_SCHEMA)


def load_report(spark: SparkSession, store: str) -> DataFrame:
    """Rows read, set aside, added and changed for each table and landing day."""
    schema = spark.createDataFrame([], REPORT).schema
    return read_snapshots(spark, f"{store}/loads", schema).drop("partition")


def replacements(stored: DataFrame, landed: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """Rows that are or become their key's current row, in order of landing day.

    A landed row replaces the current one only if it is greater by ``order``.  ``is_stored``
    marks the rows held before, and ``is_new`` those of keys not held before.
    """
    best = latest_by(landed, (*keys, "day"), order)
    rows = stored.withColumn("is_stored", F.lit(True)).unionByName(best.withColumn("is_stored", F.lit(False)))
    # At most one row per landing day and key meets in a window.
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("_before", F.max(F.struct(*order)).over(earlier))
    is_new = F.col("_before").isNull()
    return ranked.where(is_new | (F.struct(*order) > F.col("_before"))).withColumn("is_new", is_new).drop("_before")


def _current(kept: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return latest_by(kept.drop("is_stored", "is_new"), keys, ("day",))


def _report(table: str, raw: DataFrame, kept: DataFrame, unusable: Column) -> DataFrame:
    read = raw.groupBy(parse_day_key("partition").alias("day")).agg(
        F.count(F.lit(1)).alias("n_read"), F.count_if(unusable).alias("n_quarantined")
    )
    gained = kept.where(~F.col("is_stored")).groupBy("day").agg(
        F.count_if("is_new").alias("n_added"), F.count_if(~F.col("is_new")).alias("n_changed")
    )
    return read.join(gained, "day", "left").select(
        F.lit(table).alias("table_name"), "day", "n_read", "n_quarantined",
        F.coalesce("n_added", F.lit(0)).alias("n_added"), F.coalesce("n_changed", F.lit(0)).alias("n_changed"),
    )


def load_new_days(lake: Lake, store: str, until: dt.date | None = None) -> None:
    """Load the landing days after the last load, up to ``until`` (default: the newest), into the clean tables."""
    spark = lake.spark
    until = until or lake.as_of()
    last_loaded = max(complete_days(spark, f"{store}/loads"), default="")
    new_days = (F.col("partition") > last_loaded) & (F.col("partition") <= key_of(until))
    raw_scans, raw_waybills = (lake.raw(name).where(new_days) for name in ("scans", "waybills"))
    if raw_scans.isEmpty() and raw_waybills.isEmpty():
        return
    unusable = text_to_int("status").isNull()
    write_day_snapshot(raw_scans.where(unusable), f"{store}/quarantine", until)

    event_day = F.coalesce(day_key(utc_date_of_ms("event_ms")), F.lit("none"))
    landed = type_scans(raw_scans)
    # One value for each day, whatever the number of scans.
    touched = {r[0] for r in landed.select(event_day).distinct().collect()}
    scans = replacements(clean_scans(spark, store, touched), landed, SCAN_KEYS, SCAN_ORDER).persist()
    waybills = replacements(clean_waybills(spark, store), type_waybills(raw_waybills), ("parcel_id",), LATEST_WAYBILL_ORDER).persist()
    try:
        by_day = _current(scans, SCAN_KEYS).withColumn("event_day", event_day).hint("rebalance", F.col("event_day"))
        write_day_snapshot(by_day, f"{store}/scans", until, by=("event_day",))
        write_day_snapshot(_current(waybills, ("parcel_id",)), f"{store}/waybills", until)
        report = _report("scans", raw_scans, scans, unusable).unionByName(
            _report("waybills", raw_waybills, waybills, F.lit(False))
        )
        write_day_snapshot(report, f"{store}/loads", until)
    finally:
        scans.unpersist()
        waybills.unpersist()


def curated_lake_load(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Load the raw days that ``store`` lacks into its clean tables and report what each day brought.

    Without ``store`` a fresh one is filled with every day.
    """
    lake = Lake(spark, root)
    store = store or run_folder(spark, "curated_lake")
    load_new_days(lake, store, lake.as_of(as_of))
    return load_report(spark, store)
