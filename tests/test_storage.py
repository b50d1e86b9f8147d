import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelscope.plans.history import partition_window_read, scan_typing
from parcelscope.sources.files import glob
from parcelscope.sources.landing import land_scans, read_current_landing
from parcelscope.sources.lake import read_table
from parcelscope.sources.snapshots import (
    newest_common_day,
    read_day_snapshot,
    read_snapshots,
    write_day_snapshot,
)
from parcelscope.operators.typed import type_scans

SCHEMA = "k string, v long"
D1, D2 = dt.date(2026, 11, 29), dt.date(2026, 11, 30)


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_day_snapshot_replaces_only_its_day(spark):
    root = _scratch()
    write_day_snapshot(spark.createDataFrame([("a", 1)], SCHEMA), root, D1)
    write_day_snapshot(spark.createDataFrame([("b", 2)], SCHEMA), root, D2)
    write_day_snapshot(spark.createDataFrame([("c", 3), ("d", 4)], SCHEMA), root, D2)
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = sorted((r.partition, r.k) for r in read_snapshots(spark, root, schema).collect())
    assert rows == [("20261129", "a"), ("20261130", "c"), ("20261130", "d")]


def test_empty_write_leaves_an_empty_complete_day(spark):
    root = _scratch()
    schema = spark.createDataFrame([], SCHEMA).schema
    write_day_snapshot(spark.createDataFrame([("a", 1)], SCHEMA), root, D2)
    write_day_snapshot(spark.createDataFrame([], SCHEMA), root, D2)
    assert read_day_snapshot(spark, root, D2, schema).count() == 0


def test_unfinished_snapshot_is_skipped(spark):
    one, two = _scratch(), _scratch()
    for day in (D1, D2):
        write_day_snapshot(spark.createDataFrame([("a", 1)], SCHEMA), one, day)
        write_day_snapshot(spark.createDataFrame([("a", 1)], SCHEMA), two, day)
    # Remove the completion mark this test just wrote: the day becomes unfinished.
    marker = glob(spark, f"{two}/partition=20261130/attempt=*/_SUCCESS")[0]
    os.remove(marker.replace("file:", ""))
    assert newest_common_day(spark, [one, two], D2) == D1
    with pytest.raises(LookupError):
        newest_common_day(spark, [one, two], D1 - dt.timedelta(days=1))


def test_landing_round_trip(spark, sf0001):
    typed = type_scans(read_table(spark, sf0001, "scans")).where(F.col("event_ms").isNotNull())
    root = _scratch()
    land_scans(typed, root, 1000)
    land_scans(typed, root, 2000)
    landed = read_current_landing(spark, root)
    assert landed.where(F.col("ingest_id") != "2000.0").count() == 0
    back = type_scans(landed).drop("day")
    expected = typed.withColumn("ingest_id", F.lit(2000).cast("bigint")).drop("day")
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    bad_day = landed.where(F.col("partition") != F.date_format(F.timestamp_millis(
        F.col("event_ms").cast("decimal(20,1)").cast("bigint")), "yyyyMMdd"))
    assert bad_day.count() == 0


def test_typing_keeps_every_row_with_a_status(spark, odd):
    raw = read_table(spark, odd, "scans")
    typed = scan_typing(spark, odd)
    assert typed.count() == raw.where(
        F.trim("status").try_cast("decimal(38,18)").isNotNull()).count()


def test_run_day_of_a_folder_lake_comes_from_folder_names(spark, sf0001):
    from parcelscope.plans.backlog import backlog_detail
    from parcelscope.plans.lake import Lake

    root = _scratch()
    for name in ("scans", "waybills"):
        read_table(spark, sf0001, name).write.partitionBy("partition").parquet(f"{root}/{name}.parquet")
    read_table(spark, sf0001, "offices").write.parquet(f"{root}/offices.parquet")
    lake = Lake(spark, root)
    assert lake.as_of() == Lake(spark, sf0001).as_of()
    assert lake.first_day() == Lake(spark, sf0001).first_day()
    folder = backlog_detail(spark, root)
    single = backlog_detail(spark, sf0001)
    assert folder.exceptAll(single).count() == 0 and single.exceptAll(folder).count() == 0


def test_office_csv_reads_like_the_parquet_directory(spark, sf0001):
    from parcelscope.operators.typed import load_offices
    from parcelscope.sources.lake import read_office_csv

    folder = f"{_scratch()}/offices_csv"
    raw = read_table(spark, sf0001, "offices")
    raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(folder)
    a = load_offices(read_office_csv(spark, folder))
    b = load_offices(raw)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
