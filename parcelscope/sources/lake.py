"""The raw lake: fixed all-text schemas and day-partitioned reads.

Raw tables land as Parquet with every column as nullable text, one ``partition``
value (the landing day, ``yyyyMMdd``) per row.  A dataset may be one Parquet
file holding a ``partition`` column or a folder of ``partition=yyyyMMdd`` day
folders; both are read the same way and a day window is a filter on
``partition``, which Spark turns into partition pruning for folders and into a
pushed-down row-group filter for files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from parcelscope.functions.times import window_keys


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


SCAN_COLUMNS = ("parcel_id", "status", "event_ms", "office", "courier", "ingest_id")
WAYBILL_COLUMNS = (
    "parcel_id",
    "origin_office",
    "dest_office",
    "sent_ms",
    "fee",
    "entered_ms",
    "weight",
    "cod",
    "goods_code",
    "service_code",
    "sent_at",
    "ingest_id",
)
OFFICE_COLUMNS = ("office", "branch", "district", "district_name")
PACKAGE_COLUMNS = ("parcel_id", "child_id")

SCAN_SCHEMA = _text(*SCAN_COLUMNS, "partition")
WAYBILL_SCHEMA = _text(*WAYBILL_COLUMNS, "partition")
OFFICE_SCHEMA = _text(*OFFICE_COLUMNS)
PACKAGE_SCHEMA = _text(*PACKAGE_COLUMNS)
LEDGER_SCHEMA = StructType(
    [
        StructField("report_date", DateType(), True),
        StructField("metric", StringType(), True),
        StructField("version", LongType(), True),
        StructField("updated_ms", LongType(), True),
    ]
)

TABLE_SCHEMAS = {
    "scans": SCAN_SCHEMA,
    "waybills": WAYBILL_SCHEMA,
    "offices": OFFICE_SCHEMA,
    "packages": PACKAGE_SCHEMA,
    "version_ledger": LEDGER_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a named table under a dataset root: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named raw table under ``root`` with its fixed schema."""
    return read_with_schema(spark, table_path(root, name), TABLE_SCHEMAS[name])


def read_with_schema(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read Parquet with a fixed schema; upper- or lower-case file columns both resolve."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schema).parquet(*paths)


def in_day_window(df: DataFrame, as_of: str | dt.date, n_days: int, column: str = "partition") -> DataFrame:
    """Keep rows whose landing day lies in the ``n_days`` days ending on ``as_of``.

    Selection is by landing day only, never by event time; days without data are
    simply absent, and days after ``as_of`` are never read.
    """
    lo, hi = window_keys(as_of, n_days)
    return df.where(F.col(column).between(lo, hi))


def until_day(df: DataFrame, as_of: str | dt.date, column: str = "partition") -> DataFrame:
    """Keep rows landed on or before ``as_of`` (what a run on that day could see)."""
    _, hi = window_keys(as_of, 1)
    return df.where(F.col(column) <= hi)


def partition_window_read(
    spark: SparkSession, root: str, name: str, as_of: str | dt.date, n_days: int
) -> DataFrame:
    """Rows of the last ``n_days`` landing days of a raw table, today included."""
    return in_day_window(read_table(spark, root, name), as_of, n_days)


def read_office_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an office directory kept as CSV with a header, with the fixed text schema.

    Surrounding spaces are kept: names are compared exactly.
    """
    return (
        spark.read.schema(OFFICE_SCHEMA)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
