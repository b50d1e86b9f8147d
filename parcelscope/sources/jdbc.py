"""Database tables through Spark's JDBC source.

Reads are split on a numeric column into parallel range queries; writes append
with one connection per task and batched inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.times import ms_to_timestamp, utc_date_of_ms


def read_table_split(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table in ``partitions`` range queries over ``split_column``.

    Bounds only shape the ranges: rows outside them still land in the first or
    last range, so every row is read exactly once.
    """
    return spark.read.jdbc(
        url, table, column=split_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties or {},
    )


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 2000) -> None:
    """Append rows to a database table."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)


def source_waybill_rows(latest_waybills: DataFrame, write_ms: int) -> DataFrame:
    """Latest waybills shaped for the source table: timestamps, a send date, the write time."""
    return latest_waybills.select(
        "parcel_id",
        "origin_office",
        "dest_office",
        ms_to_timestamp("sent_ms").alias("sent_at"),
        F.col("fee").cast("double").alias("fee"),
        ms_to_timestamp("entered_ms").alias("entered_at"),
        F.col("weight").cast("double").alias("weight"),
        F.col("cod").cast("double").alias("cod"),
        "goods_code",
        utc_date_of_ms("sent_ms").alias("send_date"),
        ms_to_timestamp(F.lit(write_ms)).alias("updated_at"),
    )
