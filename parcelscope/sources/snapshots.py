"""Day snapshots: each day's checkpoint in its own folder, replaced by newer complete writes.

Layout: ``<root>/partition=yyyyMMdd/attempt=<ms>-<id>/``.  Every write goes to a
fresh attempt folder, and Spark's output committer marks it complete with a
``_SUCCESS`` file only after all tasks have committed.  Readers take, per day,
the newest complete attempt, so a write that stops half way is never seen, a
rerun replaces the day, and other days are untouched.  Nothing is deleted;
superseded attempts can be vacuumed by retention housekeeping.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelscope.functions.times import as_date, key_of
from parcelscope.sources.files import glob

_MARKER = re.compile(r"/partition=(\d{8})/attempt=([^/]+)/_SUCCESS$")


def new_attempt_id() -> str:
    """Attempt folder name that sorts by creation time."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def day_folder(root: str, day: dt.date | str) -> str:
    return f"{root.rstrip('/')}/partition={key_of(as_date(day))}"


def write_day_snapshot(df: DataFrame, root: str, day: dt.date | str, by: tuple[str, ...] = ()) -> str:
    """Write ``df``, in folders by the columns ``by``, as the snapshot of ``day``; returns the attempt folder written."""
    path = f"{day_folder(root, day)}/attempt={new_attempt_id()}"
    df.write.mode("errorifexists").partitionBy(*by).parquet(path)
    return path


def complete_attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """Newest complete attempt folder per day key."""
    newest: dict[str, tuple[str, str]] = {}
    for marker in glob(spark, f"{root.rstrip('/')}/partition=*/attempt=*/_SUCCESS"):
        m = _MARKER.search(marker)
        if not m:
            continue
        day, attempt = m.group(1), m.group(2)
        if day not in newest or attempt > newest[day][0]:
            newest[day] = (attempt, marker[: -len("/_SUCCESS")])
    return {day: folder for day, (_, folder) in newest.items()}


def complete_days(spark: SparkSession, root: str) -> set[str]:
    return set(complete_attempts(spark, root))


def read_day_snapshot(spark: SparkSession, root: str, day: dt.date | str, schema: StructType) -> DataFrame | None:
    """The newest complete snapshot of ``day``, or None when the day has none."""
    folder = complete_attempts(spark, root).get(key_of(as_date(day)))
    if folder is None:
        return None
    return spark.read.schema(schema).parquet(folder)


def read_snapshots(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every day's newest complete snapshot, with its day key as ``partition`` (text)."""
    folders = [f for _, f in sorted(complete_attempts(spark, root).items())]
    if not folders:
        return spark.createDataFrame([], schema).withColumn("partition", F.lit(None).cast("string"))
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/partition=([0-9]{8})/", 1)
    return spark.read.schema(schema).parquet(*folders).withColumn("partition", day)


def newest_common_day(spark: SparkSession, roots: list[str], as_of: dt.date | str, max_days: int = 999) -> dt.date:
    """Newest day on or before ``as_of`` (within ``max_days``) complete under every root.

    Raises ``LookupError`` when there is none, rather than returning nothing.
    """
    end = as_date(as_of)
    lo = key_of(end - dt.timedelta(days=max_days - 1))
    common = set.intersection(*[complete_days(spark, r) for r in roots]) if roots else set()
    eligible = [d for d in common if lo <= d <= key_of(end)]
    if not eligible:
        raise LookupError(f"no complete snapshot on or before {end} under {roots}")
    return dt.datetime.strptime(max(eligible), "%Y%m%d").date()
