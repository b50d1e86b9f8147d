"""Web pages in WARC archives, each payload stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.storage import stored
from parcelscope.llm.warc import COLUMNS, WarcDataSource

ID_PREFIX = "urn:page:"


def archive_records(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Archive records of pages (page_id, url, html); a null html counts as empty.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the
    smallest page_id is a response and the others revisit it.  Rows that repeat
    that page_id with the same payload are responses too; pages without an id
    revisit one with an id, and are responses where there is none.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("bigint").alias("payload_length")
    )
    # Only payloads that occur under several ids are looked up.  Stored, their size is known, and if
    # they are few the pages need not be moved.
    firsts = stored(rows.where(F.col("payload_length") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last"), F.count_if(F.col("page_id").isNull()).alias("unnamed")
    ).where("first < last OR (first IS NOT NULL AND unnamed > 0)").select("digest", "first"), "payloads")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return rows.join(firsts, "digest", "left").select(
        F.concat(F.lit(ID_PREFIX), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(again, F.concat(F.lit(ID_PREFIX), "first")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_length",
        F.when(~again, F.col("payload")).alias("payload"),
    ).select(*COLUMNS)


def write_archives(pages: DataFrame, path: str) -> None:
    pages.sparkSession.dataSource.register(WarcDataSource)
    archive_records(pages).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The archived pages: page_id, payload_bytes, payload_digest, record_type, refers_to, target_uri and payload.

    Size and digest are measured on the payload; a revisit has those its headers give.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")  # the reader needs it

    def page(column: str):
        return F.expr(f"try_cast(substring({column}, {len(ID_PREFIX) + 1}) AS bigint)")

    return spark.read.format("warc").load(path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "target_uri", "payload",
    )
