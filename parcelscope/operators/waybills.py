"""Waybill operators: latest version per parcel, goods decoding, send times, amendments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.labels import goods_type_label
from parcelscope.operators.latest import latest_by

# Order that decides a parcel's latest waybill: entry time, batch, destination.
LATEST_WAYBILL_ORDER = ("entered_ms", "ingest_id", "dest_office")

_SENT_AT_FORM = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"


def latest_waybill(waybills: DataFrame, with_versions: bool = False) -> DataFrame:
    """One waybill per parcel: greatest by (entered_ms, ingest_id, dest_office), nulls lowest.

    With ``with_versions`` adds ``n_versions``, the parcel's number of rows.
    """
    extra = [F.count(F.lit(1)).alias("n_versions")] if with_versions else []
    return latest_by(waybills, keys=("parcel_id",), order=LATEST_WAYBILL_ORDER, extra_aggs=extra)


def goods_type_decode(waybills: DataFrame) -> DataFrame:
    """Rows per goods code (null included) with the decoded goods-type label."""
    counts = waybills.groupBy("goods_code").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("goods_code", goods_type_label("goods_code").alias("goods_type"), "n_rows")


def time_text_normalise(waybills: DataFrame) -> DataFrame:
    """Read the mixed readable send time as epoch milliseconds.

    Strict reading: exactly ``yyyy-MM-dd HH:mm:ss`` on a 24-hour clock, as UTC,
    else null (``sent_at_ts``).  Lenient reading (``sent_at_ms``): the strict
    value, else a signed whole number of digits taken as milliseconds, else 0.
    """
    text = F.col("sent_at")

    def part(i: int):
        return F.regexp_extract(text, _SENT_AT_FORM, i).try_cast("int")

    matches = text.rlike(_SENT_AT_FORM)
    ts = F.when(
        matches,
        F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC")),
    )
    digits = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
    ms = F.coalesce(F.unix_millis(ts), digits, F.lit(0).cast("bigint"))
    return waybills.select("parcel_id", "sent_at", ms.alias("sent_at_ms"), ts.alias("sent_at_ts"))


def waybill_readdress_history(waybills: DataFrame) -> DataFrame:
    """Parcels whose waybill rows name at least two different delivery offices."""
    first = F.min(
        F.struct(
            F.col("entered_ms").isNull(),
            F.col("entered_ms"),
            F.col("ingest_id").isNull(),
            F.col("ingest_id"),
            F.col("dest_office").isNull(),
            F.col("dest_office"),
        )
    )
    last = F.max(F.struct(*LATEST_WAYBILL_ORDER))
    out = waybills.groupBy("parcel_id").agg(
        first.alias("_f"),
        last.alias("_l"),
        F.count_distinct("dest_office").alias("n_dests"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return out.where(F.col("n_dests") >= 2).select(
        "parcel_id",
        F.col("_f.dest_office").alias("first_dest"),
        F.col("_l.dest_office").alias("last_dest"),
        "n_dests",
        "n_rows",
    )
