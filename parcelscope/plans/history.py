"""Jobs over the scan and waybill history: typing, deduplication and parcel state.

Each job takes the session and a dataset root and returns a DataFrame; none of
them collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators import parcels, waybills
from parcelscope.operators.geography import office_geography_enrich as enrich
from parcelscope.operators.typed import load_offices, type_scans, type_waybills
from parcelscope.plans.lake import Lake
from parcelscope.sources.lake import partition_window_read as read_window


def scan_typing(spark: SparkSession, root: str) -> DataFrame:
    """All scans with status, event time and batch id parsed; scans without status dropped."""
    return type_scans(Lake(spark, root).raw("scans"))


def waybill_typing(spark: SparkSession, root: str) -> DataFrame:
    """All waybills with times, money and weight parsed, plus the UTC send date."""
    return type_waybills(Lake(spark, root).raw("waybills"))


def office_directory_load(spark: SparkSession, root: str) -> DataFrame:
    """The office directory, one row per office code, conflicts resolved."""
    return load_offices(Lake(spark, root).raw("offices"))


def partition_window_read(spark: SparkSession, root: str, as_of: str | None = None, n_days: int = 60) -> DataFrame:
    """Raw scans of the last ``n_days`` landing days, today included."""
    lake = Lake(spark, root)
    return read_window(spark, root, "scans", lake.as_of(as_of), n_days)


def scan_replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per (parcel, status, event time): the newest batch's copy."""
    return parcels.scan_replay_dedup(Lake(spark, root).scans())


def latest_waybill(spark: SparkSession, root: str) -> DataFrame:
    """Each parcel's latest waybill with its number of waybill rows."""
    return waybills.latest_waybill(Lake(spark, root).waybills(), with_versions=True)


def closed_parcel_removal(spark: SparkSession, root: str) -> DataFrame:
    """Scans of parcels that were never out for delivery, delivered, cancelled or returned."""
    return parcels.closed_parcel_removal(Lake(spark, root).scans())


def current_parcel_state(spark: SparkSession, root: str) -> DataFrame:
    """Each parcel's current status, office and time: those of its latest scan."""
    return parcels.current_parcel_state(Lake(spark, root).scans())


def disqualified_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Parcels with the disqualifying or closing statuses they ever carried."""
    return parcels.disqualified_parcels(Lake(spark, root).scans())


def first_dispatch_office(spark: SparkSession, root: str) -> DataFrame:
    """For parcels past out-for-delivery, the office of their earliest 500 scan."""
    return parcels.first_dispatch_office(Lake(spark, root).scans())


def parcel_histories(spark: SparkSession, root: str) -> DataFrame:
    """Each parcel's deduplicated scans as one list, newest first."""
    return parcels.parcel_histories(parcels.scan_replay_dedup(Lake(spark, root).scans()))


def ingest_date_derive(spark: SparkSession, root: str) -> DataFrame:
    """Each scan's UTC event date (landing day when untimed) and whether it landed late."""
    return parcels.ingest_date_derive(Lake(spark, root).scans())


def goods_type_decode(spark: SparkSession, root: str) -> DataFrame:
    """Waybill rows per goods code with the decoded goods-type label."""
    return waybills.goods_type_decode(Lake(spark, root).raw("waybills"))


def time_text_normalise(spark: SparkSession, root: str) -> DataFrame:
    """The readable send time as epoch milliseconds, lenient and strict."""
    return waybills.time_text_normalise(Lake(spark, root).raw("waybills"))


def office_geography_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Origin and destination branch and district of each parcel's latest waybill."""
    lake = Lake(spark, root)
    latest = waybills.latest_waybill(lake.waybills())
    return enrich(latest, lake.offices())


def waybill_readdress_history(spark: SparkSession, root: str) -> DataFrame:
    """Parcels whose waybill was amended to a different delivery office."""
    return waybills.waybill_readdress_history(Lake(spark, root).waybills())
