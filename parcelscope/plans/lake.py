"""Access to one dataset root: raw tables, the run day and typed windows."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.times import as_date
from parcelscope.operators.typed import load_offices, type_scans, type_waybills
from parcelscope.sources.files import glob
from parcelscope.sources.lake import in_day_window, read_table, table_path, until_day


@dataclass
class Lake:
    """Raw tables under one root (``<root>/<table>.parquet``) and derived views.

    ``as_of`` is the run day.  When not given it is the newest landing day of
    the scans, which is the day a daily run normally reports on.

    With ``landed_until_ms`` the typed scans and waybills leave out batches that
    landed later: what a run at that time could see.
    """

    spark: SparkSession
    root: str
    landed_until_ms: int | None = None
    _as_of: dt.date | None = field(default=None, repr=False)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _landing_days(self) -> tuple[str | None, str | None]:
        """Oldest and newest landing day of the scans.

        For a folder of day folders this is a listing of folder names (no data
        is read); for a single file it is an aggregate over ``partition``.
        """
        folders = glob(self.spark, f"{table_path(self.root, 'scans')}/partition=*")
        days = sorted(f.rsplit("partition=", 1)[1] for f in folders)
        if days:
            return days[0], days[-1]
        row = self.raw("scans").agg(F.min("partition"), F.max("partition")).first()
        return row[0], row[1]

    def as_of(self, given: str | dt.date | None = None) -> dt.date:
        if given is not None:
            return as_date(given)
        if self._as_of is None:
            newest = self._landing_days()[1]
            if newest is None:
                raise ValueError(f"no scans under {self.root}; pass as_of explicitly")
            self._as_of = dt.datetime.strptime(newest, "%Y%m%d").date()
        return self._as_of

    def first_day(self) -> dt.date:
        oldest = self._landing_days()[0]
        if oldest is None:
            raise ValueError(f"no scans under {self.root}")
        return dt.datetime.strptime(oldest, "%Y%m%d").date()

    def scans(self, as_of: dt.date | None = None, n_days: int | None = None) -> DataFrame:
        """Typed scans of the ``n_days`` landing days ending on ``as_of`` (all when None)."""
        raw = self.raw("scans")
        if as_of is not None:
            raw = in_day_window(raw, as_of, n_days) if n_days else until_day(raw, as_of)
        return self._landed(type_scans(raw))

    def waybills(self, as_of: dt.date | None = None, n_days: int | None = None) -> DataFrame:
        """Typed waybills of the ``n_days`` landing days ending on ``as_of`` (all when None)."""
        raw = self.raw("waybills")
        if as_of is not None:
            raw = in_day_window(raw, as_of, n_days) if n_days else until_day(raw, as_of)
        return self._landed(type_waybills(raw))

    def _landed(self, typed: DataFrame) -> DataFrame:
        """Rows of batches landed by ``landed_until_ms``; a batch without a time counts as landed."""
        if self.landed_until_ms is None:
            return typed
        return typed.where(F.col("ingest_id").isNull() | (F.col("ingest_id") <= self.landed_until_ms))

    def offices(self) -> DataFrame:
        """The office directory, one row per office."""
        return load_offices(self.raw("offices"))

    def ledger(self) -> DataFrame:
        return self.raw("version_ledger")
