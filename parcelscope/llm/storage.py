"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.session import run_folder


def stored(table: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``table`` to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = run_folder(table.sparkSession, name)
    table.write.option("compression", codec).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]
