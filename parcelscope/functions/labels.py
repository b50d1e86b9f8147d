"""Report labels: goods types and the unknown marker."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelscope.policy import GOODS_LABELS, UNKNOWN


def goods_type_label(c: Column | str) -> Column:
    """Decode a goods code exactly (case and spaces matter); other codes give null."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for code, label in GOODS_LABELS.items():
        out = F.when(col == code, label) if out is None else out.when(col == code, label)
    return out


def fill_unknown(df: DataFrame, marker: str = UNKNOWN, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace nulls in text columns with the unknown marker."""
    cols = (
        list(columns)
        if columns is not None
        else [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    )
    return df.fillna(marker, subset=cols) if cols else df
