"""Top-1 per key as a native aggregate.

``latest_by`` keeps, per key, the row that is greatest by an ordering of
columns (nulls lowest), using ``max`` over a struct.  Unlike
``row_number() over (partition by ...)`` this is an ordinary aggregate, so
Spark combines it map-side before the shuffle: a key that holds a large share
of all rows still sends one partial row per map task, never the whole group to
one task.  Columns not in the ordering follow it as tie-breakers, which makes
the choice deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    where: Column | None = None,
) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (then by the other columns).

    ``where`` limits which rows may be chosen; keys whose rows all fail it keep
    null values.  ``extra_aggs`` are further aggregates over all rows of the key.
    """
    keys = list(keys)
    value_cols = [c for c in df.columns if c not in keys]
    rest = [c for c in value_cols if c not in order]
    packed = F.struct(*order, *rest)
    if where is not None:
        packed = F.when(where, packed)
    out = df.groupBy(*keys).agg(F.max(packed).alias("_latest"), *extra_aggs)
    extra_names = [c for c in out.columns if c not in keys and c != "_latest"]
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in value_cols], *extra_names)
