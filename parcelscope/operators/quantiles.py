"""Exact medians per group without gathering a group's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which fails for a group holding a large share of the rows.
Here a mergeable sketch first brackets each group's median between two values
whose ranks are guaranteed to lie below and above it; then only the rows inside
that bracket are counted per distinct value, and a running count over those
(few) values from the number of rows below the bracket finds the exact middle
value(s).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Sketch accuracy and the half-width of the rank bracket around the median.
# The sketch's rank error is at most n / ACCURACY, well inside the bracket.
ACCURACY = 100_000
BRACKET = 0.001


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null keys match each other (a null key is a group too)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str = "median",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Per group of ``keys``: the exact median of ``value`` (mean of the two middle values
    for an even count), ignoring nulls; groups with only nulls are left out.

    ``extra_aggs`` are further aggregates of the group's non-null rows, computed
    in the same pass as the bracket and returned as columns.  The input is
    read twice: once for the bracket, once to count inside it.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull())
    bounds = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [0.5 - BRACKET, 0.5 + BRACKET], ACCURACY).alias("_b"),
        *extra_aggs,
    )
    extra = [c for c in bounds.columns if c not in keys and c not in ("_n", "_b")]
    bounds = bounds.select(*keys, "_n", *extra, F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    v = F.col(value)
    tagged = _join(rows.select(*keys, value), bounds, keys)
    inside = v >= F.col("_lo")
    # One count per distinct value inside the bracket, plus one row counting
    # the values below it.
    counted = (
        tagged.where(v <= F.col("_hi"))
        .groupBy(*keys, "_n", *extra, inside.alias("_in"), F.when(inside, v).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ordered = Window.partitionBy(*keys).orderBy("_in", "_v")
    ranked = counted.withColumn(
        "_upto", F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_from", F.col("_upto") - F.col("_c") + 1)
    # Ranks (1-based) of the middle values: (n + 1) // 2 and n // 2 + 1.
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1

    def at(rank: Column) -> Column:
        return F.max(F.when(F.col("_in") & (F.col("_from") <= rank) & (rank <= F.col("_upto")), F.col("_v")))

    picked = ranked.groupBy(*keys, *extra).agg(at(lo_rank).alias("_a"), at(hi_rank).alias("_b"))
    return picked.select(*keys, ((F.col("_a") + F.col("_b")) / 2).cast("double").alias(name), *extra)
