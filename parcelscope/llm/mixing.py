"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the wanted total in proportion to its weight, but no
more than ``max_epochs`` times its own size.  What a capped source leaves is dealt
to the others by weight, again and again, until none is above its cap.  A source
whose target is 1.4 times its size then gives each document once and a seeded
choice of documents a second time.

The choice follows an order by seeded hash and passes over only what no longer
fits.  It is made of spans: documents that fit are taken up to the first one that
does not, then those behind it that fit what is still open, until none does.  To
find the end of a span no source is gathered or sorted as a whole: sizes are summed
for ranges of the hash first, and only the range that holds the end is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.storage import stored
from parcelscope.llm.text_statistics import word_count

# Places are 63-bit; their upper 12 bits name a range.
RANGE_SHIFT = 51
# Documents placed between the first two, both excluded, with sizes between the last two.
SPANS = "array<struct<after: bigint, before: bigint, least: bigint, most: double>>"


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: ``weights`` over and over, by source in code point order, null last.

    Orders the list of sources, one row each, not the documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(listed, place % len(weights)))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight), one row for each source.

    The targets add up to ``share`` times all sizes, or to ``max_epochs`` times
    them if that is less.  A source with weight 0 (or null, or below 0) gets nothing.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped_before = 0.0, None
    while True:
        clamped = F.lit(False) if clamped_before is None else weight * level >= cap
        now = sources.agg(
            F.sum(F.when(clamped, cap).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(clamped, 0.0).otherwise(weight)).alias("weight"),
            F.count_if(clamped).alias("clamped"),
        ).first()
        if now.clamped == clamped_before or not now.weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level, clamped_before = (total - now.fixed) / now.weight, now.clamped


def plan_mix(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """How each source's documents are repeated to come near its target.

    ``sized`` has (source, size, place); ``sources`` has a ``target`` for each
    source.  Adds ``whole`` (repetitions of every document) and ``spans`` (of the
    documents that get one more).
    """
    plan = sources.withColumnRenamed("source", "s").withColumn(
        "whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    ).withColumn("open", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = plan.withColumns({
        "after": F.lit(-1).cast("bigint"), "least": F.lit(0).cast("bigint"),
        "spans": F.array().cast(SPANS), "done": ~F.coalesce(F.col("open") > 0, F.lit(False)),
    })
    plan = stored(plan, "mix")
    while not plan.where("NOT done").isEmpty():
        plan = stored(_with_next_span(sized, plan), "mix")
    return plan.drop("open", "after", "least", "done").withColumnRenamed("s", "source")


def _with_next_span(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """The plan with one more span for each source that is not done."""
    searched = plan.where("NOT done").select("s", "open", "after", "least")
    fitting = sized.join(F.broadcast(searched), F.col("source").eqNullSafe(F.col("s"))).where(
        "place > after AND size BETWEEN least AND open"
    ).select("source", "size", "place", F.shiftright("place", RANGE_SHIFT).alias("range"), "open")

    upto = F.sum("range_size").over(Window.partitionBy("source").orderBy("range"))
    summed = fitting.groupBy("source", "range", "open").agg(F.sum("size").alias("range_size")).withColumn("upto", upto)
    at = summed.withColumn("start", F.col("upto") - F.col("range_size")).where("start <= open AND open < upto")
    at = stored(at.select(F.col("source").alias("t"), F.col("range").alias("at"), "start"), "mix")

    # Only the range that holds the end is sorted; rows at one place go together.
    inside = fitting.join(F.broadcast(at), F.col("source").eqNullSafe(F.col("t")) & (F.col("range") == F.col("at")))
    inside = inside.withColumn("upto", F.col("start") + F.sum("size").over(Window.partitionBy("source").orderBy("place")))
    over = F.col("upto") > F.col("open")
    ends = inside.groupBy("t").agg(
        F.min(F.when(over, F.col("place"))).alias("end"),
        F.coalesce(F.max(F.when(~over, F.col("upto"))), F.first("start")).alias("taken"),
    )
    span = F.struct("after", F.col("end").alias("before"), "least", F.col("open").alias("most"))
    left = F.col("open") - F.col("taken")
    return plan.join(ends, F.col("s").eqNullSafe(F.col("t")), "left").withColumns({
        "spans": F.when(F.col("done"), F.col("spans")).otherwise(F.concat("spans", F.array(span).cast(SPANS))),
        # Without an end, all that fits is taken.
        "done": F.col("done") | F.col("end").isNull() | (left < 1),
        "open": left, "after": F.col("end"), "least": F.lit(1).cast("bigint"),
    }).select(*plan.columns)


def _times(whole: Column, spans: Column, place: Column, size: Column) -> Column:
    """Repetitions of a document."""

    def holds(span: Column) -> Column:
        return (place > span["after"]) & (span["before"].isNull() | (place < span["before"])) & size.between(span["least"], span["most"])

    return whole + F.exists(spans, holds).cast("int")


def _placed(documents: DataFrame, size: Column, seed: int) -> DataFrame:
    """Add ``size`` and the seeded ``place``; rows alike in id and text share a place."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    return documents.withColumn("size", F.coalesce(size, F.lit(0)).cast("bigint")).withColumn("place", place)


def _repetitions(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``times`` and the plan's columns to each document."""
    plan = plan.withColumnRenamed("source", "s")
    return placed.join(plan, placed["source"].eqNullSafe(plan["s"])).withColumn(
        "times", _times(*map(F.col, ("whole", "spans", "place", "size")))
    )


def _plan(placed: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    sources = stored(placed.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    targets = stored(water_fill(stored(cycled_weights(sources, weights), "sources"), share, max_epochs), "sources")
    return plan_mix(placed, targets)


def mixed_sizes(
    documents: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float = 2.0, seed: int = 7
) -> DataFrame:
    """How much of each document the mix takes.

    Takes columns doc_id, text and source; others are ignored.  A document's size
    is its number of words (a null text has none); a null source is a source like
    any other, the last.  Returns one row for each input row: doc_id, size,
    source_size, target (the source's), times (repetitions) and taken (words,
    repetitions counted).  The same rows and seed give the same result.  An empty
    table gives an empty result.
    """
    placed = _placed(documents.select("doc_id", "text", "source"), word_count(F.col("text")), seed)
    placed = stored(placed.drop("text"), "sizes")
    return _repetitions(placed, _plan(placed, weights, share, max_epochs)).select(
        "doc_id", "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken")
    )


def mix(
    documents: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float = 2.0, seed: int = 7
) -> DataFrame:
    """The mix itself: each document as many times as ``mixed_sizes`` says, with all its columns."""
    names = documents.columns
    narrow = _placed(documents.select("doc_id", "text", "source"), word_count(F.col("text")), seed).drop("text")
    plan = _plan(stored(narrow, "sizes"), weights, share, max_epochs).select(
        F.col("source").alias("source__"), *[F.col(c).alias(f"{c}__") for c in ("whole", "spans")]
    )
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    sized = documents.withColumns({"place__": place, "size__": F.coalesce(word_count(F.col("text")), F.lit(0))})
    times = _times(*map(F.col, ("whole__", "spans__", "place__", "size__")))
    rows = sized.join(plan, sized["source"].eqNullSafe(plan["source__"])).withColumn("times__", times)
    return rows.withColumn("copy__", F.explode(F.array_repeat(F.lit(0), F.col("times__")))).select(*names)
