"""Connected components of a table of links, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import stored


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node around it.

    With ``both_ways`` only neighbours larger than the node are moved; without,
    only those at most as large.  Alternating the two leaves one star for each
    component in a number of passes that grows with the logarithm of its size.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(turned) if both_ways else links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = around.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` holds pairs (a, b) of numbers in any order, repeats and loops
    included.  Returns (node, root) for every node with a link to another one,
    the roots themselves included.  No links give an empty result.  Links never
    leave the executors; each pass is stored in the shared folder.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = links.agg(state).first()[0]
    while before[0]:
        links = stored(_stars(_stars(links, True), False), "links")
        now = links.agg(state).first()[0]
        if now == before:
            break
        before = now
    members = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.unionByName(members.select(F.col("root").alias("node"), "root").distinct())
