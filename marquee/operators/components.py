"""Connected components of a link table of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir


def _stars(links: DataFrame, everything: bool) -> DataFrame:
    """Point neighbours at the smallest node around each node.

    With ``everything`` a node looks at all its neighbours and passes the
    smallest one to the larger ones; without, only at the smaller ones.
    """
    around = links
    if everything:
        around = links.unionByName(links.select(F.col("least").alias("node"), F.col("node").alias("least")))
    smallest = around.groupBy("node").agg(F.min("least").alias("low")).withColumn("low", F.least("low", "node"))
    passed = around.where(F.col("least") > F.col("node")) if everything else around
    moved = passed.join(smallest, "node").select(F.col("least").alias("node"), F.col("low").alias("least"))
    if not everything:
        moved = moved.unionByName(smallest.select("node", F.col("low").alias("least")))
    return moved.where(F.col("node") != F.col("least")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) of every linked node; component is the smallest node it can reach.

    Alternates large-star and small-star steps, which shorten chains as well as
    wide stars, until a round changes nothing; a chain of n nodes takes about
    log n rounds.  Links with a null end are left out, and nodes without a link
    to another node have no row.  Every round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where(F.col("a") != F.col("b"))
    links = ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = _stars(_stars(links, True), False).checkpoint()
    members = links.select("node", F.col("least").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
