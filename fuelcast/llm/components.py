"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.llm.storage import staged


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    With ``larger`` only neighbours above the node move, else the node and
    those below it; alternating the two turns every component into a star.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = around.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"), F.col("a").alias("node"))
    if larger:
        moved = moved.where("a > node").select("a", "b")
    else:
        moved = moved.select("a", "b").unionByName(smallest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long) but the roots themselves.

    The root is the smallest node of the component.  Each round is a few joins
    and aggregations over at most as many links as there were before, and is
    written to the shared work folder.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = staged(_contract(_contract(links, larger=True), larger=False), "links")
