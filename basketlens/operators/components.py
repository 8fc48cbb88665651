"""Connected components of a large graph, by repeated random contraction.

In each round every node moves to the neighbour (or itself) with the smallest random
priority, and the links are renamed accordingly. The number of links shrinks by a
constant factor per round whatever the order of the ids, so chains finish in a
logarithmic number of rounds. Nothing but a row count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import reliable_checkpoint


def _ranked(node: Column, round_no: int) -> Column:
    return F.struct(F.xxhash64(node, F.lit(round_no)).alias("priority"), node.alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; linked nodes share their root.

    Which node becomes the root is arbitrary. Repeated links and links of a node to
    itself are harmless; an empty table gives an empty table.
    """
    links = links.select("a", "b").where("a != b").distinct()
    roots, round_no = None, 0
    while True:
        links = reliable_checkpoint(links)
        if links.isEmpty():
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = F.min(_ranked(F.col("b"), round_no)).alias("best")
        moves = reliable_checkpoint(
            both.groupBy("a")
            .agg(best)
            .select(F.col("a").alias("node"), F.least("best", _ranked(F.col("a"), round_no))["node"].alias("target"))
        )
        to = lambda end: moves.select(F.col("node").alias(end), F.col("target").alias(f"{end}_to"))
        links = (
            links.join(to("a"), "a").join(to("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        )
        links = links.where("a != b").distinct()
        if roots is None:
            roots = moves.withColumnRenamed("target", "root")
        else:
            step = moves.select(F.col("node").alias("root"), "target")
            roots = roots.join(step, "root", "left").select("node", F.coalesce("target", "root").alias("root"))
            roots = reliable_checkpoint(roots)
        round_no += 1
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
