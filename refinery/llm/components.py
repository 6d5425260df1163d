"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node, root`` for every node with a link: root is the component's smallest node.

    ``links`` has the columns ``a, b`` of one ordered type. Alternating large and small stars
    (every node passes its smallest neighbour on) shrink paths to stars in about log(path)
    rounds; a node's neighbours are only ever aggregated, never gathered. Loops, repeats and
    nulls are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", "least"))
                 .where("a != b").distinct().checkpoint())
