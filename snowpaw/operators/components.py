"""Connected components of a table of links, by alternating large-star and small-star steps.

Each step points nodes at the smallest neighbour they can see; the links end as stars around each
component's smallest node after a number of steps that grows with the logarithm of its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowpaw.operators.joins import lookup_join
from snowpaw.session import checkpoint_root


def star_links(rows: DataFrame, node: str, values: Sequence[str]) -> DataFrame:
    """Links (a, b) between nodes that agree in all ``values``; NULL agrees with nothing.

    Each group is linked to its smallest node only, so n nodes make at most n - 1 links.
    """
    known = rows.select(F.col(node).alias("a"), *values).dropna(subset=list(values))
    hubs = known.groupBy(*values).agg(F.min("a").alias("b"))
    return lookup_join(known, hubs, list(values)).where("a != b").select("a", "b")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``; the root is its component's smallest node.

    ``links`` has two columns of node ids; direction, repeats, self-links and nulls do not
    matter.  A node without links to others is absent.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns[:2]
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        links = _small_star(_large_star(links) if before else links).checkpoint()
        now = tuple(links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first())
        if now == before or not now[0]:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
