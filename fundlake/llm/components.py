"""Connected components of a large set of links.

Links are rewired round by round until every node points straight at the
smallest node of its component: each node first connects its larger
neighbours to its smallest one, then its smaller ones.  The rounds grow with
the logarithm of the longest chain.  A hot node costs one grouped minimum,
combined before the shuffle, and a join that adaptive execution may split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node with a link to another node.

    ``links`` has two bigint columns ``a`` and ``b``; repeated links, both
    directions and links of a node to itself may occur, nulls are ignored.
    The component is named after its smallest node.
    """

    def kept(df: DataFrame) -> tuple[DataFrame, tuple]:
        table = scratch.keep(df)
        seen = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return table, tuple(seen)

    links, before = kept(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = scratch.keep(larger)
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        rewired, after = kept(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        scratch.drop(larger)
        scratch.drop(links)
        links = rewired
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
