"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.tables import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """One round: every node passes its smallest neighbour on to the others.

    ``links`` has each link once, from ``a`` down to ``b``.  First the larger
    neighbours of a node are tied to the smallest one, then the smaller ones.
    Both keep the components as they are and flatten them towards stars.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    wide = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
    lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
    near = wide.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return near.unionByName(lowest.withColumnRenamed("low", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node.

    ``links`` has two columns with the ends of each link, in any order; links of
    a node with itself do not count.  Rounds grow with the logarithm of the
    longest chain.
    """
    first, second = (F.col(name) for name in links.columns)
    current = stored(
        links.where(first != second).select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct(),
        "links",
    )
    state = None
    while True:
        # The links no longer change once their number and sum stay the same.
        before, state = state, current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        current = stored(_toward_smallest(current), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
