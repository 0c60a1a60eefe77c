"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to its smallest one, then its smaller neighbours are. The links of a
component so become a star around its smallest node, in few rounds even for long
chains. Each step is a minimum per node and a join, so a node with very many
links is combined before the shuffle and split by adaptive execution after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.workspace import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over links ``a > b``."""
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    joined = links.join(least, "a")
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select("a", F.col("low").alias("b")))
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` that isn't its component's smallest one.

    Nodes are non-null integers; order and repeats of links don't matter. Every round is written to
    the shared folder, so lost executors cost no earlier round.
    """
    links = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "components"
    )
    while True:
        after = materialize(_star(_star(links, large=True), large=False), "components")
        if links.exceptAll(after).isEmpty() and after.exceptAll(links).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = after
