"""Connected components of a large link table, by rounds of joins.

Large-star and small-star steps alternate: each node hands its larger neighbours, then
its smaller ones, to the smallest node it knows. The links turn into one star per
component after a number of rounds that grows with the logarithm of its size. Every
step is an aggregation with map-side combine and an equi-join that adaptive execution can
split, so a component may hold a third of all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensa.llm.text import Scratch


def _star(links: DataFrame) -> DataFrame:
    """Large-star then small-star over links ``(a, b)`` with ``a > b``."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(lowest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.unionByName(lowest.select("a", F.col("least").alias("b"))).distinct()


def component_roots(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` for every linked node but the roots themselves; ``links`` has two
    columns ``a > b`` of one orderable type, and the root is the component's least node."""
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = mark
        links = scratch.keep(_star(links), "links")
