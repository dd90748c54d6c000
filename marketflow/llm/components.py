"""Connected components of a large graph, by alternating star contraction.

Every node's edges are turned towards its smallest neighbour, first from the
larger side and then from the smaller, until each component is a star around
its smallest node.  The number of rounds grows with the logarithm of the graph;
no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.stages import store


def _turn(edges: DataFrame, larger: bool) -> DataFrame:
    """Link every neighbour on one side of a node to the node's smallest neighbour."""
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = store(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "components")
    met = edges.join(smallest, "a")
    if larger:
        return met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (met.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    ``links`` has two numeric columns, ``a`` and ``b``; direction, repeats and
    self-links don't matter, and links with a null end are ignored.  Nodes
    that are their component's smallest give no row.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(),
                  "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                          F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = store(_turn(store(_turn(edges, larger=True), "components"), larger=False),
                      "components")
