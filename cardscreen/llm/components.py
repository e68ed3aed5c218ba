"""Connected components of a large graph, by joins and minimum aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.llm.corpus import stored


def _lower(edges: DataFrame) -> DataFrame:
    """Each edge once, as (src, dst) with dst < src."""
    return edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _towards_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it: the larger ones, or the smaller ones and the node itself.

    Connectivity is kept.  The minima are aggregated before they are joined back,
    so a node with very many neighbours is spread over tasks.
    """
    if larger:
        edges = edges.unionAll(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    minima = edges.groupBy("src").agg(F.min("dst").alias("low")).select(F.col("src").alias("node"), F.least("src", "low").alias("low"))
    joined = edges.join(minima, edges.src == minima.node)
    if larger:
        return _lower(joined.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return _lower(joined.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionAll(minima.select(F.col("node").alias("src"), F.col("low").alias("dst"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (src, dst: longs); a component is named by its smallest id.

    Alternates two linking steps until every node points at its component's
    minimum, which takes a number of rounds in the order of the logarithm of the
    graph's size.  Loops and repeated edges do no harm; no edges give no rows.
    """
    current, before = stored(_lower(edges), "links"), None
    while True:
        state = current.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")), F.lit(0))).first()
        if state == before or state[0] == 0:
            break
        before = state
        current = stored(_towards_minimum(_towards_minimum(current, larger=True), larger=False), "links")
    return current.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionAll(current.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct())
