"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (columns ``a``, ``b``).

    Every round a node takes the smallest label among its neighbours and then the
    label of that label, so long chains shrink by halves. Rounds go on until no
    label changes. Each round is checkpointed. An empty graph gives no rows.
    """
    both = edges.select("a", "b").union(edges.select("b", "a"))
    loops = both.select("a", F.col("a").alias("b"))
    links = stored(both.union(loops).distinct(), "component-links")
    labels = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("label"))
    while True:
        near = (
            links.join(labels, F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("label").alias("near"), F.min(F.when(F.expr("a = b"), F.col("label"))).alias("old"))
        )
        labels = cut_lineage(
            near.join(labels, F.col("near") == F.col("node"))
            .select(F.col("a").alias("node"), "label", (F.col("label") < F.col("old")).alias("changed"))
        )
        if labels.where("changed").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.select("node", "label")
