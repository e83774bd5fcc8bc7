"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows with the logarithm of a component's size, and the number of edges never grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.operators.lookup import lookup
from marketvane.scratch import checkpointed

JoinPreparer = Callable[[DataFrame], DataFrame]


def connected_components(
    pairs: DataFrame, prepare_join: JoinPreparer = lookup
) -> DataFrame:
    """Map each non-root ``node`` to ``parent``, the root (minimum node) of its component.

    ``prepare_join`` prepares a table with one row per node for a skew-tolerant join, in which the
    edges of a high-degree node are split across tasks.
    """
    endpoints = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "parent"
    )
    edges = pairs.select(*endpoints).where(F.col("node") != F.col("parent"))
    while True:
        edges = checkpointed(
            _small_star(checkpointed(_large_star(edges, prepare_join)), prepare_join)
        )
        if _is_all_stars(edges):
            return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame, prepare_join: JoinPreparer) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    joined = edges.join(
        prepare_join(_get_min_parents(edges).toDF("parent", "least")), "parent", "left"
    )
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, prepare_join: JoinPreparer) -> DataFrame:
    """Keep each node's edge to its minimum parent, and link its other parents to that minimum."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(prepare_join(_get_min_parents(edges)), "node")
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_all_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.where((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()
