"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.staging import broadcast_if_small, store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each vertex of the (``key``, ``other``) edges with its ``component``, the smallest reachable vertex.

    Component roots are omitted from the output. In each iteration, every vertex takes its smallest
    neighbour as its parent and shortcuts to its grandparent, while all other edges are rewired to the
    parents of their endpoints (Liu and Tarjan, 2019). Path lengths halve until every component is a star.
    Edges always point to the smaller vertex, so the centre of a large star never becomes a skewed
    grouping key.
    """
    edges = store(
        input_edges.filter("key != other").selectExpr(
            "greatest(key, other) AS key", "least(key, other) AS other"
        )
    )
    while True:
        parents = broadcast_if_small(
            store(edges.groupBy("key").agg(F.min("other").alias("parent")))
        )
        grandparents = parents.selectExpr("key AS other", "parent AS above")
        rewired_edges = store(
            edges.distinct()
            .join(parents, "key")
            .join(grandparents, "other", "left")
            .selectExpr(
                "if(other = parent, key, parent) AS one_end",
                "coalesce(above, other) AS other_end",
                "other != parent OR above IS NOT NULL AS changed",
            )
        )
        if rewired_edges.filter("changed").isEmpty():
            return rewired_edges.selectExpr("one_end AS key", "other_end AS component")
        edges = rewired_edges.filter("one_end != other_end").selectExpr(
            "greatest(one_end, other_end) AS key", "least(one_end, other_end) AS other"
        )
