"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.scratch import store, materialize_and_count
from keyloom.operators.skew import lookup_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column undirected edge list with its ``component``, the minimum reachable id.

    The minimum node of each component has no output row, and edges with a null endpoint are ignored.

    Each iteration assigns every node its smallest neighbour as parent. Edges to a parent are redirected to the
    grandparent (pointer jumping), and all other edges are rewired to connect the two parents, until every component is
    a star. Path lengths halve on each iteration and the edge count never grows. Each step is materialized, so losing
    an executor requires recomputing at most one step.
    """
    edges, n_changed = materialize_and_count(
        _orient_edges(input_edges.toDF("one", "other")).distinct()
    )
    while n_changed:
        parents = store(edges.groupBy("node").agg(F.min("lower").alias("parent")))
        lower_parents = parents.selectExpr("node AS lower", "parent AS lower_parent")
        rewired = lookup_join(
            lookup_join(edges.select("node", "lower"), parents, "node"),
            lower_parents,
            "lower",
            "left",
        ).selectExpr(
            "IF(lower = parent, node, parent) AS one",
            "coalesce(lower_parent, lower) AS other",
            "lower != parent OR lower_parent IS NOT NULL AS moved",
        )
        deduplicated = (
            _orient_edges(rewired)
            .groupBy("node", "lower")
            .agg(F.bool_or("moved").alias("moved"))
        )
        edges, n_changed = materialize_and_count(deduplicated, "moved")
    return edges.selectExpr("node", "lower AS component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = {"node": F.greatest("one", "other"), "lower": F.least("one", "other")}
    return edges.filter("one != other").withColumns(endpoints).drop("one", "other")
