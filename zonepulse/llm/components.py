"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.grouping import with_group_aggregates
from zonepulse.llm.runtime import StagingArea


def connected_components(edges: DataFrame, staging: StagingArea) -> DataFrame:
    """Reduce ``edges`` (``node``, ``other``) to a star forest and return each ``node`` with its ``root``.

    The root is an arbitrary member of its component and has no row of its own. Each step is an aggregation and a
    salted join, so no task collects all neighbours of a node. A path of n nodes converges in about log n steps.
    """
    edges = edges.filter("node != other")
    while not _is_star_forest(edges):
        edges = staging.stage(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("n_links")
    )
    return degrees.filter("points AND n_links > 1").count() == 0


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, "node", ["other"], least=(F.min, F.least("other", "node"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("other > node")
        .selectExpr("other AS node", "least AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    new_edges = _with_min_neighbour(edges).selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )
    return new_edges.distinct()
