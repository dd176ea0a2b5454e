"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.llm.joins import with_group_aggregates
from lakemirror.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``vertex`` of an edge list to the minimum vertex of its ``component``.

    The minimum vertex itself is omitted from the result. Long chains converge in a logarithmic
    number of steps, each materialized to shared storage. High-degree vertices are spread across
    tasks to avoid skew.
    """
    vertex_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*vertex_cols).alias("vertex"),
        F.least(*vertex_cols).alias("component"),
    )
    edges_df = materialize(edges_df.filter("vertex != component").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, vertex, component, component, vertex) AS (centre, other)"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every vertex with a smaller neighbour has degree one."""
    grouped = _symmetrize_edges(edges_df).groupBy("centre")
    degrees_df = grouped.agg(
        F.min("other").alias("least"), F.count("*").alias("degree")
    )
    return degrees_df.filter("least < centre AND degree > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    min_neighbour = F.min("other").alias("least")
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges_df), ["centre"], "other", min_neighbour
    )
    larger_df = neighbours_df.filter("other > centre")
    return larger_df.selectExpr("other AS vertex", "least(least, centre) AS component")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum among them."""
    neighbours_df = with_group_aggregates(
        edges_df, ["vertex"], "component", F.min("component").alias("least")
    )
    vertex_expr = "if(component = least, vertex, component) AS vertex"
    return neighbours_df.selectExpr(vertex_expr, "least AS component").distinct()
