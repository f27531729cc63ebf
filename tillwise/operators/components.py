"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tillwise.operators.joins import skew_safe_lookup
from tillwise.sources.workspace import RollingMaterializer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, the smallest reachable node.

    ``edges`` has two endpoint columns and no self-loops. The large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), alternate until each
    component is a star centred on its smallest node. The iteration count is logarithmic in path
    length, the edge count never grows, and no task collects all edges of a high-degree node.
    """
    endpoints = edges.columns
    current_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("other")
    )
    materializer = RollingMaterializer("components")
    while True:
        current_edges = materializer.replace(
            _small_star(_large_star(current_edges)).distinct()
        )
        if _is_star_forest(current_edges):
            break
    roots = current_edges.select(col("other").alias("node"), "other").distinct()
    return current_edges.unionByName(roots).withColumnRenamed("other", "component")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge of a two-column DataFrame in both directions, as ``node, other``."""
    left, right = (col(name) for name in edges.columns)
    pairs = [
        struct(a.alias("node"), b.alias("other"))
        for a, b in ((left, right), (right, left))
    ]
    return edges.select(inline(array(*pairs)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = skew_safe_lookup(
        edges.toDF("larger", "node"), _min_neighbours(edges), ["node"]
    )
    return neighbours.select("larger", coalesce("smallest", "node")).toDF(
        "node", "other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    neighbours = skew_safe_lookup(edges, _min_neighbours(edges), ["node"])
    source = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    return neighbours.select(source, "smallest").toDF("node", "other")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return nodes.filter((col("smallest") < col("node")) & (col("degree") > 1)).isEmpty()
