"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations is logarithmic in the path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from hazeline.operators.lookup import skew_safe_join
from hazeline.sources.folders import checkpoint_rows, scratch_space


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component; roots themselves are omitted.

    ``edges`` has two integer columns, in either order.
    """
    directed_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    with scratch_space(edges.sparkSession) as scratch:
        current_edges = scratch.save(directed_edges.filter("node != root").distinct())
        while not _is_star_forest(current_edges):
            current_edges = scratch.save(_small_star(_large_star(current_edges)))
        return checkpoint_rows(current_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return skew_safe_join(edges, min_neighbours, "root", ["node"]).select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined_df = skew_safe_join(edges, min_neighbours, "node", ["root"], "inner")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
