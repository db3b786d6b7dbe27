"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and the edge count never increases. Neighbourhoods
are only aggregated to their minimum, so a high-degree node's neighbours are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from pulseloom.operators.joins import join_lookup
from pulseloom.storage import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    Args:
        edges: two columns of non-null nodes; direction and duplicates are ignored.

    Returns:
        One row per node, excluding the root of each component.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    ).filter(col("node") != col("root"))
    edges = materialize(edges.distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and no root points to another node."""
    endpoints = edges.select(explode(array("node", "root")).alias("node"), "root")
    root_checks = endpoints.groupBy("node").agg(
        (F.min("root") == F.max("root")).alias("agrees")
    )
    return root_checks.filter(~col("agrees")).count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint's neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        child_node.alias("node"), col("least").alias("root")
    ).distinct()
