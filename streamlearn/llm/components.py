"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration uses only aggregations and joins, so a node's adjacency list is never collected.
Both sides of each join are materialized, which lets Spark split partitions skewed by high-degree
nodes. The number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame, functions as F

from streamlearn.llm.scratch import Scratch


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node to its component's smallest node, given edges `(node, root)`, `node > root`.

    The smallest node in each component has no row of its own.
    """
    edges = scratch.table(edges.distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, scratch), scratch)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, other)"
    )
    node_stats = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("least"), F.count("*").alias("n")
    )
    return node_stats.filter("least < node AND n > 1").count() == 0


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = edges.join(scratch.table(min_roots), "root", "left")
    return scratch.table(joined.selectExpr("node", "coalesce(least, root) AS root"))


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = scratch.table(edges.groupBy("node").agg(F.min("root").alias("least")))
    new_edges = edges.join(min_roots, "node").selectExpr(
        "if(root = least, node, root)", "least"
    )
    return scratch.table(new_edges.toDF("node", "root").distinct())
