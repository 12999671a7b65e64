"""Connected components by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from statcube.llm.corpus import staged
from statcube.operators.skew import KeyLoad, salted_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given materialized (node, root) edges.

    The smallest node itself has no output row. In each iteration, a node's parent is its smallest
    neighbour. The edge to the parent is redirected to the grandparent, and every other edge is
    replaced by one between its endpoints' parents, so path lengths keep halving. A node's
    neighbours are never collected into a single adjacency list.
    """
    edges = _orient_edges(input_edges, "node", "root")
    while True:
        key_load = KeyLoad.measure(
            edges.selectExpr("explode(array(node, root)) AS node"), ["node"]
        )
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        hooked_edges = salted_join(edges, parents, ["node"], "root", load=key_load)
        hooked_edges = hooked_edges.selectExpr(
            "IF(root = parent, node, parent) AS upper", "root AS node"
        )
        with_parents = salted_join(
            hooked_edges, parents, ["node"], "upper", "left", key_load
        )
        edges = staged(
            _orient_edges(with_parents, "upper", "coalesce(parent, node)").distinct(),
            "links",
        )
        if _is_star_forest(edges):
            return edges


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = f"({src}, {dst})"
    return edges.selectExpr(
        f"greatest{endpoints} AS node", f"least{endpoints} AS root"
    ).filter("node > root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr("posexplode(array(node, root)) AS (side, node)")
    node_flags = endpoints.groupBy("node").agg(
        expr("min(side) = 0 AND count(*) > 1 AS crowded")
    )
    return node_flags.filter("crowded").count() == 0
