"""Connected components of a graph represented as an edge list."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.storage import materialize


def connected_components(
    edge_list: DataFrame,
    checkpoint: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Map each `node` of the (`left`, `right`) edges to `root`, the smallest node in its component. Roots are omitted.

    Alternates large-star and small-star operations (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014), which takes a logarithmic number of materialized iterations on a path graph. The neighbours of a high-degree
    node are aggregated and joined, never collected into a list.
    """

    def with_min_neighbour(edges: DataFrame) -> DataFrame:
        return edges.join(
            checkpoint(
                edges.groupBy("node").agg(F.min("root").alias("least")), "neighbours"
            ),
            "node",
        )

    def is_star_forest(edges: DataFrame) -> bool:
        node_roles = edges.selectExpr(
            "stack(2, node, 1, root, 0) AS (node, is_child)"
        ).groupBy("node")
        return (
            not node_roles.agg(
                F.expr("sum(is_child) > 0 AND count(*) > 1 AS unsettled")
            )
            .filter("unsettled")
            .count()
        )

    edges = edge_list.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    while not is_star_forest(
        edges := checkpoint(edges.filter("node != root").distinct(), "components")
    ):
        symmetric_edges = with_min_neighbour(edges.union(edges.select("root", "node")))
        large_star_edges = symmetric_edges.filter("root > node").selectExpr(
            "root AS node", "least(node, least) AS root"
        )
        edges = with_min_neighbour(large_star_edges).selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )
    return edges
