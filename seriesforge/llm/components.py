"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, when

from seriesforge.llm.skew import can_broadcast, salted_join
from seriesforge.workspace import materialise_as_parquet


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Roots have no row of their own. Edges point from larger to smaller ids. Each iteration keeps a
    node's edge to its smallest neighbour, reattaches its other edges to that neighbour, and applies
    pointer jumping, so a chain converges in O(log n) iterations. The edge count never grows.
    """
    edges_df = materialise_as_parquet(_orient_edges(pairs_df).distinct(), "edges")
    while True:
        min_neighbours_df = materialise_as_parquet(
            edges_df.groupBy("node").agg(F.min("root").alias("root")), "least"
        )
        node_min_df = min_neighbours_df.toDF("node", "node_least")
        root_min_df = min_neighbours_df.toDF("root", "root_least")
        if can_broadcast(edges_df):
            joined_df = edges_df.join(broadcast(node_min_df), "node")
            joined_df = joined_df.join(broadcast(root_min_df), "root", "left")
        else:
            joined_df = salted_join(edges_df, node_min_df, ["node"], ["root"])
            joined_df = materialise_as_parquet(
                salted_join(joined_df, root_min_df, ["root"], ["node"], "left"), "edges"
            )
        is_min_edge = col("root") == col("node_least")
        if joined_df.filter(~is_min_edge | col("root_least").isNotNull()).isEmpty():
            return edges_df
        source_node = when(is_min_edge, col("node")).otherwise(col("node_least"))
        updated_edges_df = joined_df.select(source_node, coalesce("root_least", "root"))
        edges_df = materialise_as_parquet(
            _orient_edges(updated_edges_df).distinct(), "edges"
        )


def _orient_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.toDF("one", "other").filter("one <> other")
    return edges_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
