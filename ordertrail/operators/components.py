"""Connected components by randomized contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration maps every node to the node with the lowest hash among itself and its neighbours.
This removes a constant fraction of the nodes on average, so the graph shrinks geometrically and
even a long chain converges in O(log n) iterations. No step collects an adjacency list or a
whole component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ordertrail.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by one of its member nodes.

    `edges` has the columns `source` and `target`. Edge direction, self-loops and duplicate edges
    are ignored.
    """
    mappings = []
    remaining_edges = materialize(_normalize_edges(edges))
    while not remaining_edges.isEmpty():
        mappings.append(
            materialize(_select_representatives(remaining_edges, seed=len(mappings)))
        )
        remaining_edges = materialize(_contract_edges(remaining_edges, mappings[-1]))

    labels = remaining_edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("source") != col("target"))
    return non_loop_edges.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        struct(
            xxhash64(endpoint, lit(seed)).alias("priority"),
            col(endpoint).alias("candidate"),
        )
        for endpoint in ("source", "target")
    ]
    node_candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        least(*candidates).alias("offer"),
    )
    return node_candidates.groupBy("node").agg(
        F.min("offer")["candidate"].alias("component")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined_df = edges.join(
            representatives.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined_df.drop(endpoint).withColumnRenamed("component", endpoint)
    return _normalize_edges(edges)
