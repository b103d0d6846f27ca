"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from rosterlens.operators.joins import lookup_join
from rosterlens.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` connected to another node, with its ``component`` (the id of one member node).

    ``edges`` has two integer columns. In each iteration, every node merges into the node with the lowest hash
    priority within two hops, so the expected number of iterations is logarithmic. A node's edges are only aggregated
    and joined, and the edges of high-degree nodes are distributed across tasks.
    """
    edges = _normalize_edges(edges)
    leader_mappings = []
    while not edges.isEmpty():
        leader_mappings.append(
            materialize(_assign_leaders(edges, len(leader_mappings)))
        )
        for endpoint_col in edges.columns:
            with_leader = lookup_join(
                edges, leader_mappings[-1].toDF(endpoint_col, "leader"), endpoint_col
            )
            edges = with_leader.drop(endpoint_col).withColumnRenamed(
                "leader", endpoint_col
            )
        edges = _normalize_edges(edges)

    components = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "component")
    )
    for mapping in reversed(leader_mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "later"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least(*edges.columns).alias("low"), greatest(*edges.columns).alias("high")
    )
    return materialize(canonical_edges.filter("low < high").distinct())


def _assign_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def select_min_priority(candidates: DataFrame) -> DataFrame:
        priority = xxhash64(lit(iteration), "component")
        return candidates.groupBy("node").agg(
            min_by("component", priority).alias("component")
        )

    endpoints = array(*edges.columns)
    neighbours = edges.withColumn("node", explode(endpoints)).select(
        "node", explode(endpoints).alias("other")
    )
    one_hop_leaders = select_min_priority(neighbours.toDF("node", "component"))
    return select_min_priority(
        lookup_join(neighbours, one_hop_leaders.toDF("other", "component"), "other")
    )
