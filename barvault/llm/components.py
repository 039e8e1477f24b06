"""Distributed connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases,
and the number of iterations grows only logarithmically with component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from barvault.llm.joins import skew_safe_join
from barvault.scratch import materialize

_EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with its ``root``, the smallest node in its component.

    ``edges`` has columns ``high`` and ``low``, with ``high > low``, and may contain duplicates.
    """
    edges = materialize(edges.select("high", "low").distinct())
    num_partitions = max(
        edges.count() // _EDGES_PER_TASK,
        edges.sparkSession.sparkContext.defaultParallelism,
    )

    def with_parent(df: DataFrame, node_col: str, neighbour_col: str) -> DataFrame:
        """Add ``parent``, the smallest neighbour of the node in ``node_col``, or null if it has no smaller one."""
        parents = materialize(
            df.groupBy("high")
            .agg(F.min("low"))
            .toDF(node_col, "parent")
            .coalesce(num_partitions)
        )
        return skew_safe_join(df, parents, [node_col], neighbour_col)

    while not _is_star_forest(edges, num_partitions):
        # Large-star: reconnect each node's larger neighbours to its parent.
        edges = with_parent(edges, "low", "high").select(
            "high", coalesce("parent", "low").alias("low")
        )
        # Small-star: reconnect each node's other smaller neighbours to its parent.
        child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
        edges = with_parent(edges, "high", "low").select(
            child.alias("high"), col("parent").alias("low")
        )
        edges = materialize(edges.distinct().coalesce(num_partitions))
    roots = (
        edges.select("low", "low")
        .toDF("node", "root")
        .distinct()
        .coalesce(num_partitions)
    )
    return edges.toDF("node", "root").unionByName(roots)


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Return true if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = array(
        struct(
            col("high").alias("node"), lit(1).alias("smaller"), lit(0).alias("larger")
        ),
        struct(
            col("low").alias("node"), lit(0).alias("smaller"), lit(1).alias("larger")
        ),
    )
    roles = (
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg((F.sum("smaller") + F.max("larger")).alias("roles"))
    )
    return roles.filter(col("roles") > 1).coalesce(num_partitions).isEmpty()
