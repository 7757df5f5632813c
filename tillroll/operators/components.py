"""Connected components of a graph, using the alternating large-star/small-star algorithm.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and
each iteration roughly halves the length of a path. Adjacency lists are never collected, so a node with
a third of all edges costs only a partially aggregated minimum and a skew join that can be split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
)

from tillroll.operators.frames import union_all
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import IterationCheckpoints


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Root nodes get no row.

    `raw_edges` has two columns of non-null nodes, in either order, and may contain duplicates and self-loops.
    """
    edges = raw_edges.select(
        greatest(*raw_edges.columns).alias("node"),
        least(*raw_edges.columns).alias("root"),
    )
    checkpoints = IterationCheckpoints()
    edges = checkpoints.advance(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoints.advance(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "root", lit(False)).alias("end", "is_larger")
    )
    nodes = endpoints.groupBy("end").agg(
        (bool_or("is_larger") & (count("*") > 1)).alias("unsettled")
    )
    return not nodes.agg(bool_or("unsettled")).first()[0]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return lookup(edges, min_neighbours, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    other_edges = lookup(edges, min_neighbours, "node").filter(
        col("root") != col("smallest")
    )
    new_edges = union_all(
        [min_neighbours, other_edges.select(col("root").alias("node"), "smallest")]
    )
    return new_edges.withColumnRenamed("smallest", "root").distinct()
