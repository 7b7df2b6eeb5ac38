"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import materialize
from tarmac.operators.joins import join_lookup_to_aggregates
from tarmac.storage import Folder


def connected_components(edges: DataFrame, work_dir: Folder) -> DataFrame:
    """Link each node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    The iteration count is logarithmic in the longest path, and each iteration is materialized in ``work_dir``.
    A node's neighbours are reduced to their minimum before the shuffle and are never collected in one task.
    """
    for iteration in itertools.count():
        edges = materialize(
            _small_star(_large_star(edges)), work_dir / f"edges-{iteration}"
        )
        if _has_converged(edges):
            return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return join_lookup_to_aggregates(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    edges_with_min = join_lookup_to_aggregates(
        edges, edges.groupBy("node").agg(F.min("root").alias("smallest")), ["node"]
    )
    return edges_with_min.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return node_stats.filter("smallest < node AND degree > 1").count() == 0
