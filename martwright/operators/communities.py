"""Community detection by merging nodes along the edges with the largest modularity gain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct, when

from martwright.operators.components import resolve_labels, relabel
from martwright.operators.frames import symmetrize_pairs
from martwright.operators.joins import salted_join
from martwright.runtime import materialize

ROUNDING_TOLERANCE = 1e-12


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Assign a community ``label`` to each ``node`` of an undirected, weighted graph.

    ``edges`` has the columns ``node``, ``other`` and ``weight``. At each level, all communities select their best
    neighbour in parallel, and the merged communities become the nodes of the next level. Iteration stops when the
    overall modularity no longer improves.
    """
    graph = symmetrize_pairs(edges, "node", "other")
    degrees, total_degree, modularity = _compute_graph_stats(graph)
    label_mappings = []
    while total_degree:
        labels = materialize(_merge_with_best_neighbour(graph, degrees, total_degree))
        merged = materialize(
            relabel(graph, labels)
            .groupBy("node", "other")
            .agg(F.sum("weight").alias("weight"))
        )
        merged_degrees, _, merged_modularity = _compute_graph_stats(merged)
        if merged_modularity < modularity + ROUNDING_TOLERANCE:
            break
        label_mappings.append(labels)
        graph = merged
        degrees = merged_degrees
        modularity = merged_modularity
    return (
        resolve_labels(label_mappings)
        if label_mappings
        else degrees.select("node", col("node").alias("label"))
    )


def _compute_graph_stats(graph: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the node degrees, their sum, and the modularity with each node in its own community."""
    self_loop_weight = when(col("node") == col("other"), col("weight")).otherwise(0)
    degrees = materialize(
        graph.groupBy("node").agg(
            F.sum("weight").cast("double").alias("degree"),
            F.sum(self_loop_weight).alias("inner"),
        )
    )
    total_degree, internal_weight, sum_squares = degrees.agg(
        F.sum("degree"), F.sum("inner"), F.sum(F.pow("degree", 2))
    ).first()
    return (
        degrees,
        total_degree or 0.0,
        (
            internal_weight / total_degree - sum_squares / total_degree**2
            if total_degree
            else 0.0
        ),
    )


def _merge_with_best_neighbour(
    graph: DataFrame, degrees: DataFrame, total_degree: float
) -> DataFrame:
    for endpoint in ("node", "other"):
        graph = salted_join(
            graph,
            degrees.selectExpr(f"node AS {endpoint}", f"degree AS {endpoint}_degree"),
            [endpoint],
        )
    gain = col("weight") - col("node_degree") * col("other_degree") / total_degree
    candidate = when((col("node") != col("other")) & (gain > 0), struct(gain, "other"))
    best_neighbours = materialize(
        graph.groupBy("node").agg(
            coalesce(F.max(candidate)["other"], "node").alias("partner")
        )
    )
    # Mutual best neighbours get the same label, as do all nodes that select either of them.
    two_hop_paths = salted_join(
        best_neighbours, best_neighbours.toDF("partner", "next_partner"), ["partner"]
    )
    return two_hop_paths.select("node", least("partner", "next_partner").alias("label"))
