"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from martwright.operators.frames import symmetrize_pairs
from martwright.operators.joins import salted_join
from martwright.runtime import materialize


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label``."""
    for endpoint in ("node", "other"):
        labelled = salted_join(
            edges, labels.select(col("node").alias(endpoint), "label"), [endpoint]
        )
        edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` that has an edge to another node.

    Each iteration labels every node with the lowest-hash node in its neighbourhood and drops the resulting
    self-loops. The graph shrinks by a constant factor, so even a long chain takes O(log n) iterations. The first
    iteration compares raw ids instead of hashes, which immediately resolves any star centred on its smallest id.
    """
    is_not_self_loop = col("node") != col("other")
    edges = materialize(edges.where(is_not_self_loop))
    label_mappings = []
    for seed in count():
        node_key, other_key = (
            xxhash64(endpoint, lit(seed)) if seed else col(endpoint)
            for endpoint in ("node", "other")
        )
        representative = min_by(
            when(node_key < other_key, col("node")).otherwise(col("other")),
            least(node_key, other_key),
        )
        label_mappings.append(
            materialize(
                symmetrize_pairs(edges, "node", "other")
                .groupBy("node")
                .agg(representative.alias("label"))
            )
        )
        endpoints = least("node", "other").alias("node"), greatest(
            "node", "other"
        ).alias("other")
        edges = materialize(
            relabel(edges, label_mappings[-1])
            .where(is_not_self_loop)
            .select(*endpoints)
            .distinct()
        )
        if edges.isEmpty():
            return resolve_labels(label_mappings)


def resolve_labels(label_mappings: list[DataFrame]) -> DataFrame:
    """Return each node's final label by composing the mappings. The labels of one are the nodes of the next."""
    labels = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        final_labels = labels.select(
            col("node").alias("label"), col("label").alias("final")
        )
        joined = salted_join(mapping, final_labels, ["label"], "left")
        labels = materialize(
            joined.select("node", coalesce("final", "label").alias("label"))
        )
    return labels
