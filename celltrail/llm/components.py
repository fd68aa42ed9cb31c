"""Connected components of a graph of any size, by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from celltrail.llm.tables import checkpoint_table
from celltrail.sources.scratch import release


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their labels. Both join sides are plain shuffles, so Spark can split skewed keys."""
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("new"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("new", column))
        .drop("new")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return checkpointed ``node, label`` rows for all edge endpoints ``a, b``. A label is one node of the component.

    Each iteration labels every node with the lowest-hash node among itself and its neighbours. Rehashing merges a
    constant fraction of the nodes each time, so even a path graph needs only O(log n) iterations over ever fewer edges.
    """
    edges = checkpoint_table(edges.select("a", "b"))
    label_history = []
    while not label_history or not edges.isEmpty():
        endpoints = [
            struct(
                xxhash64(lit(len(label_history)), col).alias("draw"),
                F.col(col).alias("name"),
            )
            for col in "ab"
        ]
        candidates = edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
        )
        labels = checkpoint_table(
            candidates.groupBy("node").agg(
                min_by("offer.name", "offer.draw").alias("label")
            )
        )
        cross_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", labels), "b", labels
        ).filter(F.col("a") != F.col("b"))
        contracted = checkpoint_table(
            cross_edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        release(edges)
        edges = contracted
        label_history.append(labels)

    final_labels = label_history[-1]
    for labels in reversed(label_history[:-1]):
        final_labels = _relabel_nodes(labels, "label", final_labels)
    result = checkpoint_table(final_labels.select("node", "label"))
    release(edges, *label_history)
    return result
