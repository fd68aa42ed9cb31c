"""Triangle counting: counts the edges among each node's contacts without enumerating a hub's contact pairs.

Each edge is oriented from its lower-degree endpoint to its higher-degree endpoint. A node then has at most
``sqrt(2 * contacts)`` out-neighbours regardless of its degree, and each triangle is found exactly once, by intersecting
the adjacency lists of its two lowest-ranked nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from celltrail.operators.skew import salted_join
from celltrail.sources.scratch import materialise


def _build_oriented_edges(contacts: DataFrame, owner: str, contact: str) -> DataFrame:
    """Return one ``low, high`` row per edge. ``up`` means low has high as a contact, and ``down`` the reverse."""
    degrees = materialise(
        contacts.select(explode(array(owner, contact)).alias("node"))
        .groupBy("node")
        .count()
    )
    edges = contacts.select(owner, contact)
    for name in (owner, contact):
        edges = materialise(
            salted_join(edges, degrees.toDF(name, f"{name}_degree"), [name])
        )
    src, dst = (
        struct(col(f"{name}_degree").alias("rank"), col(name).alias("node"))
        for name in (owner, contact)
    )
    endpoints = least(src, dst)["node"].alias("low"), greatest(src, dst)["node"].alias(
        "high"
    )
    direction_flags = bool_or(src < dst).alias("up"), bool_or(src > dst).alias("down")
    return materialise(edges.groupBy(*endpoints).agg(*direction_flags))


def count_linked_pairs(contacts: DataFrame, owner: str, contact: str) -> DataFrame:
    """Count the pairs of each owner's contacts that are linked in either direction, as ``n_linked_pairs``.

    ``contacts`` is a materialised table of distinct edges with no nulls or self-loops. Owners with no linked pairs are
    omitted.
    """
    edges = _build_oriented_edges(contacts, owner, contact)
    out_neighbours = struct(
        collect_list("high").alias("all"),
        *(
            collect_list(when(col(direction), col("high"))).alias(direction)
            for direction in ("up", "down")
        ),
    )
    adjacency_lists = materialise(
        edges.groupBy("low").agg(out_neighbours.alias("of_low"))
    )
    joined = salted_join(edges, adjacency_lists.toDF("high", "of_high"), ["high"]).join(
        adjacency_lists, "low"
    )

    def intersect_neighbours(low_field: str, high_field: str) -> Column:
        return array_intersect(f"of_low.{low_field}", f"of_high.{high_field}")

    def to_count_struct(node: Column, count: Column) -> Column:
        return struct(node.alias(owner), count.alias("count"))

    endpoint_counts = array(
        to_count_struct(
            col("low"), when(col("up"), size(intersect_neighbours("up", "all")))
        ),
        to_count_struct(
            col("high"), when(col("down"), size(intersect_neighbours("all", "up")))
        ),
    )
    third_node_counts = transform(
        intersect_neighbours("down", "down"), lambda node: to_count_struct(node, lit(1))
    )
    partial_counts = joined.select(
        inline(concat(endpoint_counts, third_node_counts))
    ).filter(col("count") > 0)
    return partial_counts.groupBy(owner).agg(F.sum("count").alias("n_linked_pairs"))
