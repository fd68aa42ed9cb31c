"""Connected components (patches) of each key's grid cells, for components and keys of any size.

Cells are first labelled within square tiles, whose size bounds the work per task. Only the tile-local components that
touch across a tile border enter the distributed algorithm, whose iteration count is logarithmic in the length of the
longest chain of such components.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
)

from celltrail.functions.columns import nested_literal
from celltrail.kernels.blocks import to_list_array
from celltrail.kernels.patches import FORWARD_NEIGHBOUR_OFFSETS, label_connected_cells
from celltrail.operators.skew import salted_join
from celltrail.sources.scratch import materialise, release

CELL_COLUMNS = ("cell_y", "cell_x")
TILE_SIDE = 256


def with_connected_component(
    cells: DataFrame, key: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Add ``patch``, the smallest cell in the row's connected component. Cells sharing an edge or corner are adjacent.

    ``cells`` has one row per non-null ``key``, ``cell_y`` and ``cell_x``.
    """
    cell_struct = struct(
        *CELL_COLUMNS,
        *(name for name in cells.columns if name not in (key, *CELL_COLUMNS))
    )
    tiles = cells.groupBy(
        key, *_tile_coordinates(col("cell_y"), col("cell_x"), tile_side)
    ).agg(sort_array(collect_list(cell_struct)).alias("cell"))
    tile_labels = tiles.withColumn("piece", _label_tile_components(tile_side))
    labelled = materialise(
        tile_labels.select(key, inline(arrays_zip("cell", "piece"))).select(
            key, "cell.*", "piece"
        )
    )
    roots = find_connected_components(
        _find_cross_tile_edges(labelled, key, tile_side), key
    ).withColumnRenamed("high", "piece")
    return labelled.join(roots, [key, "piece"], "left").select(
        *cells.columns, coalesce("low", "piece").alias("patch")
    )


def _tile_coordinates(row: Column, column: Column, side: int) -> tuple[Column, Column]:
    return floor(row / side).alias("tile_y"), floor(column / side).alias("tile_x")


def _label_tile_components(side: int) -> Column:
    @arrow_udf("array<struct<cell_y: int, cell_x: int>>")
    def find_root_cells(tiles: pa.Array) -> pa.Array:
        sizes = tiles.value_lengths().to_numpy()
        rows, columns = (
            tiles.flatten().field(name).to_numpy() for name in CELL_COLUMNS
        )
        roots = label_connected_cells(rows, columns, sizes, side)
        return to_list_array(
            pa.StructArray.from_arrays([rows[roots], columns[roots]], CELL_COLUMNS),
            sizes,
        )

    return find_root_cells("cell")


def _find_cross_tile_edges(labelled: DataFrame, key: str, side: int) -> DataFrame:
    """Return the pairs of tile-local components, ``high`` and ``low``, that touch across a tile border."""
    row, column = map(col, CELL_COLUMNS)
    border_cells = labelled.filter(
        pmod(row, side).isin(0, side - 1) | pmod(column, side).isin(0, side - 1)
    )
    next_row = row + col("step")[0]
    next_column = column + col("step")[1]
    neighbours = (
        border_cells.withColumn(
            "step",
            explode(nested_literal(FORWARD_NEIGHBOUR_OFFSETS, "array<array<int>>")),
        )
        .filter(
            struct(*_tile_coordinates(row, column, side))
            != struct(*_tile_coordinates(next_row, next_column, side))
        )
        .select(
            key,
            next_row.alias("cell_y"),
            next_column.alias("cell_x"),
            col("piece").alias("origin"),
        )
    )
    pairs = neighbours.join(border_cells, [key, *CELL_COLUMNS])
    return pairs.select(
        key,
        greatest("origin", "piece").alias("high"),
        least("origin", "piece").alias("low"),
    )


def find_connected_components(edges: DataFrame, key: str) -> DataFrame:
    """Rewrite ``high``-to-``low`` edges until each ``high`` points to the smallest node in its component.

    Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014).
    """
    previous_edges = None
    while True:
        edges = materialise(edges.distinct())
        release(previous_edges)
        previous_edges = edges
        if _is_star_forest(edges, key):
            return edges
        min_neighbours = edges.groupBy(key, col("high").alias("node")).agg(
            F.min("low").alias("lowest")
        )
        edges = salted_join(
            edges, min_neighbours.withColumnRenamed("node", "low"), [key, "low"], "left"
        ).select(key, "high", coalesce("lowest", "low").alias("low"))
        min_neighbours = edges.groupBy(key, "high").agg(F.min("low").alias("lowest"))
        source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        edges = edges.join(min_neighbours, [key, "high"]).select(
            key, source.alias("high"), col("lowest").alias("low")
        )


def _is_star_forest(edges: DataFrame, key: str) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(
        key, posexplode(array("low", "high")).alias("points_down", "node")
    )
    nodes = endpoints.groupBy(key, "node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("links")
    )
    return nodes.filter("points_down = 1 AND links > 1").isEmpty()
