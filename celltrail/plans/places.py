"""Geo clustering of each subscriber's activity into places. Distances are Euclidean, in degrees."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    hypot,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from celltrail.functions.geo import squared_distance_degrees
from celltrail.operators.clustering import (
    assign_clusters,
    choose_clusters,
    candidate_k_values,
    select_k_by_cost_drop,
)
from celltrail.operators.skew import salted_join
from celltrail.plans.movement import validate_speed_in_metres
from celltrail.plans.records import filter_with_subscriber, filter_valid_position
from celltrail.settings import Settings
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import materialise

POINT_COLUMNS = (SUBSCRIBER, "phone_price_category", "lat", "lon")
RESULT_NAMES = {"k": "number_geo_clusters", "cost": "geo_cluster_error"}


def get_weighted_points(events: DataFrame) -> DataFrame:
    """Return each subscriber's distinct points as clustering ``features``, with the record count as ``weight``.

    ``events`` must have numeric coordinates. Null coordinates default to 0.0, and ``n_defaulted`` counts the affected
    records. Records with a null or excluded phone price category are dropped.
    """
    return get_all_weighted_points(events.filter(_is_eligible_for_clustering(events)))


def _is_eligible_for_clustering(events: DataFrame) -> Column:
    return col("phone_price_category") != Settings.of(events).excluded_price_category


def get_all_weighted_points(events: DataFrame) -> DataFrame:
    """Like :func:`get_weighted_points`, but keep records with an ineligible price category at zero weight."""
    is_eligible = _is_eligible_for_clustering(events)
    is_defaulted = is_eligible & (col("lat").isNull() | col("lon").isNull())
    lat, lon = (coalesce(name, lit(0.0)).alias(name) for name in ("lat", "lon"))
    return (
        filter_with_subscriber(events)
        .select(
            SUBSCRIBER,
            lat,
            lon,
            is_eligible.alias("counts"),
            is_defaulted.alias("defaulted"),
        )
        .groupBy(SUBSCRIBER, "lat", "lon")
        .agg(
            array("lat", "lon").alias("features"),
            count_if("counts").alias("weight"),
            count_if("defaulted").alias("n_defaulted"),
        )
    )


def geo_clusters(events: DataFrame) -> DataFrame:
    """Return each subscriber's geo cluster count, error and centres, given events with numeric coordinates."""
    points = materialise(
        get_weighted_points(events).select(SUBSCRIBER, "features", "weight")
    )
    return choose_clusters(points, SUBSCRIBER).withColumnsRenamed(RESULT_NAMES)


def cluster_validated_positions(records: DataFrame) -> DataFrame:
    """Cluster only positions that pass speed validation, so missing or wrong mast coordinates do not form clusters."""
    positions = count_visits(validate_speed_in_metres(records).filter("is_valid_coord"))
    return choose_clusters(positions, SUBSCRIBER).withColumnsRenamed(RESULT_NAMES)


def get_visited_positions(records: DataFrame) -> DataFrame:
    """Count visits per subscriber and valid position. Missing coordinates are dropped rather than defaulted to zero."""
    return count_visits(filter_valid_position(filter_with_subscriber(records)))


def count_visits(events: DataFrame) -> DataFrame:
    """Materialise record counts per subscriber and position as ``weight``, and add the coordinates as ``features``."""
    visits = events.groupBy(SUBSCRIBER, "lat", "lon").agg(count("*").alias("weight"))
    return materialise(visits).withColumn("features", array("lat", "lon"))


def assign_places(positions: DataFrame, models: DataFrame) -> DataFrame:
    """Assign each visited position to one of the subscriber's fitted clusters."""
    return assign_clusters(positions, models, SUBSCRIBER).select(
        SUBSCRIBER,
        "lat",
        "lon",
        col("weight").alias("n_records"),
        "k",
        col("cluster").alias("place"),
        col("centre")[0].alias("centre_lat"),
        col("centre")[1].alias("centre_lon"),
    )


def summarise_top_places(points: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the record shares of each subscriber's top two places and the distance between them in degrees."""
    places_by_weight = sort_array(collect_list(struct("weight", "centre")), asc=False)
    places = (
        assign_clusters(points, models, SUBSCRIBER)
        .groupBy(SUBSCRIBER, "centre")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(SUBSCRIBER)
        .agg(places_by_weight.alias("top"), F.sum("weight").alias("n"))
    )
    first, second = get("top", 0), get("top", 1)
    distance = hypot(
        *(first["centre"][axis] - second["centre"][axis] for axis in (0, 1))
    )
    return places.select(
        SUBSCRIBER,
        (first["weight"] / col("n")).alias("first_place_share"),
        (second["weight"] / col("n")).alias("second_place_share"),
        distance.alias("main_places_apart"),
    )


def top_places_elbow(positions: DataFrame) -> DataFrame:
    """Compute a baseline cost curve and choose k without fitting, using each subscriber's top k positions as centres."""
    k_values = candidate_k_values(Settings.of(positions))
    # Spark applies the row_number limit within each input partition first, so hot keys are trimmed before the shuffle.
    rank = row_number().over(
        Window.partitionBy(SUBSCRIBER).orderBy(desc("weight"), "lat", "lon")
    )
    top_positions = (
        positions.withColumn("rank", rank)
        .filter(col("rank") <= k_values[-1])
        .groupBy(SUBSCRIBER)
        .agg(sort_array(collect_list(struct("rank", "lat", "lon"))).alias("top"))
    )
    distances = [
        squared_distance_degrees((get("top", i)["lat"], get("top", i)["lon"]))
        for i in range(k_values[-1])
    ]
    costs = array(
        *(
            F.sum(col("weight") * array_min(F.slice("distances", 1, k)))
            for k in k_values
        )
    )
    k = col("place") + k_values[0]
    return (
        salted_join(positions, top_positions, [SUBSCRIBER])
        .withColumn("distances", array(*distances))
        .groupBy(SUBSCRIBER)
        .agg(costs.alias("costs"))
        .withColumn("best", select_k_by_cost_drop(col("costs"), k_values, decimals=6))
        .select(SUBSCRIBER, "best", posexplode("costs").alias("place", "cost"))
        .select(SUBSCRIBER, k.alias("k"), "cost", (k == col("best")).alias("chosen"))
    )
