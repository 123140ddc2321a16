"""Restaurants that are one kitchen, though rounding gave their coordinates different keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.geo import EARTH_RADIUS_KM, haversine_km
from ordersight.operators.components import connected_components
from ordersight.operators.star import with_restaurant_key

SAME_KITCHEN_METRES = 20.0


def close_restaurants(restaurants: DataFrame, metres: float = SAME_KITCHEN_METRES) -> DataFrame:
    """Pairs (a, b) of restaurant ids, a < b, that lie at most so many metres apart.

    Positions are points of the globe, put into cubes as wide as the distance.
    Close ones lie in the same cube or in one beside it, on whichever side of
    a rounding edge, of a pole or of the date line.
    """
    lat, lng = F.radians("restaurant_lat"), F.radians("restaurant_lng")
    point = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    # A little wider than the distance, so that no rounding of the last bits matters.
    cube = [F.floor(c * (EARTH_RADIUS_KM * 1000 / metres * 0.999999)).alias(name) for name, c in zip("xyz", point, strict=True)]
    placed = restaurants.where("restaurant_lat is not null and restaurant_lng is not null")
    placed = placed.select(F.col("restaurant_id").alias("b"), F.col("restaurant_lat").alias("_lat"), F.col("restaurant_lng").alias("_lng"), *cube)
    around = placed.select(F.col("b").alias("a"), F.col("_lat").alias("_lat_a"), F.col("_lng").alias("_lng_a"), "x", "y", "z")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    near = haversine_km("_lat_a", "_lng_a", "_lat", "_lng") * 1000 <= metres
    return around.join(placed, ["x", "y", "z"]).where((F.col("a") < F.col("b")) & near).select("a", "b")


def kitchens(restaurants: DataFrame, cleaned: DataFrame, metres: float = SAME_KITCHEN_METRES) -> DataFrame:
    """Each restaurant's kitchen and the orders of both.

    Restaurants linked by a chain of close pairs are one kitchen, named by its
    smallest restaurant_id. One without coordinates is a kitchen of its own.
    """
    linked = connected_components(close_restaurants(restaurants, metres))
    counts = with_restaurant_key(cleaned).groupBy(F.col("restaurant_key").alias("_key")).agg(F.count(F.lit(1)).alias("_orders"))
    found = restaurants.join(counts, F.col("restaurant_key").eqNullSafe(F.col("_key")), "left")
    found = found.join(linked, F.col("restaurant_id") == F.col("node"), "left")
    found = found.select(
        "restaurant_id", F.coalesce("component", "restaurant_id").alias("kitchen_id"), F.coalesce("_orders", F.lit(0)).alias("restaurant_orders")
    )
    sums = found.groupBy("kitchen_id").agg(F.sum("restaurant_orders").alias("kitchen_orders"))
    return found.join(sums, "kitchen_id").select("restaurant_id", "kitchen_id", "restaurant_orders", "kitchen_orders")
