"""Great-circle distance and coordinate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersight.functions.numbers import round_half_even, shortest_text

EARTH_RADIUS_KM = 6371.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Haversine distance in km between two points given in decimal degrees.

    2 * R * asin(sqrt(a)), a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlng/2).
    Null when any coordinate is null.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = F.radians(_c(lat2) - _c(lat1))
    dlng = F.radians(_c(lng2) - _c(lng1))
    s_lat = F.sin(dlat / 2)
    s_lng = F.sin(dlng / 2)
    a = s_lat * s_lat + F.cos(p1) * F.cos(p2) * s_lng * s_lng
    return F.lit(2.0) * F.lit(EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def distance_km(lat1, lng1, lat2, lng2, digits: int = 2) -> Column:
    """Haversine distance stored to `digits` decimals, rounded half to even."""
    return round_half_even(haversine_km(lat1, lng1, lat2, lng2), digits)


def geo_key(lat: Column | str, lng: Column | str, digits: int = 4) -> Column:
    """Coordinates rounded to `digits` decimals as text joined by '_': 12.9728_80.25."""
    lat_t = shortest_text(_c(lat), digits)
    lng_t = shortest_text(_c(lng), digits)
    return F.concat(lat_t, F.lit("_"), lng_t)
