"""Impute missing weather from the nearest airport with a reading for the same hour.

Airports are modelled as points on a sphere and indexed in a 3D grid. Each airport-hour without a reading
searches only the eight surrounding cells for that hour, which avoids a cross join of airports. A 3D grid
needs no special handling at the poles or the antimeridian.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import Lookup, join_lookup_to_aggregates, join_lookups
from tarmac.operators.weather import weather_hourly
from tarmac.schemas import WEATHER_MEASURES
from tarmac.storage import materialize

RADIUS_KM = 200
EARTH_RADIUS_KM = 6371

_HOUR_KEYS = ["fl_date", "dep_hour"]
_AXES = ["x", "y", "z"]


def join_nearest_weather(
    flights: DataFrame,
    airports: DataFrame,
    readings: DataFrame,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Add the weather for the departure hour, with its source ``weather_airport`` and ``distance_km``.

    Only hours with a weather code are used. Prefer the origin's reading, and fall back to the nearest
    one within ``radius_km``, breaking ties by airport code. Airports without valid coordinates neither
    receive nor provide fallback readings.
    """
    positions = materialize(_airport_positions(airports))
    weather = materialize(weather_hourly(readings).filter(F.isnotnull("weathercode")))
    origin_weather = weather.selectExpr(
        "airport_code AS origin",
        *_HOUR_KEYS,
        "0D AS distance_km",
        "airport_code AS weather_airport",
        *WEATHER_MEASURES,
    )
    missing_hours = (
        flights.select("origin", *_HOUR_KEYS)
        .distinct()
        .join(origin_weather, ["origin", *_HOUR_KEYS], "left_anti")
    )

    def cell_index(axis: str, offset_km: float = 0) -> Column:
        return F.floor((F.col(axis) + offset_km) / (2 * radius_km))

    sources = join_lookup_to_aggregates(
        weather, positions, ["airport_code"], "inner"
    ).withColumns({axis: cell_index(axis) for axis in _AXES})
    origin_positions = positions.withColumnsRenamed(
        {"airport_code": "origin", "place": "home"}
    )
    targets = join_lookup_to_aggregates(
        missing_hours, origin_positions, ["origin"], "inner"
    )
    for axis in _AXES:
        targets = targets.withColumn(
            axis,
            F.explode(
                F.sequence(cell_index(axis, -radius_km), cell_index(axis, radius_km))
            ),
        )

    candidates = targets.join(sources, [*_AXES, *_HOUR_KEYS]).withColumn(
        "distance_km", _haversine_distance("home", "place")
    )
    candidate = F.struct(
        "distance_km", F.col("airport_code").alias("weather_airport"), *WEATHER_MEASURES
    )
    nearest = (
        candidates.filter(F.col("distance_km") <= radius_km)
        .groupBy("origin", *_HOUR_KEYS)
        .agg(F.min(candidate).alias("best"))
    )
    filled_weather = origin_weather.unionByName(
        nearest.select("origin", *_HOUR_KEYS, "best.*")
    )
    return join_lookups(flights, Lookup(filled_weather, ["origin", *_HOUR_KEYS]))


def _airport_positions(airports: DataFrame) -> DataFrame:
    """Return each airport's coordinates in radians (``place``) and its Earth-centred Cartesian position in km."""
    valid_airports = airports.filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    unit_vector = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return valid_airports.select(
        "airport_code",
        F.struct(lat.alias("north"), lon.alias("east")).alias("place"),
        *[
            (EARTH_RADIUS_KM * component).alias(axis)
            for axis, component in zip(_AXES, unit_vector)
        ],
    )


def _haversine_distance(start_col: str, end_col: str) -> Column:
    """Return the great-circle distance in km between two coordinate structs, using the haversine formula."""
    start, end = F.col(start_col), F.col(end_col)

    def haversine(field: str) -> Column:
        return F.pow(F.sin((end[field] - start[field]) / 2), 2)

    hav_central_angle = haversine("north") + F.cos(start["north"]) * F.cos(
        end["north"]
    ) * haversine("east")
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav_central_angle, F.lit(1.0))))
