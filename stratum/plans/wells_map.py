"""Wells as a map layer: grid coordinates to latitude and longitude, written as GeoJSON.

The grid is a transverse Mercator projection (EPSG:2157).  It is inverted by the series in
the third flattening that the EPSG guidance gives, in plain column arithmetic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans.wells import GRID_X_MAX, GRID_Y_MAX
from stratum.session import new_run_folder, read_table

# GRS80 ellipsoid, and the grid's origin, scale on the central meridian, and false origin.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101
ORIGIN_LATITUDE, ORIGIN_LONGITUDE = 53.5, -8.0
SCALE = 0.99982
FALSE_EASTING, FALSE_NORTHING = 600000.0, 750000.0

N = FLATTENING / (2 - FLATTENING)
ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
RADIUS = SEMI_MAJOR_AXIS / (1 + N) * (1 + N**2 / 4 + N**4 / 64)
# Series terms from the sphere to the grid, and back.
TO_GRID = (
    N / 2 - 2 * N**2 / 3 + 5 * N**3 / 16 + 41 * N**4 / 180,
    13 * N**2 / 48 - 3 * N**3 / 5 + 557 * N**4 / 1440,
    61 * N**3 / 240 - 103 * N**4 / 140,
    49561 * N**4 / 161280,
)
FROM_GRID = (
    N / 2 - 2 * N**2 / 3 + 37 * N**3 / 96 - N**4 / 360,
    N**2 / 48 + N**3 / 15 - 437 * N**4 / 1440,
    17 * N**3 / 480 - 37 * N**4 / 840,
    4397 * N**4 / 161280,
)
LATITUDE_STEPS = 5  # each step gains over two digits
PROPERTIES = ("well_id", "source_type", "county", "yield_category")


def _origin_arc() -> float:
    """Distance on the ellipsoid from the equator to the grid's origin, over ``RADIUS``."""
    sine = math.sin(math.radians(ORIGIN_LATITUDE))
    sphere = math.atan(math.sinh(math.atanh(sine) - ECCENTRICITY * math.atanh(ECCENTRICITY * sine)))
    return sphere + sum(h * math.sin(2 * i * sphere) for i, h in enumerate(TO_GRID, 1))


def with_degrees(df: DataFrame, easting: Column, northing: Column) -> DataFrame:
    """``df`` with ``latitude`` and ``longitude`` in decimal degrees of a point on the grid."""
    at = df.withColumns({
        "_east": (easting.cast("double") - FALSE_EASTING) / (RADIUS * SCALE),
        "_north": (northing.cast("double") - FALSE_NORTHING) / (RADIUS * SCALE) + _origin_arc(),
    })
    east, north = F.col("_east"), F.col("_north")
    sphere = at.withColumns({
        "_e": east - sum(h * F.cos(2 * i * north) * F.sinh(2 * i * east) for i, h in enumerate(FROM_GRID, 1)),
        "_n": north - sum(h * F.sin(2 * i * north) * F.cosh(2 * i * east) for i, h in enumerate(FROM_GRID, 1)),
    }).withColumn("_b", F.asin(F.sin("_n") / F.cosh("_e")))
    flat = F.asinh(F.tan("_b"))
    stretched = flat
    for _ in range(LATITUDE_STEPS):
        stretched = flat + ECCENTRICITY * F.atanh(ECCENTRICITY * F.tanh(stretched))
    return sphere.withColumns({
        "latitude": F.degrees(F.atan(F.sinh(stretched))),
        "longitude": ORIGIN_LONGITUDE + F.degrees(F.asin(F.tanh("_e") / F.cos("_b"))),
    }).drop("_east", "_north", "_e", "_n", "_b")


def map_layer(mart: DataFrame) -> DataFrame:
    """Every well with a checked location inside the grid, with its place in degrees."""
    x, y = F.col("coord_x"), F.col("coord_y")
    placed = mart.where(F.col("has_location_data") & (x > 0) & (x < GRID_X_MAX) & (y > 0) & (y < GRID_Y_MAX))
    return with_degrees(placed, x, y).select("well_id", "latitude", "longitude", *PROPERTIES[1:])


def write_geojson(layer: DataFrame, folder: str) -> None:
    """Write each well as a GeoJSON point feature on a line of its own, the form that map tools read in parallel."""
    point = F.struct(F.lit("Point").alias("type"), F.array("longitude", "latitude").alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), point.alias("geometry"), F.struct(*PROPERTIES).alias("properties"))
    layer.select(F.to_json(feature, {"ignoreNullFields": "false"})).write.mode("errorifexists").text(folder)


def wells_map_layer(spark: SparkSession, root: str) -> DataFrame:
    """Write the layer of all mart wells to a new run folder, and return its rows."""
    layer = map_layer(read_table(spark, root, "well_mart"))
    write_geojson(layer, f"{new_run_folder(spark, 'wells-map')}/wells.geojsonl")
    return layer
