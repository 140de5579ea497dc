import json
import math

import pytest
from pyspark.sql import functions as F

from stratum.plans import wells_map


def to_grid(latitude, longitude):
    """Easting and northing, by integrating the meridian arc and expanding around the central meridian."""
    a, f = wells_map.SEMI_MAJOR_AXIS, wells_map.FLATTENING
    e2 = f * (2 - f)
    phi, lam = math.radians(latitude), math.radians(longitude - wells_map.ORIGIN_LONGITUDE)
    start, steps = math.radians(wells_map.ORIGIN_LATITUDE), 2000
    h = (phi - start) / steps
    rate = lambda p: a * (1 - e2) / (1 - e2 * math.sin(p) ** 2) ** 1.5
    arc = h / 3 * sum((1 if i in (0, steps) else 4 if i % 2 else 2) * rate(start + i * h) for i in range(steps + 1))
    c, t, n2 = math.cos(phi), math.tan(phi) ** 2, e2 / (1 - e2) * math.cos(phi) ** 2
    nu, x = a / math.sqrt(1 - e2 * math.sin(phi) ** 2), lam * c
    east = nu * (x + x**3 / 6 * (1 - t + n2) + x**5 / 120 * (5 - 18 * t + t * t + 14 * n2 - 58 * t * n2))
    north = arc + nu * math.tan(phi) * (x**2 / 2 + x**4 / 24 * (5 - t + 9 * n2 + 4 * n2**2) + x**6 / 720 * (61 - 58 * t + t * t))
    return wells_map.FALSE_EASTING + wells_map.SCALE * east, wells_map.FALSE_NORTHING + wells_map.SCALE * north


def test_degrees_invert_the_projection(spark):
    places = [(53.349794, -6.260248), (51.5, -10.4), (55.3, -7.0), (53.5, -8.0), (52.0, -8.0)]
    points = spark.createDataFrame([(*p, *to_grid(*p)) for p in places], "a double, b double, x double, y double")
    for r in wells_map.with_degrees(points, F.col("x"), F.col("y")).collect():
        assert (r.latitude, r.longitude) == (pytest.approx(r.a, abs=1e-8), pytest.approx(r.b, abs=1e-8))
    one = wells_map.with_degrees(spark.range(1), F.lit(715830), F.lit(734697)).first()
    assert (round(one.latitude, 6), round(one.longitude, 6)) == (53.349794, -6.260248)


def test_layer_is_written_as_features(spark, scratch):
    schema = "well_id string, coord_x double, coord_y double, has_location_data boolean, source_type string, county string, yield_category string"
    made = [("a", 6e5, 75e4, True, None, "Kerr", "Low"), ("b", 0.0, 5.0, True, None, None, None), ("c", 5.0, 12e5, True, None, None, None),
            ("d", 6e5, 75e4, None, None, None, None), ("e", 6e5, None, True, None, None, None)]
    layer = wells_map.map_layer(spark.createDataFrame(made, schema))
    wells_map.write_geojson(layer, f"{scratch}/layer")
    features = [json.loads(r.value) for r in spark.read.text(f"{scratch}/layer").collect()]
    assert len(features) == 1 and features[0]["type"] == "Feature" and features[0]["geometry"]["type"] == "Point"
    assert features[0]["geometry"]["coordinates"] == [pytest.approx(-8.0, abs=1e-9), pytest.approx(53.5, abs=1e-9)]
    assert features[0]["properties"] == {"well_id": "a", "source_type": None, "county": "Kerr", "yield_category": "Low"}
