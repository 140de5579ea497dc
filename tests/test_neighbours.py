import math
import random

import pytest

from stratum.plans import wells_neighbours

SCHEMA = "well_id string, coord_x decimal(12,4), coord_y decimal(12,4), yield_m3_day decimal(10,2), has_location_data boolean"


@pytest.mark.parametrize("cell_points", [2000, 3])
def test_neighbours_equal_all_pairs(spark, cell_points):
    """Wells in a crowded area, many at one point, some exactly at the radius, some across the axes."""
    rng = random.Random(1)
    places = [(rng.randrange(-90000, 90000), rng.randrange(-90000, 90000)) for _ in range(150)] + [(5000, 5000)] * 40
    places += [(400000, 0), (400000 + 20000, 0), (440000, 1), (460001, 0)]
    wells = [(f"w{i}", x, y, rng.choice([None, 0, 125, 99999])) for i, (x, y) in enumerate(places)]
    rows = spark.createDataFrame([(w, str(x), str(y), str(q) if q is not None else None) for w, x, y, q in wells], "w string, x string, y string, q string")
    rows = rows.selectExpr("w well_id", "cast(x as decimal(12,4)) / 10 coord_x", "cast(y as decimal(12,4)) / 10 coord_y", "cast(q as decimal(10,2)) / 100 yield_m3_day", "true has_location_data")
    mart = spark.createDataFrame([("no place", None, None, None, True), ("unchecked", None, None, None, None)], SCHEMA).unionByName(rows)
    found = {r.well_id: r for r in wells_neighbours.neighbour_yield(mart, 2000, cell_points).collect()}
    assert len(found) == len(wells)
    for name, x, y, _ in wells:
        near = [(math.hypot(x - a, y - b), q or 0) for other, a, b, q in wells if other != name and (x - a) ** 2 + (y - b) ** 2 <= 20000**2]
        row = found[name]
        assert row.neighbours == len(near) and round(row.neighbour_yield_m3_day * 100) == sum(q for _, q in near)
        assert row.nearest_m == (pytest.approx(min(near)[0] / 10, abs=1e-6) if near else None)
