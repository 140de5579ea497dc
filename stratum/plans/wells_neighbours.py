"""Wells near each other, found by a join over grid cells.

Cells are as wide as the radius, so a well's neighbours lie in its own cell and the eight
around it.  Wells at one point are joined as one, and crowded cells are split, so neither a
popular point nor a dense area ends up in one task.  Distances are compared in whole tenths
of a millimetre, the precision of stored coordinates, so the radius is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import read_table

RADIUS_M = 2000
UNITS = 10_000
CELL_POINTS = 2000


def located_wells(mart: DataFrame) -> DataFrame:
    """``well_id, x, y`` (in 1/``UNITS`` of a metre) and the yield of every well with a checked location."""
    placed = mart.where(F.col("has_location_data") & F.col("coord_x").isNotNull() & F.col("coord_y").isNotNull())
    x, y = ((F.col(c) * UNITS).cast("bigint").alias(n) for c, n in (("coord_x", "x"), ("coord_y", "y")))
    return placed.select("well_id", x, y, "yield_m3_day")


def neighbour_yield(mart: DataFrame, radius_m: int = RADIUS_M, cell_points: int = CELL_POINTS) -> DataFrame:
    """Per located well the number of other wells within ``radius_m``, the distance to the nearest, and their summed yield."""
    reach = radius_m * UNITS
    wells = located_wells(mart)
    cell = [F.floor(F.col(c) / reach).alias(f"c{c}") for c in "xy"]
    points = wells.groupBy("x", "y").agg(F.count("*").alias("n"), F.sum("yield_m3_day").alias("total")).select("*", *cell)
    crowded = points.groupBy("cx", "cy").agg(F.ceil(F.count("*") / cell_points).alias("parts")).where("parts > 1")

    # Points of a crowded cell are dealt to its parts; whoever looks there looks into each part.
    parts = F.coalesce("parts", F.lit(1))
    there = points.join(crowded, ["cx", "cy"], "left")
    there = there.select("cx", "cy", F.pmod(F.xxhash64("x", "y"), parts).alias("part"), F.col("x").alias("x2"), F.col("y").alias("y2"), "n", "total")
    around = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c)
    here = points.select("x", "y", around("cx"), "cy").select("x", "y", "cx", around("cy"))
    here = here.join(crowded, ["cx", "cy"], "left").select("x", "y", "cx", "cy", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"))

    squared = (F.col("x") - F.col("x2")) * (F.col("x") - F.col("x2")) + (F.col("y") - F.col("y2")) * (F.col("y") - F.col("y2"))
    near = here.join(there, ["cx", "cy", "part"]).select("x", "y", "n", "total", squared.alias("d")).where(F.col("d") <= reach * reach)
    found = near.groupBy("x", "y").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
        F.min(F.when((F.col("d") > 0) | (F.col("n") > 1), F.col("d"))).alias("nearest"),
    )
    return wells.join(found, ["x", "y"]).select(
        "well_id",
        (F.col("n") - 1).alias("neighbours"),
        (F.sqrt("nearest") / UNITS).alias("nearest_m"),
        (F.col("total") - F.coalesce("yield_m3_day", F.lit(0))).cast("decimal(20,2)").alias("neighbour_yield_m3_day"),
    )


def wells_neighbour_yield(spark: SparkSession, root: str) -> DataFrame:
    return neighbour_yield(read_table(spark, root, "well_mart"))
