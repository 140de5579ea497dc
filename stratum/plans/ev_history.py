"""What the registration rows tell beyond the current mart: each vehicle's places over time,
how the fleet of each city grew, and what every CSV drop did to the mart.

Rows are accepted and cleaned as for the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import bins
from stratum.operators import dedupe
from stratum.plans import ev

PLACE = ("county", "city", "postal_code")


def _moves(rows: DataFrame, *group: str) -> DataFrame:
    """Those of ``rows`` whose place differs from that of the row before, and the first of each group."""
    before = F.lag(F.struct(*PLACE)).over(Window.partitionBy(*group).orderBy("modified_at"))
    return rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct(*PLACE))).drop("_before")


def registration_history(raw: DataFrame) -> DataFrame:
    """One row per period that a vehicle was registered at one county, city and postal code.

    A period ends where the next one begins; the last one is current.  Rows are first reduced
    to moves within a month, so that a vehicle with very many rows isn't sorted as a whole.
    """
    accepted = ev.parse_rows(raw).where(F.size("reasons") == 0)
    rows = accepted.select("dol_vehicle_id", "modified_at", *PLACE, "_source_file", "_line_no")
    versions = dedupe.last_per_key(rows, ["dol_vehicle_id", "modified_at"], F.struct("_source_file", "_line_no"))
    versions = versions.drop("_source_file", "_line_no").withColumn("_month", F.date_trunc("month", "modified_at"))
    moves = _moves(_moves(versions, "dol_vehicle_id", "_month"), "dol_vehicle_id")
    in_order = Window.partitionBy("dol_vehicle_id").orderBy("modified_at")
    return moves.select(
        "dol_vehicle_id",
        F.row_number().over(in_order).alias("period_no"),
        *PLACE,
        F.col("modified_at").alias("valid_from"),
        F.lead("modified_at").over(in_order).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def fleet_timeline(raw: DataFrame) -> DataFrame:
    """Vehicles added, moved in, moved out and registered at each county and city, for every month (UTC) with a change.

    Only a vehicle's last row of a month counts.  It is compared with the one of the month
    before that has any, so tasks see one row a month of a vehicle and of a city.
    """
    accepted = ev.parse_rows(raw).where(F.size("reasons") == 0)
    place = F.struct(*[F.coalesce(c, F.lit(bins.UNKNOWN)).alias(c) for c in ("county", "city")])
    rows = accepted.select("dol_vehicle_id", ev.utc_month(F.col("modified_at")).alias("month"), place.alias("place"), *ev.VERSION_ORDER)
    ends = dedupe.last_per_key(rows, ["dol_vehicle_id", "month"], F.struct(*ev.VERSION_ORDER))
    before = F.lag("place").over(Window.partitionBy("dol_vehicle_id").orderBy("month"))
    moves = ends.select("month", "place", before.alias("before")).where(~F.col("before").eqNullSafe(F.col("place")))
    change = F.when(F.col("before").isNull(), F.lit("added")).otherwise(F.lit("moved_in"))
    events = F.array(
        F.struct("place", change.alias("change")), F.struct(F.col("before").alias("place"), F.lit("moved_out").alias("change"))
    )
    changes = moves.select("month", F.inline(events)).where(F.col("place").isNotNull()).groupBy("month", "place.county", "place.city").agg(
        *[F.count_if(F.col("change") == c).alias(c) for c in ("added", "moved_in", "moved_out")]
    )
    so_far = Window.partitionBy("county", "city").orderBy("month")
    return changes.withColumn("vehicles", F.sum(F.col("added") + F.col("moved_in") - F.col("moved_out")).over(so_far))


def load_report(raw: DataFrame) -> DataFrame:
    """Rows read and rejected, and vehicles inserted, updated and left alone, by each file in name order.

    Of a vehicle's rows in one file only the newest matters.  It replaces the stored one unless
    an earlier file had a newer one.
    """
    parsed = ev.parse_rows(raw)
    good = F.size("reasons") == 0
    files = parsed.groupBy("_source_file", F.when(good, F.col("dol_vehicle_id")).alias("_vehicle")).agg(
        F.count("*").alias("rows"), F.count_if(~good).alias("rejected"), F.max(F.when(good, F.col("modified_at"))).alias("_newest")
    )
    earlier = Window.partitionBy("_vehicle").orderBy("_source_file").rowsBetween(Window.unboundedPreceding, -1)
    known = files.where("_vehicle is not null").withColumn("_stored", F.max("_newest").over(earlier))
    rejects = files.where("_vehicle is null").withColumn("_stored", F.lit(None).cast("timestamp"))
    return known.unionByName(rejects).groupBy(F.col("_source_file").alias("source_file")).agg(
        F.sum("rows").alias("rows"),
        F.sum("rejected").alias("rejected"),
        F.count_if(F.col("_vehicle").isNotNull() & F.col("_stored").isNull()).alias("inserted"),
        F.count_if(F.col("_newest") >= F.col("_stored")).alias("updated"),
        F.count_if(F.col("_newest") < F.col("_stored")).alias("stale"),
    )


def ev_registration_history(spark: SparkSession, root: str) -> DataFrame:
    return registration_history(ev.raw_of(spark, root))


def ev_load_report(spark: SparkSession, root: str) -> DataFrame:
    return load_report(ev.raw_of(spark, root))


def ev_fleet_timeline(spark: SparkSession, root: str) -> DataFrame:
    return fleet_timeline(ev.raw_of(spark, root))
