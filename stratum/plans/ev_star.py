"""The vehicle mart as a dimensional model: facts with keys to model, place and utility tables.

Dimension tables only grow.  A member keeps the key that the load which first saw it gave it,
so reports built on earlier keys stay right.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import text
from stratum.plans import ev
from stratum.session import new_run_folder
from stratum.sources.snapshots import SnapshotTable

MODEL = ("make", "model", "model_year", "ev_type")
PLACE = ("state", "county", "city", "postal_code")
UTILITY = ("utility",)
FACT_COLUMNS = ("dol_vehicle_id", "model_key", "place_key", "electric_range", "base_msrp", "modified_at")


def _lookup(df: DataFrame, dimension: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """``df`` joined with its members in ``dimension``; NULL is a value like any other."""
    known = dimension.withColumnsRenamed({c: f"_{c}" for c in columns})
    same: Column = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return df.join(known, same, how).drop(*[f"_{c}" for c in columns])


def add_members(table: SnapshotTable, rows: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Give every member in ``rows`` that the dimension lacks a fresh key; return the whole dimension."""
    members = rows.select(*columns).distinct()
    table.ensure(members.limit(0).select(F.lit(0).cast("long").alias(key), *columns))
    if _lookup(members, table.read(), columns, "left_anti").isEmpty():
        return table.read()

    def extend(stored: DataFrame) -> DataFrame:
        last = stored.agg(F.coalesce(F.max(key), F.lit(0)).alias("_last"))
        fresh = _lookup(members, stored, columns, "left_anti").crossJoin(F.broadcast(last))
        return stored.unionByName(fresh.select((F.col("_last") + 1 + F.monotonically_increasing_id()).alias(key), *columns))

    return table.update(extend)


def load_star(spark: SparkSession, mart: DataFrame, root: str, work_folder: str) -> DataFrame:
    """Publish the ``models``, ``places``, ``utilities``, ``vehicle_utilities`` and ``vehicles`` tables under ``root``.

    ``mart`` has one row per vehicle.  It is written once to ``work_folder``, since every
    table derives from it.  Returns the facts (``vehicles``).
    """
    columns = ("dol_vehicle_id", *MODEL, *PLACE, "electric_utility", "electric_range", "base_msrp", "modified_at")
    mart.select(*columns).write.mode("errorifexists").parquet(f"{work_folder}/mart")
    mart = spark.read.parquet(f"{work_folder}/mart")
    names = F.array_distinct(F.transform(F.split("electric_utility", ev.UTILITY_SEPARATOR), text.blank_to_null))
    served = mart.select("dol_vehicle_id", F.explode(names).alias("utility")).where(F.col("utility").isNotNull())

    models = add_members(SnapshotTable(spark, f"{root}/models"), mart, MODEL, "model_key")
    places = add_members(SnapshotTable(spark, f"{root}/places"), mart, PLACE, "place_key")
    utilities = add_members(SnapshotTable(spark, f"{root}/utilities"), served, UTILITY, "utility_key")
    bridge = _lookup(served, utilities, UTILITY, "inner").select("dol_vehicle_id", "utility_key")
    SnapshotTable(spark, f"{root}/vehicle_utilities").publish(bridge)
    facts = _lookup(_lookup(mart, models, MODEL, "inner"), places, PLACE, "inner")
    return SnapshotTable(spark, f"{root}/vehicles").publish(facts.select(*FACT_COLUMNS))


def ev_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The dimensional model of all registration rows, in a new run folder."""
    folder = new_run_folder(spark, "ev-star")
    return load_star(spark, ev.mart_of(spark, root), f"{folder}/star", f"{folder}/work")
