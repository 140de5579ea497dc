"""Snapshot tables, the upsert and its laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.operators import merge
from stratum.plans import wells


def test_upsert_keeps_ids_overwrites_nulls_and_adds_fresh_ids(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id bigint, k string, v string")
    source = spark.createDataFrame([(None, "b", None), (None, "c", "z")], "id bigint, k string, v string")
    out = {r["k"]: r for r in merge.upsert(target, source, ["k"], id_col="id").collect()}
    assert out["a"]["id"] == 1 and out["a"]["v"] == "x"
    assert out["b"]["id"] == 2 and out["b"]["v"] is None
    assert out["c"]["id"] > 2


def test_mart_merge_law_and_ids(spark, small_dir, scratch):
    mart = spark.read.parquet(f"{small_dir}/well_mart.parquet")
    target = mart.where(F.col("id") % 3 != 0)
    batch = mart.where(F.col("id") % 2 == 0).withColumn("yield_m3_day", (F.col("yield_m3_day") + 1).cast("decimal(10,2)"))
    t1, t2 = dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 2)
    first = wells.merge_batch(spark, f"{scratch}/m", batch, processed_at=t1, initial_mart=target)
    rows = {r["well_id"]: r for r in first.collect()}
    assert len(rows) == target.union(batch).select("well_id").distinct().count()
    ids = [r["id"] for r in rows.values()]
    assert len(ids) == len(set(ids))
    stored = {r["well_id"]: r["id"] for r in target.collect()}
    for b in batch.collect():
        r = rows[b["well_id"]]
        assert r["yield_m3_day"] == b["yield_m3_day"] and r["processed_at"] == t1
        assert r["id"] == stored.get(b["well_id"], r["id"]) and (b["well_id"] in stored or r["id"] not in stored.values())
    second = wells.merge_batch(spark, f"{scratch}/m", batch, processed_at=t2)
    drop = [c for c in wells.MART_COLUMNS if c != "processed_at"]
    assert sorted(tuple(r) for r in first.select(*drop).collect()) == sorted(tuple(r) for r in second.select(*drop).collect())
