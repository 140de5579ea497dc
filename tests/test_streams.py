"""Streaming ingest and upsert: restarts neither lose nor repeat rows; late rows lose."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratum.plans import ev
from stratum.streaming import ev as ev_stream
from stratum.streaming import pages as page_stream


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files, in ``order``, one file per part."""
    rows = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _files(folder):
    return sorted(os.path.join(r, f) for r, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet"))


def test_page_stream_restart_adds_no_duplicates(spark, small_dir, scratch):
    pages = spark.read.parquet(f"{small_dir}/well_pages.parquet")
    split = f"{scratch}/split"
    _split(pages, split, 3, ["page_id"])
    files = _files(split)
    src = f"{scratch}/src"
    os.makedirs(src)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    os.link(files[0], f"{src}/a.parquet")
    page_stream.ingest_pages(spark, src, out, ck, pages.schema, max_files_per_trigger=1)
    page_stream.ingest_pages(spark, src, out, ck, pages.schema, max_files_per_trigger=1)
    os.link(files[1], f"{src}/b.parquet")
    os.link(files[2], f"{src}/c.parquet")
    result = page_stream.ingest_pages(spark, src, out, ck, pages.schema, max_files_per_trigger=1)
    got = sorted((r["page_id"], r["position"]) for r in result.collect())
    expected = sorted((r["page_id"], r["position"]) for r in page_stream.page_records(pages).collect())
    assert got == expected and len(got) == len(set(got))


def test_ev_stream_equals_batch_with_restarts(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/ev_rows.parquet")
    split = f"{scratch}/split"
    # later files first, so older versions arrive late and must not win
    _split(raw, split, 4, [F.col("source_file").desc(), F.col("line_no").desc()])
    files = _files(split)
    src = f"{scratch}/src"
    os.makedirs(src)
    roots = dict(mart_root=f"{scratch}/mart", quarantine_root=f"{scratch}/q", checkpoint=f"{scratch}/ck")
    for i, f in enumerate(files):
        os.link(f, f"{src}/f{i}.parquet")
        if i % 2 == 1:
            ev_stream.run_upsert_stream(spark, src, **roots, max_files_per_trigger=1)
    result = ev_stream.run_upsert_stream(spark, src, **roots, max_files_per_trigger=1)
    expected = ev.mart(raw)
    assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(r) for r in expected.collect())


def test_a_second_stream_into_the_same_mart_loses_no_rows(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/ev_rows.parquet")
    raw.where("row_id % 2 = 0").coalesce(1).write.parquet(f"{scratch}/one")
    raw.where("row_id % 2 = 1").coalesce(1).write.parquet(f"{scratch}/two")
    for name in ("one", "two"):
        result = ev_stream.run_upsert_stream(spark, f"{scratch}/{name}", f"{scratch}/mart", f"{scratch}/q", f"{scratch}/ck-{name}")
    assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(r) for r in ev.mart(raw).collect())
    rejects = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/q")
    assert sorted(r["row_id"] for r in rejects.collect()) == sorted(r["row_id"] for r in ev.validation_rejects(raw).collect())


def test_incremental_load_equals_full_load_for_any_watermark(spark, small_dir):
    import datetime as dt

    full = sorted(tuple(r) for r in ev.mart(ev.raw_of(spark, small_dir)).collect())
    for w in (dt.datetime(2000, 1, 1), dt.datetime(2024, 6, 1), dt.datetime(2099, 1, 1)):
        got = ev.ev_incremental_load(spark, small_dir, watermark=w)
        assert sorted(tuple(r) for r in got.collect()) == full


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch):
    for name in ("ev_rows", "well_pages"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    for query in (ev_stream.ev_stream_upsert, page_stream.wells_page_stream_ingest):
        assert query(spark, scratch).count() == query(spark, small_dir).count() > 0


def test_incremental_loads_quarantine_every_reject_in_any_time_zone(spark, small_dir, scratch):
    raw = ev.raw_of(spark, small_dir)
    old = raw.where(F.col("modified_at") < "2024-06")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for step, rows, name in (("one", old, "Pacific/Auckland"), ("two", raw, "America/Los_Angeles")):
            spark.conf.set("spark.sql.session.timeZone", name)
            result = ev.incremental_load(spark, rows, f"{scratch}/mart", f"{scratch}/{step}")
        assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(r) for r in ev.mart(raw).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    found = spark.read.parquet(f"{scratch}/one/quarantine", f"{scratch}/two/quarantine")
    assert {r["row_id"] for r in found.collect()} == {r["row_id"] for r in ev.validation_rejects(raw).collect()}


def test_stored_drops_skip_months_before_the_watermark(spark, small_dir, scratch):
    raw = ev.raw_of(spark, small_dir)
    half = raw.where("row_id % 2 = 0"), raw.where("row_id % 2 = 1")
    ev.store_drops(half[0], f"{scratch}/drops")
    drops = ev.store_drops(half[1], f"{scratch}/drops")
    assert sorted(map(str, drops.drop(ev.DROP_MONTH).collect())) == sorted(map(str, raw.collect()))
    since = ev.parse_rows(raw).selectExpr("unix_micros(percentile_approx(modified_at, 0.9))").first()[0]
    newer = ev.modified_since(drops, since)
    assert sorted(r.row_id for r in newer.collect()) == sorted(r.row_id for r in ev.modified_since(raw, since).collect())
    plan = newer._jdf.queryExecution().executedPlan()
    assert f"PartitionFilters: [(isnull({ev.DROP_MONTH}" in plan.toString()
    read = {r[0] for r in newer.select(ev.DROP_MONTH).distinct().collect()}
    assert 0 < len(read) < drops.select(ev.DROP_MONTH).distinct().count()
