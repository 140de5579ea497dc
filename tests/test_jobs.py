"""Staging summaries against plain-Python versions; refresh jobs end to end."""

import json
import os

from stratum.plans import ev, refresh, wells, wells_reports


def _folders(data_root):
    return [os.path.join(data_root, f) for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root, f))]


def test_report_refresh_writes_every_panel(spark, small_dir):
    index = {r["panel"]: r["path"] for r in wells_reports.wells_report_refresh(spark, small_dir).collect()}
    assert set(index) == set(wells_reports.PANELS)
    mart = wells_reports.mart_of(spark, small_dir)
    top = spark.read.parquet(index["county_top"]).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in wells_reports.top_counties(mart, 15).orderBy("rank").collect()]


def test_one_stage_alone_and_unknown_stage(spark, small_dir, scratch):
    pages = spark.read.parquet(f"{small_dir}/well_pages.parquet")
    rows = refresh.refresh_wells(spark, pages, scratch, stage="staging", allow_partial=True)
    assert [r[1] for r in rows] == ["staging"]
    try:
        refresh.refresh_wells(spark, pages, scratch, stage="nope")
        raise AssertionError("expected a stage error")
    except ValueError:
        pass


def test_all_datasets_refresh(spark, small_dir):
    summary = refresh.all_datasets_refresh(spark, small_dir).collect()
    assert {(r["dataset"], r["stage"]) for r in summary} == {
        ("wells", "staging"), ("wells", "mart"), ("wells", "reports"), ("indicators", "mart"), ("ev", "mart"),
    }
    assert all(r["rows"] > 0 for r in summary)


def test_services_and_files_to_marts_in_one_call(spark, tmp_path, scratch):
    # Made-up responses: XML pages with enough records, so the missing JSON pages are never asked for.
    for offset, n in ((0, 10), (10, 4)):
        wells = "".join(f"<Feature><Attributes><WELL_ID>W{offset + i}</WELL_ID></Attributes></Feature>" for i in range(n))
        (tmp_path / f"xml-{offset}.xml").write_text(f"<FeatureSet>{wells}</FeatureSet>")
    record = {"indicator": {"id": "I", "value": "Output"}, "country": {"id": "C", "value": "Land"}, "date": "2020", "value": 1.5}
    (tmp_path / "page-1.json").write_text(json.dumps([{"page": 1, "pages": 1, "lastupdated": "2024-01-01"}, [record]]))
    drops = tmp_path / "drops"
    drops.mkdir()
    values = {"dol_vehicle_id": "17", "modified_at": "2024-01-01T00:00:00"}
    (drops / "a.csv").write_text(",".join(ev.CSV_FIELDS) + "\n" + ",".join(values.get(c, "") for c in ev.CSV_FIELDS) + "\n")
    base = f"file://{tmp_path}"
    summary = refresh.fetch_and_refresh(
        spark, scratch, base + "/xml-{offset}.xml", base + "/json-{offset}.json", base + "/page-{page}.json", str(drops),
        wells_options={"xml_page_size": 10}, indicator_options={"pageSize": 50},
    )
    rows = {(r["dataset"], r["stage"]): r["rows"] for r in summary.collect()}
    assert rows[("wells", "staging")] == 14 and rows[("wells", "mart")] == 14 and rows[("indicators", "mart")] == 1
    assert ("wells", "reports") in rows and ("ev", "mart") in rows
