"""Physical-plan checks: the transform stays in the JVM and windows are partitioned."""

from stratum.plans import ev, wells, wells_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_transform_has_no_python_evaluation(spark, small_dir):
    docs = wells.docs_of(spark, small_dir)
    for df in (wells.prepared_first_rows(docs), wells.transform_stats(docs), ev.mart_of(spark, small_dir)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInArrow" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(wells_reports.wells_top_counties(spark, small_dir))
    assert "ReadSchema: struct<county:string>" in plan and "PushedFilters: [IsNotNull(county)]" in plan


def test_mart_refresh_counts_raw_documents_once(spark, small_dir, scratch):
    docs = wells.docs_of(spark, small_dir)
    wells.refresh_mart(spark, docs, f"{scratch}/mart", f"{scratch}/work")
    written = spark.read.parquet(f"{scratch}/work/counters").first().asDict()
    assert written == wells.transform_stats(docs).first().asDict()
