"""Edge cases of the wells transform, on small documents built here.

All ids, names and values below are made up for the tests.
"""

import pytest
from pyspark.sql import Row

from stratum.plans import wells

DOC_SCHEMA = (
    "ingest_seq bigint, attrs array<struct<key:string, kind:string, text:string>>, "
    "geometry array<struct<key:string, text:string>>, fetched_at timestamp, source string, source_url string"
)


def doc(seq, fields, geometry=None):
    """A staged document: ``fields`` maps a key to (kind, text)."""
    attrs = [Row(key=k, kind=kind, text=text) for k, (kind, text) in fields.items()]
    geom = None if geometry is None else [Row(key=k, text=v) for k, v in geometry.items()]
    return (seq, attrs, geom, None, "test", "test")


def s(text):
    return ("string", text)


def n(text, kind="float"):
    return (kind, text)


def frame(spark, docs):
    return spark.createDataFrame(docs, DOC_SCHEMA)


def by_seq(df):
    return {r["ingest_seq"]: r.asDict() for r in df.collect()}


def test_only_an_id_gets_defaults_and_score_70(spark):
    out = by_seq(wells.prepared_first_rows(frame(spark, [doc(1, {"WELL_ID": s("W1")})])))
    r = out[1]
    assert r["source_type"] == "Unknown" and r["county"] == "Unknown" and r["source_name"] == "Unknown"
    assert float(r["hole_depth_m"]) == 0 and float(r["yield_m3_day"]) == 0
    assert r["townland"] is None and r["drill_year"] is None and r["coord_x"] is None
    assert not r["has_yield_data"] and not r["has_depth_data"] and not r["has_location_data"]
    assert r["data_completeness_score"] == 70 and r["reasons"] == []


@pytest.mark.parametrize(
    "fields",
    [{}, {"WELL_ID": s("")}, {"WELL_ID": s(" n/a ")}, {"WELL_ID": n("0", "int")}, {"WELL_ID": s("N/A"), "well_id": s("W1")}],
)
def test_missing_ids(spark, fields):
    out = by_seq(wells.id_dedupe(frame(spark, [doc(1, fields)])))
    assert out[1]["status"] == "missing_key"


def test_id_spelling_and_duplicates(spark):
    docs = [doc(1, {"WELL_ID": s("W1")}), doc(2, {"WELL_ID": s(" W1 ")}), doc(3, {"WELL_ID": s("w1")}),
            doc(4, {"WELL_ID": n("12", "int")}), doc(5, {"WELL_ID": n("12.0")}), doc(6, {"Well_ID": s("W\t 9")})]
    out = by_seq(wells.id_dedupe(frame(spark, docs)))
    assert [out[i]["status"] for i in range(1, 7)] == ["first", "duplicate", "first", "first", "first", "first"]
    assert out[4]["well_id"] == "12" and out[5]["well_id"] == "12.0" and out[6]["well_id"] == "W 9"


def test_invalid_first_row_hides_a_valid_later_one(spark):
    docs = [doc(1, {"WELL_ID": s("W1"), "YIELD_M3D": n("-5")}), doc(2, {"WELL_ID": s("W1"), "YIELD_M3D": n("5")})]
    stats = wells.transform_stats(frame(spark, docs)).first().asDict()
    assert stats["validation_errors"] == 1 and stats["duplicates"] == 1 and stats["valid"] == 0
    assert wells.batch_from(wells.prepared_first_rows(frame(spark, docs)), wells.run_time()).count() == 0


def test_text_cleaning_cutting_and_rejects(spark):
    docs = [
        doc(1, {"WELL_ID": s("W1"), "COUNTY": s("  Co.   Cork "), "SOURCENAM": s("n" * 300)}),
        doc(2, {"WELL_ID": s("W2"), "COUNTY": s("NULL"), "SOURCETYP": s("x" * 51)}),
        doc(3, {"WELL_ID": s("W3"), "LOC_ACC": s("a" * 51), "county": s("c" * 101)}),
    ]
    out = by_seq(wells.prepared_first_rows(frame(spark, docs)))
    assert out[1]["county"] == "Co. Cork" and len(out[1]["source_name"]) == 255
    assert out[2]["county"] == "Unknown" and out[2]["missing_county"]
    assert out[2]["reasons"] == ["source_type_too_long"]
    assert out[3]["reasons"] == ["county_too_long", "location_accuracy_too_long"]


def test_depth_alias_truthiness_and_ranges(spark):
    docs = [
        doc(1, {"WELL_ID": s("W1"), "HOLEDEPTHM": n("0", "int")}),
        doc(2, {"WELL_ID": s("W2"), "HOLEDEPTHM": s("0")}),
        doc(3, {"WELL_ID": s("W3"), "holedepthm": n("0", "int")}),
        doc(4, {"WELL_ID": s("W4"), "HOLEDEPTHM": n("5000")}),
        doc(5, {"WELL_ID": s("W5"), "HOLEDEPTHM": n("5000.01")}),
        doc(6, {"WELL_ID": s("W6"), "DTB_M": n("1500")}),
    ]
    out = by_seq(wells.prepared_first_rows(frame(spark, docs)))
    assert [out[i]["has_depth_data"] for i in (1, 2, 3)] == [False, True, True]
    assert float(out[4]["hole_depth_m"]) == 5000 and not out[4]["invalid_depth"]
    assert float(out[5]["hole_depth_m"]) == 0 and out[5]["invalid_depth"]
    assert float(out[6]["depth_to_bedrock_m"]) == 0 and not out[6]["invalid_depth"] and not out[6]["has_depth_data"]


def test_yield_bands_and_rounding(spark):
    values = {1: "9.999", 2: "10", 3: "100", 4: "500", 5: "nan", 6: "1e9"}
    docs = [doc(i, {"WELL_ID": s(f"W{i}"), "YIELD_M3D": s(v)}) for i, v in values.items()]
    out = by_seq(wells.prepared_first_rows(frame(spark, docs)))
    assert out[1]["yield_category"].startswith("Low") and str(out[1]["yield_m3_day"]) == "10.00"
    assert out[2]["yield_category"].startswith("Medium") and out[3]["yield_category"].startswith("High")
    assert out[4]["yield_category"].startswith("Very High") and out[5]["yield_category"] == "Unknown"
    assert out[6]["reasons"] == ["yield_overflow"] and out[6]["yield_m3_day"] is None


def test_drill_years_in_utc(spark):
    values = {1: "-1", 2: "0", 3: "1924992000000", 4: "-5364662400000", 5: "junk"}
    docs = [doc(i, {"WELL_ID": s(f"W{i}"), "DRILL_DATE": n(v, "int")}) for i, v in values.items()]
    out = by_seq(wells.prepared_first_rows(frame(spark, docs)))
    assert [out[i]["drill_year"] for i in range(1, 6)] == [1969, None, None, 1800, None]


def test_coordinates(spark):
    docs = [
        doc(1, {"WELL_ID": s("W1"), "X": n("2000000"), "Y": n("600000")}),
        doc(2, {"WELL_ID": s("W2"), "X": n("2000000")}),
        doc(3, {"WELL_ID": s("W3")}, {"x": "0", "y": "600000"}),
        doc(4, {"WELL_ID": s("W4"), "X": n("0", "int")}, {"x": "500000", "y": "600000"}),
    ]
    out = by_seq(wells.prepared_first_rows(frame(spark, docs)))
    assert out[1]["coord_x"] is None and out[1]["invalid_coordinates"]
    assert out[2]["coord_x"] is not None and not out[2]["has_location_data"] and out[2]["data_completeness_score"] == 80
    assert not out[3]["has_location_data"] and out[3]["data_completeness_score"] == 90
    assert out[4]["has_location_data"] and float(out[4]["coord_x"]) == 500000


def test_truncated_ids_keep_the_later_document(spark):
    base = "W" * 100
    docs = [doc(1, {"WELL_ID": s(base + "A"), "COUNTY": s("One")}), doc(2, {"WELL_ID": s(base + "B"), "COUNTY": s("Two")})]
    df = frame(spark, docs)
    stats = wells.transform_stats(df).first()
    assert stats["valid"] == 2
    batch = wells.batch_from(wells.prepared_first_rows(df), wells.run_time()).collect()
    assert len(batch) == 1 and batch[0]["county"] == "Two" and batch[0]["well_id"] == base
    collisions = wells.truncated_id_collisions(df).collect()
    assert [(r["docs"], r["winner_seq"]) for r in collisions] == [(2, 2)]


def test_counter_identity_holds_on_real_documents(spark, small_dir):
    stats = wells.wells_transform_stats(spark, small_dir).first()
    assert stats["total"] == stats["missing_well_id"] + stats["duplicates"] + stats["validation_errors"] + stats["valid"]


def test_results_survive_repartitioning(spark, small_dir):
    docs = wells.docs_of(spark, small_dir)
    a = sorted(tuple(r) for r in wells.completeness_score(docs).collect())
    b = sorted(tuple(r) for r in wells.completeness_score(docs.repartition(7)).collect())
    assert a == b
