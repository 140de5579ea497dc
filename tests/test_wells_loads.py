"""Previews, rebuilds and summaries of the wells mart.  All wells in small tables are made up."""

from pyspark.sql import functions as F

from stratum.plans import wells, wells_summary
from test_wells_rules import doc, frame, n, s


def rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_gaps_stay_gaps_and_junk_hides_no_later_alias(spark):
    docs = [
        doc(1, {"WELL_ID": s("n/a"), "well_id": s("W1"), "HOLEDEPTHM": s("-"), "holedepthm": n("0"), "DTB_M": n("1000.5"), "YIELD": s("junk"), "yield": n("2.5")}),
        doc(2, {"WELL_ID": s("W2"), "COUNTY": s(" NULL "), "county": s("Kerr"), "X": n("0"), "x": n("5000"), "Y": s("?")}, {"x": "7", "y": "6000"}),
        doc(3, {"WELL_ID": s("W1"), "COUNTY": s("later")}),
    ]
    one, two = (r.asDict() for r in wells.gap_aware_records(frame(spark, docs)).orderBy("well_id").collect())
    assert (one["well_id"], float(one["hole_depth_m"]), one["depth_to_bedrock_m"], float(one["yield_m3_day"])) == ("W1", 0.0, None, 2.5)
    assert one["county"] == "Unknown" and one["data_completeness_score"] == 15 + 10 + 5
    assert (two["county"], float(two["coord_x"]), float(two["coord_y"]), two["hole_depth_m"]) == ("Kerr", 0.0, 6000.0, None)
    assert two["data_completeness_score"] == 15 + 15 + 10 + 10


def test_summary_labels_and_numbers(spark, small_dir):
    schema = spark.read.parquet(f"{small_dir}/well_mart.parquet").schema
    blank = dict.fromkeys(schema.names)
    made = [
        {**blank, "id": 1, "well_id": "W" * 30, "county": "Kerr", "source_type": "Spring", "hole_depth_m": "12.25", "data_completeness_score": 95},
        {**blank, "id": 2, "well_id": "B", "county": "", "hole_depth_m": "0", "data_completeness_score": None},
    ]
    text = spark.createDataFrame([tuple(r.values()) for r in made], ", ".join(f"{f.name} {'string' if f.name == 'hole_depth_m' else f.dataType.simpleString()}" for f in schema))
    mart = text.withColumn("hole_depth_m", F.col("hole_depth_m").cast("decimal(8,2)"))
    found = {(r.section, r.position): (r.label, r.value) for r in wells_summary.summary_text(mart).collect()}
    assert found["sample", 1] == ("W" * 20, "Kerr | Spring | 12.2m | Score: 95")
    assert found["sample", 2] == ("B", "Unknown | Unknown | N/A | Score: N/A")
    assert found["yield_category", 1] == ("Unknown", "2") and found["quality", 1][1] == "95.00/100"
    empty = {(r.section, r.position): r.value for r in wells_summary.summary_text(mart.limit(0)).collect()}
    assert empty["total", 1] == "0" and empty["quality", 1] == "N/A" and len(empty) == 5
    many = spark.range(1234).crossJoin(mart.limit(1))
    assert wells_summary.summary_text(many.drop("id")).first().value == "1,234"


def test_merged_documents_fill_gaps(spark):
    docs = [
        doc(1, {"WELL_ID": s("W1"), "COUNTY": s("c" * 101), "X": n("5000"), "HOLEDEPTHM": n("12"), "YIELD": n("-1")}),
        doc(2, {"WELL_ID": s("W1"), "COUNTY": s("Kerr"), "SOURCETYP": s("Spring"), "X": n("7"), "Y": n("0"), "HOLEDEPTHM": n("99")}),
        doc(3, {"well_id": s("W1"), "county": s("later"), "X": n("8000"), "Y": n("9000"), "YIELD": n("0")}),
        doc(4, {"WELL_ID": s("w1"), "TOWNLAND": s("Glen")}),
        doc(5, {"TOWNLAND": s("no id")}),
    ]
    big, small = (r.asDict() for r in wells.merged_documents(frame(spark, docs)).orderBy("well_id").collect())
    assert (big["well_id"], big["docs"], big["county"], big["source_type"], big["townland"]) == ("W1", 3, "Kerr", "Spring", None)
    assert [float(big[c]) for c in ("hole_depth_m", "yield_m3_day", "coord_x", "coord_y")] == [12, 0, 8000, 9000]
    assert big["filled"] == ["coord_x", "coord_y", "county", "source_type", "yield_m3_day"]
    assert (small["well_id"], small["docs"], small["townland"], small["filled"]) == ("w1", 1, "Glen", [])


def test_merged_documents_keep_what_single_ones_say(spark, small_dir):
    """Wells with one valid document equal their gap-aware record; documents repeated at the end change only their number."""
    docs = wells.docs_of(spark, small_dir)
    again = docs.withColumn("ingest_seq", F.col("ingest_seq") + 10_000_000)
    once, twice = ({r.well_id: r.asDict() for r in wells.merged_documents(d).collect()} for d in (docs, docs.unionByName(again)))
    assert once.keys() == twice.keys() and all(twice[w] == {**r, "docs": 2 * r["docs"]} for w, r in once.items())
    records = {r.well_id: r.asDict() for r in wells.gap_aware_records(docs).collect()}
    single = [r for w, r in once.items() if r["docs"] == 1 and w in records]
    assert single
    for r in single:
        known = records[r["well_id"]]
        assert r["filled"] == [] and all(r[c] == known[c] for c in ("townland", "hole_depth_m", "drill_year", "yield_m3_day"))
        assert (r["county"] or "Unknown", r["source_type"] or "Unknown") == (known["county"], known["source_type"])
