"""The CSV drop reader and the paged API reader, on files the tests write.

All page and CSV contents are made up for the tests or copied from the test tables.
"""

import csv
import json
import os
import random

import pytest

from stratum.plans import ev, indicators
from stratum.sources import csv_drops, paged_api


def test_csv_drops_round_trip_to_the_same_mart(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/ev_rows.parquet")
    rows = raw.orderBy("source_file", "line_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    for name, file_rows in by_file.items():
        with open(tmp_path / name, "w", newline="") as fh:
            writer = csv.writer(fh, lineterminator="\n")
            writer.writerow(ev.CSV_FIELDS)
            line = 2
            for r in file_rows:
                while line < r["line_no"]:
                    writer.writerow(["" for _ in ev.CSV_FIELDS])
                    line += 1
                writer.writerow(["" if r[c] is None else r[c] for c in ev.CSV_FIELDS])
                line += 1
        with open(tmp_path / name, "a") as fh:
            fh.write('broken,"unclosed\n')
    read = csv_drops.read_csv_drops(spark, str(tmp_path), ev.CSV_FIELDS)
    got = {(r["source_file"], r["line_no"]): r for r in read.collect()}
    for r in rows:
        g = got[(r["source_file"], r["line_no"])]
        assert all((g[c] or "") == (r[c] or "") for c in ev.CSV_FIELDS)
    assert sorted(tuple(x) for x in ev.mart(read).collect()) == sorted(tuple(x) for x in ev.mart(raw).collect())
    assert read.where("defect = 'open_quote'").count() == len(by_file)


def plain_records(text, n_fields):
    """Records of a CSV text read character by character: first line, fields or defect."""
    records, fields, field, quoted, line, first = [], [], "", False, 1, 1
    i = 0
    while i < len(text):
        c = text[i]
        if quoted and text[i : i + 2] == '""':
            field, i = field + '"', i + 1
        elif c == '"':
            quoted = not quoted
        elif c == "," and not quoted:
            fields, field = [*fields, field], ""
        elif c == "\n" and not quoted:
            if fields or field:
                records.append((first, *((*fields, field) if len(fields) + 1 == n_fields else ("wrong_field_count",))))
            fields, field, first = [], "", line + 1
        else:
            field += c
        line += c == "\n"
        i += 1
    return [r for r in [*records, (first, "open_quote") if quoted else None] if r and r[0] > 1]


def made_up_drop(rng, records):
    """A made-up drop with commas, quotes, line breaks and empty lines in and between records."""
    lines = ["k,v,w"]
    for i in range(records):
        fields = ["".join(rng.choice('ab ,"\n\\é') for _ in range(rng.randrange(6))) for _ in range(rng.choice([3] * 9 + [2, 4]))]
        fields = [f'k{i}', *fields[1:]]
        lines.append(",".join('"' + f.replace('"', '""') + '"' if set(f) & set(',"\n') or rng.random() < 0.2 else f for f in fields))
        lines += [""] * (rng.random() < 0.1)
    return "\n".join(lines) + "\n"


@pytest.mark.parametrize("count_lines, match_lines", [(1 << 16, 64), (7, 3)])
def test_records_over_several_lines_load_whole(spark, tmp_path, monkeypatch, count_lines, match_lines):
    monkeypatch.setattr(csv_drops, "COUNT_LINES", count_lines)
    monkeypatch.setattr(csv_drops, "MATCH_LINES", match_lines)
    rng = random.Random(4)
    texts = {"a.csv": made_up_drop(rng, 300), "b.csv": made_up_drop(rng, 90) + 'x,"cut\noff\n\n1,2,3\n', "c.csv": "k,v,w\n", "d.csv": 'k,v,w\n"'}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "256")
    try:
        rows = csv_drops.read_csv_drops(spark, str(tmp_path), ["k", "v", "w"]).collect()
    finally:
        spark.conf.set(setting, before)
    assert len({r["row_id"] for r in rows}) == len(rows)
    for name, text in texts.items():
        found = sorted((r["line_no"], r["defect"]) if r["defect"] else (r["line_no"], *((r[f] or "") for f in "kvw")) for r in rows if r["source_file"] == name)
        assert found == plain_records(text, 3)


def test_drops_kept_line_by_line_load_like_their_records(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/ev_csv_lines.parquet").orderBy("source_file", "line_no").collect()
    texts = {}
    for r in lines:
        texts[r["source_file"]] = texts.get(r["source_file"], "") + r["text"] + "\n"
    rows, defects = [], 0
    for name, text in texts.items():
        for line_no, *fields in plain_records(text, len(ev.CSV_FIELDS)):
            defects += len(fields) == 1
            if len(fields) > 1:
                rows.append((len(rows), name, line_no, *fields))
    expected = ev.mart(spark.createDataFrame(rows, ev.RAW_SCHEMA))
    found = ev.ev_csv_drop_refresh(spark, small_dir)
    assert defects and sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_fetch_with_retry_backs_off_then_succeeds():
    answers = iter([(503, "busy"), (0, "reset"), (200, "ok")])
    waits = []
    status, body = paged_api.fetch_with_retry(lambda url: next(answers), "u", retries=3, backoff=0.1, sleep=waits.append)
    assert (status, body) == (200, "ok") and waits == [0.1, 0.2]
    answers = iter([(500, "x")] * 5)
    assert paged_api.fetch_with_retry(lambda url: next(answers), "u", retries=2, sleep=lambda s: None)[0] == 500
    answers = iter([(404, "missing")])
    assert paged_api.fetch_with_retry(lambda url: next(answers), "u", sleep=lambda s: None)[0] == 404


def test_page_number_api_to_indicator_mart(spark, tmp_path):
    def record(i, year, value):
        return {"indicator": {"id": "EC.GDP.CUR", "value": "Output"}, "country": {"id": f"C{i}", "value": f"Land {i}"},
                "countryiso3code": f"L{i:02d}", "date": str(year), "value": value, "unit": "", "obs_status": "", "decimal": 0}
    pages = [
        [record(1, 2020, 1.0), record(2, 2020, 2.0)],
        [record(1, 2021, 3.0), record(1, 2020, 9.0)],
        [record(3, 2021, None)],
    ]
    for n, recs in enumerate(pages, start=1):
        head = {"page": n, "pages": len(pages), "per_page": 2, "lastupdated": f"2024-01-0{n}"}
        (tmp_path / f"page-{n}.json").write_text(json.dumps([head, recs]))
    url = "file://" + os.path.join(str(tmp_path), "page-{page}.json")
    api_pages = indicators.read_api(spark, url, pageSize=2, pagesPerPartition=1)
    assert sorted(r["page_no"] for r in api_pages.collect()) == [1, 2, 3]
    obs = indicators.records_from_pages(api_pages)
    assert obs.count() == 5
    m = {(r["country_id"], r["year"]): r["value"] for r in indicators.mart(obs).collect()}
    assert m == {("C1", 2020): 9.0, ("C2", 2020): 2.0, ("C1", 2021): 3.0, ("C3", 2021): None}


def test_an_unread_indicator_page_fails_unless_partial_loads_are_on(spark):
    # Made-up responses: an error message with status 200, a page that was not fetched, an empty page.
    good = json.dumps([{"page": 1, "pages": 3, "lastupdated": "not a date"}, [{"date": "2020", "value": 1.5}]])
    error, empty = json.dumps([{"message": "bad request"}]), json.dumps([{"page": 0, "pages": 0}, None])
    schema = "page_no int, http_status int, body string"
    for status, body in ((200, error), (503, "busy"), (200, None)):
        pages = spark.createDataFrame([(1, 200, good), (2, status, body)], schema)
        with pytest.raises(Exception, match="page 2 could not be read"):
            indicators.records_from_pages(pages).collect()
        assert indicators.records_from_pages(pages, allow_partial=True).count() == 1
    rows = indicators.records_from_pages(spark.createDataFrame([(1, 200, good), (2, 200, empty)], schema)).collect()
    assert [(r["date"], r["value"], r["last_updated"]) for r in rows] == [("2020", 1.5, None)]


def _xml_page(start, n):
    feats = "".join(f"<Feature><Attributes><WELL_ID>W{start + i}</WELL_ID></Attributes></Feature>" for i in range(n))
    return f"<FeatureSet><Features>{feats}</Features></FeatureSet>"


@pytest.mark.parametrize("count", [0, 3, 6, 8, 20])
def test_a_wrong_record_count_loses_no_page(spark, tmp_path, count):
    for offset, n in ((0, 3), (3, 3), (6, 2), (9, 0), (12, 0), (15, 0), (18, 0)):
        (tmp_path / f"xml-{offset}.xml").write_text(_xml_page(offset, n))
    (tmp_path / "count.json").write_text(json.dumps({"count": count}))
    spark.dataSource.register(paged_api.PagedApiSource)
    pages = (spark.read.format("paged_api").option("url", f"file://{tmp_path}/xml-{{offset}}.xml").option("pageSize", 3)
             .option("countUrl", f"file://{tmp_path}/count.json").option("pagesPerPartition", 1).load())
    assert {0, 3, 6} <= {r["page_offset"] for r in pages.collect()}
