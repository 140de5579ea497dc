"""The mart built from API responses equals a plain reading of them, and broken fetches are named."""

import datetime as dt
import json
import os
import re

import pytest

from stratum.plans import indicator_fetches


def plain_reading(pages):
    """Mart rows, missing pages of each fetch, and the number of records without a usable year."""
    good, missing, mart, rejects = {}, {p["run_id"]: None for p in pages}, {}, 0
    for p in pages:
        try:
            body = json.loads(p["body"] or "")
        except ValueError:
            continue
        if p["http_status"] == 200 and isinstance(body, list) and len(body) == 2 and isinstance(body[0], dict) and isinstance(body[1], list):
            good.setdefault(p["run_id"], []).append((p["page"], p["page_id"], *body))
    for run, found in good.items():
        missing[run] = sorted(set(range(1, max(h["pages"] for _, _, h, _ in found) + 1)) - {page for page, *_ in found})
        if missing[run]:
            continue
        for page, page_id, header, records in found:
            for position, r in enumerate(records):
                year = (r["date"] or "").strip()
                if not re.fullmatch("[0-9]{4}", year):
                    rejects += 1
                    continue
                texts = {k: v if v and v.strip() else None for k, v in ((k, r[k]) for k in ("countryiso3code", "unit", "obs_status"))}
                key = r["country"]["id"], r["indicator"]["id"], int(year)
                updated = dt.date.fromisoformat(header["lastupdated"])
                row = (*key, r["country"]["value"], texts["countryiso3code"], r["indicator"]["value"], None if r["value"] is None else float(r["value"]), texts["unit"], texts["obs_status"], r["decimal"], updated, run)
                mart[key] = max(mart.get(key, ((), None)), ((updated, run, page, page_id, position), row), key=lambda x: x[0])
    return sorted(str(row) for _, row in mart.values()), missing, rejects


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_mart_equals_a_plain_reading(spark, data_root, scratch, folder):
    pages = spark.read.parquet(os.path.join(data_root, folder, "indicator_pages.parquet"))
    rows, missing, rejects = plain_reading([r.asDict() for r in pages.collect()])
    for again in ("one", "two"):
        mart = indicator_fetches.load_fetches(spark, pages, f"{scratch}/mart", f"{scratch}/{again}")
        assert sorted(str(tuple(r)) for r in mart.collect()) == rows
    report = spark.read.parquet(f"{scratch}/two/incomplete_fetches").collect()
    assert {r["run_id"]: sorted(r["missing"]) if r["missing"] is not None else None for r in report} == {k: v for k, v in missing.items() if v != []}
    assert spark.read.parquet(f"{scratch}/two/quarantine").count() == rejects
