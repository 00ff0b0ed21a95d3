"""Landed-text parsing: inventory against SQL, loading against a plain-Python reading."""

from __future__ import annotations

import pytest

from lakezones.plans import raw_ingest
from tests.compare import assert_same, duck
from tests.conftest import tables
from tests.raw_brute import parse


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inventory_matches_sql(spark, scale):
    d = tables(scale)
    assert_same(raw_ingest.raw_landing_inventory(spark, d), duck(d),
                raw_ingest.RAW_LANDING_INVENTORY_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_and_quarantine_match_plain_reading(spark, scale):
    d = tables(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{d}/raw_lines.parquet").collect()]
    good, bad = parse(rows)
    got_good = {(r["file_name"], r["line_no"]): tuple(r[:27])
                for r in raw_ingest.raw_text_to_silver(spark, d).collect()}
    got_bad = {(r["file_name"], r["line_no"]): r["reason"]
               for r in raw_ingest.csv_quarantine(spark, d).collect()}
    assert got_good == good
    assert got_bad == bad
    assert len(got_bad) > 0


def test_quarantine_keeps_original_text(spark):
    d = tables("sf0.01")
    lines = {(r[0], r[1]): r[2]
             for r in spark.read.parquet(f"{d}/raw_lines.parquet").collect()}
    for r in raw_ingest.csv_quarantine(spark, d).collect():
        assert r["line"] == lines[(r["file_name"], r["line_no"])]


def test_made_up_lines(spark):
    # Made-up landed lines covering each outcome.
    hdr = ",".join(raw_ingest.FIELD_NAMES) + ","
    good = "2018-01-02,AA,1,ABR,JFK,100,101.0,1.0,,,,,200,,,0.0,,0.0,60.0,,,300.0,,,,,,"
    quoted = good.replace("ABR", '"AB,R"')
    na = good.replace("101.0", "NA")
    slash = good.replace("2018-01-02", "2018/01/02")
    short = "2018-01-02,AA,1"
    rows = [("x/2018/a.csv", 1, "\ufeff" + hdr + "\r"), ("x/2018/a.csv", 2, good + "\r"),
            ("x/2018/a.csv", 3, ""), ("x/2018/a.csv", 4, quoted), ("x/2018/a.csv", 5, na),
            ("x/2018/a.csv", 6, slash), ("x/2018/a.csv", 7, short), ("x/2018/a.csv", 8, hdr),
            ("x/2018/b.csv", 1, good.replace(",", ";"))]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = raw_ingest.parse_landed_lines(df)
    got_good = {r["line_no"]: r for r in raw_ingest.good_rows(parsed).collect()
                if r["file_name"] == "x/2018/a.csv"}
    got_bad = {(r["file_name"], r["line_no"]): r["reason"]
               for r in raw_ingest.bad_rows(parsed).collect()}
    assert set(got_good) == {2, 4}
    assert got_good[4]["ORIGIN"] == "AB,R"
    assert got_bad == {("x/2018/a.csv", 5): "value", ("x/2018/a.csv", 6): "value",
                       ("x/2018/a.csv", 7): "fields", ("x/2018/b.csv", 1): "fields"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_drift_matches_plain_reading(spark, scale):
    from tests.raw_brute import drift
    d = tables(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{d}/raw_lines.parquet").collect()]
    want = drift(rows)
    got = {(r["batch_year"], r["column_name"]): (r["data_type"], r["drifted"])
           for r in raw_ingest.schema_drift_report(spark, d).collect()}
    assert got == want
    assert any(flag for _, flag in got.values())
