"""Every report with a SQL statement of its result, compared with DuckDB on two table sets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakezones.operators import current
from lakezones.plans import flight_stats, profiling
from lakezones.schema import FLIGHTS_SCHEMA
from tests.compare import assert_same, duck
from tests.conftest import data_dir, tables


@pytest.fixture(scope="module")
def cons():
    return {s: duck(os.path.join(data_dir(), s)) for s in ("sf0.01", "odd")
            if os.path.isdir(os.path.join(data_dir(), s))}


def test_parquet_scan_keeps_stored_schema(spark, cons):
    d = tables("sf0.01")
    df = profiling.parquet_scan(spark, d)
    assert df.schema == spark.read.parquet(f"{d}/flights.parquet").schema
    assert_same(df, cons["sf0.01"], "SELECT * FROM flights")


def test_reports_from_a_maintained_current_table(spark, cons, workdir):
    from lakezones.plans import lake
    d = tables("sf0.01")
    flights = spark.read.parquet(f"{d}/flights.parquet")
    silver = f"{workdir}/current"
    for i, year in enumerate((2018, 2016, 2017)):
        lake.merge_latest(spark, flights.where(F.year("FL_DATE") == year), silver,
                          f"{workdir}/merge/{i}")
    current = spark.read.parquet(silver).drop("flight_month")
    for name in ("origin_delay_stats", "top_delayed_routes", "carrier_asof_enrichment"):
        df = getattr(flight_stats, name)(spark, d, current=current)
        assert_same(df, cons["sf0.01"], getattr(flight_stats, name.upper() + "_SQL"))


def test_utc_times_over_midnight(spark):
    con = duck(tables())
    found = flight_stats.flight_utc_times(spark, tables())
    assert_same(found, con, flight_stats.FLIGHT_UTC_TIMES_SQL)
    assert not found.where("cast(arr_utc as date) > cast(sched_dep_utc as date)").isEmpty()
    assert not found.where("cast(sched_dep_utc as date) != FL_DATE").isEmpty()


def test_current_flights_compare_only_flights_reported_again(spark, monkeypatch):
    compare, compared = current.latest_distinct_reports, []

    def count(rows):
        compared.append(rows.count())
        return compare(rows)
    monkeypatch.setattr(current, "latest_distinct_reports", count)
    # Made-up reports: flight 3 is reported twice, flight 4 has a repeat, flight 5 has no load time.
    loads = [(n, 1) for n in range(5)] + [(3, 2), (4, 1), (5, None)]
    flights = spark.createDataFrame(loads, "OP_CARRIER_FL_NUM int, day int").select(*[
        F.expr("make_timestamp_ntz(2018, 1, day, 0, 0, 0)").alias(f.name) if f.name == "LOADED_AT" else
        F.col(f.name) if f.name == "OP_CARRIER_FL_NUM" else F.lit(None).cast(f.dataType).alias(f.name)
        for f in FLIGHTS_SCHEMA])
    rows = current.current_flights(flights).collect()
    assert compared == [4]
    assert sorted((r.OP_CARRIER_FL_NUM, r.LOADED_AT.day) for r in rows) == [(0, 1), (1, 1), (2, 1), (3, 2), (4, 1)]
