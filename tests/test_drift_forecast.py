"""Yearly drift, forecasts and the history of reports."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import functions as F

from lakezones.operators.current import current_flights, report_history_sql
from lakezones.plans import drift, forecast, lake
from tests.compare import assert_same, duck
from tests.conftest import tables


def test_yearly_value_drift(spark):
    assert_same(drift.yearly_value_drift(spark, tables()), duck(tables()), drift.YEARLY_VALUE_DRIFT_SQL)


def test_drift_of_known_distributions(spark):
    rows = [(2000, 1.0, "a", None), (2000, 2.0, "b", None), (2001, 2.0, "a", 1.0), (2001, 3.0, None, 1.0),
            (2003, 9.0, "z", 1.0), (None, 5.0, "q", 2.0)]
    table = spark.createDataFrame(rows, "y int, v double, t string, gap double")
    found = {row.column_name: row for row in drift.value_drift(table, "y", ["v", "gap"], ["t"]).collect()}
    assert {row.batch_year for row in found.values()} == {2001} and set(found) == {"v", "t", "gap"}
    assert (found["v"].distance, found["v"].null_change) == (0.5, 0.0)
    assert (found["t"].distance, found["t"].null_change) == (0.5, 0.5)
    assert (found["gap"].distance, found["gap"].null_change) == (None, -1.0)


def test_forecast_beats_the_recent_mean(spark):
    flights = spark.read.parquet(f"{tables()}/flights.parquet")
    found = forecast.airport_traffic_forecast(spark, tables())
    actual = duck(tables()).execute("""
        SELECT upper(trim(ORIGIN)) o, FL_DATE, count(*) n FROM (SELECT DISTINCT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN
        FROM flights) WHERE FL_DATE >= '2018-11-03' AND o <> '' GROUP BY ALL""").fetchall()
    after = {(o, d): n for o, d, n in actual if d >= dt.date(2018, 12, 1)}
    recent = {}
    for o, d, n in actual:
        if d < dt.date(2018, 12, 1):
            recent[o] = recent.get(o, 0) + n / 28
    rows = found.collect()
    assert len(rows) == len({(r.origin, r.fl_date) for r in rows}) and len(rows) % 31 == 0
    assert all(r.n_forecast >= 0 for r in rows)
    error = lambda guess: sum((guess(r) - after.get((r.origin, r.fl_date), 0)) ** 2 for r in rows)
    assert error(lambda r: r.n_forecast) < error(lambda r: recent.get(r.origin, 0))
    earlier = flights.where(F.col("FL_DATE") < "2018-12-01")
    again = forecast.forecast_departures(earlier, dt.date(2018, 12, 1), dt.date(2018, 12, 31))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_forecasts_follow_a_week_and_a_new_level():
    week = np.tile([0.0, 0, 0, 0, 0, 9, 9], 40)
    assert forecast.forecast_series(week[:-3], 10).tolist() == [0, 9, 9, 0, 0, 0, 0, 0, 9, 9]
    level = np.concatenate([np.full(300, 2.0), np.full(120, 8.0)])
    assert abs(forecast.forecast_series(level, 5) - 8).max() < 0.1
    assert forecast.forecast_series(np.array([3.0]), 2).tolist() == [3, 3]


def test_history_in_any_order(spark, workdir):
    flights = spark.read.parquet(f"{tables('sf0.001')}/flights.parquet")
    resent = F.col("BATCH").contains("resend")
    for number, order in enumerate(itertools.permutations([resent, ~resent])):
        silver = f"{workdir}/{number}"
        for load, rows in enumerate([*order, order[0]]):
            lake.merge_history(spark, flights.where(rows), silver, f"{workdir}/staging/{number}/{load}")
        history = spark.read.parquet(silver).drop("flight_month")
        assert_same(history.select(*flights.columns, "replaced_at"), duck(tables("sf0.001")), report_history_sql())
    for moment in ("2017-03-01", "2018-07-01"):
        then = history.where(f"LOADED_AT <= '{moment}' AND (replaced_at IS NULL OR replaced_at > '{moment}')").select(flights.columns)
        want = current_flights(flights.where(f"LOADED_AT <= '{moment}'"))
        assert then.count() == want.count() > 0 and then.exceptAll(want).isEmpty()
