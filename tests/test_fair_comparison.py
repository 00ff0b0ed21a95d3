"""The carriers' comparison against the same least-squares problem solved in one matrix."""

from __future__ import annotations

import numpy as np
import pytest

from lakezones.operators.current import current_flights
from lakezones.plans import fair_comparison
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_carriers_compared_fairly(spark, scale):
    flights = current_flights(spark.read.parquet(f"{tables(scale)}/flights.parquet")).where("ARR_DELAY IS NOT NULL").toPandas()
    clean = lambda codes: codes.fillna("").str.strip(" ").str.upper()
    factors = [flights.OP_CARRIER.fillna("?"), clean(flights.ORIGIN), clean(flights.DEST), flights.CRS_DEP_TIME // 100,
               flights.FL_DATE.map(lambda day: str(day)[:7])]
    marks = [(np.unique(f.astype(str), return_inverse=True)) for f in factors]
    columns = np.concatenate([np.eye(len(names))[place] for names, place in marks] + [np.ones((len(flights), 1))], axis=1)
    penalty = np.eye(columns.shape[1])
    penalty[-1, -1] = 0
    delay = flights.ARR_DELAY.to_numpy()
    parts = np.linalg.solve(columns.T @ columns + penalty, columns.T @ delay)
    names, place = marks[0]
    wanted = {name: ((place == i).sum(), delay[place == i].mean(), delay.mean() + parts[i] - parts[place].mean())
              for i, name in enumerate(names)}
    found = {r.OP_CARRIER or "?": tuple(r)[1:] for r in fair_comparison.fair_carrier_comparison(spark, tables(scale)).collect()}
    assert found.keys() == wanted.keys()
    for name, values in wanted.items():
        assert found[name] == pytest.approx(values, abs=1e-6)


def test_no_flights(spark):
    flights = spark.read.parquet(f"{tables('sf0.001')}/flights.parquet").limit(0)
    assert fair_comparison.compare_carriers(flights).count() == 0
