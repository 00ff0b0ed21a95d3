"""Daily departures of each airport, forecast from its own past.

A forecast is a recent mean, with or without a profile of the week.  How far back the mean
looks is settled for each airport by what would have forecast its past months best.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.codes import clean_code
from lakezones.schema import NATURAL_KEY
from lakezones.sources.tables import read_table

SPANS = (28, 91, 364, 10_000)
"""Days that a mean may look back; the last stands for all."""

TRIALS = 12
"""Past periods that are forecast to choose."""


def _mean_ahead(counts: np.ndarray, days: int, span: int, weekly: bool) -> np.ndarray:
    """The next ``days`` values: the mean of the last ``span``, by weekday if asked."""
    past = counts[-span:]
    if not weekly:
        return np.full(days, past.mean())
    profile = np.array([past[len(past) % 7 + day :: 7].mean() for day in range(7)])
    return profile[np.arange(days) % 7]


def forecast_series(counts: np.ndarray, days: int) -> np.ndarray:
    """Forecast ``days`` values after a daily series of at least one value."""
    choices = [(span, weekly) for span in SPANS for weekly in (False, True) if not weekly or len(counts) >= 14]
    errors = dict.fromkeys(choices, 0.0)
    for end in range(len(counts) - days, max(len(counts) - days * (TRIALS + 1), 27), -days):
        for choice in choices:
            errors[choice] += float(((counts[end : end + days] - _mean_ahead(counts[:end], days, *choice)) ** 2).sum())
    best = min(choices, key=lambda choice: (errors[choice], -choice[0]))
    return _mean_ahead(counts, days, *best)


def forecast_departures(flights: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(origin, fl_date, n_forecast) from ``first`` to ``last`` for each airport with an earlier departure.

    Reports from ``first`` on are not read.  A flight counts once however often it was reported,
    cancelled or not; airports are upper-cased and trimmed, and flights without one are left out.
    A group is an airport's days, so its size follows the calendar, not the traffic.
    """
    past = flights.where(F.col("FL_DATE") < F.lit(first)).select(*NATURAL_KEY).distinct()
    daily = past.select(clean_code("ORIGIN").alias("origin"), "FL_DATE").where("origin IS NOT NULL").groupBy(
        "origin", "FL_DATE").agg(F.count("*").alias("n"))
    begin = past.agg(F.min("FL_DATE")).first()[0]
    days = (last - first).days + 1

    def forecast(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((first - begin).days)
        counts[[(day - begin).days for day in group["FL_DATE"]]] = group["n"]
        return pd.DataFrame({"origin": group["origin"].iloc[0], "fl_date": [first + dt.timedelta(i) for i in range(days)],
                             "n_forecast": forecast_series(counts, days)})

    return daily.groupBy("origin").applyInPandas(forecast, "origin string, fl_date date, n_forecast double")


def airport_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per airport and day of December 2018, to plan staff and gates."""
    return forecast_departures(read_table(spark, tables_dir, "flights"), dt.date(2018, 12, 1), dt.date(2018, 12, 31))
