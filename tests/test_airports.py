"""Exact medians of groups, and the airports' report from a merged table."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakezones.operators.medians import grouped_medians
from lakezones.plans import airports, lake
from tests.compare import assert_same, duck
from tests.conftest import tables


def test_medians_are_exact(spark):
    draw = random.Random(3)
    values = {g: [float(draw.randint(-9, 400)) for _ in range(n)] for g, n in (("a", 1), ("b", 2), ("c", 999), (None, 40))}
    rows = [(g, v) for g, vs in values.items() for v in [*vs, None]] + [("empty", None)]
    found = grouped_medians(spark.createDataFrame(rows, "g string, v double").repartition(5), "g", "v")
    assert dict(map(tuple, found.collect())) == {g: sorted(vs)[(len(vs) - 1) // 2] for g, vs in values.items()}


def test_airports_from_a_merged_table(spark, workdir):
    for scale in ("sf0.001", "odd"):
        folder, silver = tables(scale), f"{workdir}/{scale}"
        flights = spark.read.parquet(f"{folder}/flights.parquet")
        loads = [F.col("BATCH").contains("resend"), F.coalesce(~F.col("BATCH").contains("resend"), F.lit(True))]
        for number, load in enumerate([*loads, loads[0]]):
            lake.merge_latest(spark, flights.where(load), silver, f"{workdir}/merge/{scale}/{number}")
        report = airports.airport_report(spark.read.parquet(silver).drop(lake.FLIGHT_MONTH))
        assert_same(report, duck(folder), airports.AIRPORT_REPORT_SQL)
