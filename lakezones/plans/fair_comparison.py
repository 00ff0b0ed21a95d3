"""Carriers' arrival delays, compared as if all flew the same routes at the same hours and months.

Each delay is explained as one number for all flights plus one each for carrier, origin,
destination, scheduled hour and month: a linear regression over indicator columns, in which
every such number but the first costs its square.  Flights that agree in all five count as one
row with their number and mean delay, which leaves the solution as it is.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.codes import clean_code
from lakezones.operators.current import current_flights
from lakezones.session import shared_dir
from lakezones.sources.tables import read_table

FACTORS = ["carrier", "origin", "dest", "hour", "month"]


def carrier_effects(alike: DataFrame) -> list[tuple[str, float]]:
    """(carrier, its part of the delay) from rows of FACTORS, ``n`` flights and their mean ``delay``."""
    size, mean, square = alike.agg(F.sum("n"), F.sum(F.col("n") * F.col("delay")) / F.sum("n"),
                                   F.sum(F.col("n") * F.col("delay") ** 2) / F.sum("n")).first()
    if not size:
        return []
    index = StringIndexer(inputCols=FACTORS, outputCols=[f"{c}_index" for c in FACTORS]).fit(alike)
    marks = [f"{c}_marks" for c in FACTORS]
    indexed = index.transform(alike)
    marked = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=marks, dropLast=False).fit(indexed).transform(indexed)
    rows = VectorAssembler(inputCols=marks, outputCol="features").transform(marked).select("features", "delay", "n")
    # The regression takes the penalty for each flight, and in units of the delays' deviation.
    deviation = math.sqrt(max(0.0, square - mean**2))
    model = LinearRegression(labelCol="delay", weightCol="n", standardization=False,
                             regParam=deviation / size, tol=1e-12, maxIter=1000).fit(rows)
    carriers = index.labelsArray[0]
    return [(carrier, float(part)) for carrier, part in zip(carriers, model.coefficients.toArray(), strict=False)]


def compare_carriers(current: DataFrame) -> DataFrame:
    """(OP_CARRIER, n_arrived, mean_arr_delay, adjusted_delay) over current flights that arrived."""
    shared_dir(current.sparkSession)
    known = lambda value: F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("none"))
    alike = (current.where("ARR_DELAY IS NOT NULL").groupBy(
        "OP_CARRIER", known(F.col("OP_CARRIER")).alias("carrier"), known(clean_code("ORIGIN")).alias("origin"),
        known(clean_code("DEST")).alias("dest"), known(F.floor(F.col("CRS_DEP_TIME") / 100)).alias("hour"),
        known(F.date_format("FL_DATE", "yyyy-MM")).alias("month"))
        .agg(F.count("*").alias("n"), F.avg("ARR_DELAY").alias("delay"))).checkpoint()
    effects = current.sparkSession.createDataFrame(carrier_effects(alike), "carrier string, part double")
    carriers = alike.groupBy("OP_CARRIER", "carrier").agg(
        F.sum("n").alias("n_arrived"), F.sum(F.col("n") * F.col("delay")).alias("total")).join(F.broadcast(effects), "carrier")
    base = carriers.agg(F.sum(F.col("total") - F.col("n_arrived") * F.col("part")) / F.sum("n_arrived")).first()[0]
    return carriers.select(
        "OP_CARRIER", "n_arrived", (F.col("total") / F.col("n_arrived")).alias("mean_arr_delay"),
        (F.lit(base).cast("double") + F.col("part")).alias("adjusted_delay"))


def fair_carrier_comparison(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """All carriers over all current flights."""
    return compare_carriers(current if current is not None else current_flights(read_table(spark, tables_dir, "flights")))
