"""Connections that a carrier's timetable offers, and those that delays and cancellations break.

All times are whole minutes, so flights that are alike for this purpose are counted before they
meet: arrivals by their two times and where they came from, departures by theirs and where they
go.  These counts meet by carrier, airport and hour, and are multiplied.  However many flights
there are, the pairs that meet are bounded by the minutes and airports there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.codes import clean_code
from lakezones.plans.flight_stats import FLIGHT_UTC_TIMES_SQL, with_utc_times

SHORTEST, LONGEST = 30, 240
"""Minutes between a scheduled arrival and the scheduled departure of a connection."""

MISSED_CONNECTIONS_SQL = f"""
WITH timed AS (
  SELECT OP_CARRIER, NULLIF(upper(trim(ORIGIN)), '') AS origin, NULLIF(upper(trim(DEST)), '') AS dest, CANCELLED = 0 AS flown,
         sched_dep_utc, dep_utc, sched_arr_utc, arr_utc
  FROM ({FLIGHT_UTC_TIMES_SQL.replace("SELECT FL_DATE, OP_CARRIER,", "SELECT DEST, CANCELLED, FL_DATE, OP_CARRIER,")}))
SELECT a.dest AS airport, a.OP_CARRIER, count(*) AS n_connections,
       count(*) FILTER (NOT coalesce(a.flown AND b.flown AND b.dep_utc >= a.arr_utc + INTERVAL {SHORTEST} MINUTE, FALSE)) AS n_missed
FROM timed a JOIN timed b ON a.OP_CARRIER = b.OP_CARRIER AND a.dest = b.origin AND b.dest IS DISTINCT FROM a.origin
  AND b.sched_dep_utc BETWEEN a.sched_arr_utc + INTERVAL {SHORTEST} MINUTE AND a.sched_arr_utc + INTERVAL {LONGEST} MINUTE
GROUP BY ALL"""


def connections(timed: DataFrame) -> DataFrame:
    """(airport, OP_CARRIER, n_connections, n_missed) of flights with their UTC times.

    A connection is kept if both flights flew and the second left at least SHORTEST minutes
    after the first arrived; an unknown time counts as missed.
    """
    minute = lambda time: F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    flown = F.coalesce(F.col("CANCELLED") == 0, F.lit(False))
    arrivals = timed.groupBy(
        "OP_CARRIER", clean_code("DEST").alias("airport"), clean_code("ORIGIN").alias("came_from"),
        minute("sched_arr_utc").alias("due"), F.when(flown, minute("arr_utc")).alias("arrived")).agg(F.count("*").alias("n_in"))
    departures = timed.groupBy(
        "OP_CARRIER", clean_code("ORIGIN").alias("airport"), clean_code("DEST").alias("goes_to"),
        minute("sched_dep_utc").alias("leaves"), F.when(flown, minute("dep_utc")).alias("left")).agg(F.count("*").alias("n_out"))
    hour = lambda minutes: F.floor(minutes / 60)
    arrivals = arrivals.where("due IS NOT NULL").withColumn("hour", F.explode(F.sequence(
        hour(F.col("due") + SHORTEST), hour(F.col("due") + LONGEST))))
    met = arrivals.join(departures.withColumn("hour", hour(F.col("leaves"))), ["OP_CARRIER", "airport", "hour"]).where(
        (F.col("leaves") - F.col("due")).between(SHORTEST, LONGEST) & ~F.col("goes_to").eqNullSafe(F.col("came_from")))
    pairs = F.col("n_in") * F.col("n_out")
    kept = F.coalesce(F.col("left") >= F.col("arrived") + SHORTEST, F.lit(False))
    return met.groupBy("airport", "OP_CARRIER").agg(
        F.sum(pairs).alias("n_connections"), F.sum(F.when(kept, 0).otherwise(pairs)).alias("n_missed"))


def missed_connections(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Connections per airport and carrier over all current flights."""
    return connections(with_utc_times(spark, tables_dir, current))
