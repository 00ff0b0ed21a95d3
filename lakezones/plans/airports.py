"""Each airport's delays and reach, from a table of current flights.

The table is one that :func:`lakezones.plans.lake.merge_latest` keeps up to date, so the
reports pay nothing for picking each flight's latest report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakezones.functions.codes import clean_code
from lakezones.functions.stats import count_if
from lakezones.operators.current import current_flights_sql
from lakezones.operators.medians import grouped_medians
from lakezones.plans.network import ROUTE_REACHABILITY_HOPS_SQL, flown_routes, hops_from

AIRPORT_REPORT_SQL = f"""
WITH flown AS (SELECT NULLIF(upper(trim(ORIGIN)), '') AS origin, NULLIF(upper(trim(DEST)), '') AS dest, ARR_DELAY
               FROM {current_flights_sql()}),
airport_codes AS (SELECT origin AS airport FROM flown UNION SELECT dest FROM flown),
departed AS (
  SELECT origin AS airport, count(*) AS n_flights, count(ARR_DELAY) AS n_arrived,
         count(*) FILTER (ARR_DELAY >= 15) / nullif(count(ARR_DELAY), 0) AS share_delayed,
         quantile_disc(ARR_DELAY, 0.5) AS median_arr_delay
  FROM flown GROUP BY 1)
SELECT airport, coalesce(n_flights, 0) AS n_flights, coalesce(n_arrived, 0) AS n_arrived, share_delayed,
       median_arr_delay, hops
FROM airport_codes LEFT JOIN departed USING (airport) LEFT JOIN ({ROUTE_REACHABILITY_HOPS_SQL}) USING (airport)
WHERE airport IS NOT NULL"""


def airport_report(current: DataFrame, start: str = "ABR") -> DataFrame:
    """(airport, n_flights, n_arrived, share_delayed, median_arr_delay, hops) for every origin or destination.

    The delays are those of the flights that depart there; ``hops`` is the fewest flown legs
    from ``start``, null where none lead there.
    """
    flown = current.select(clean_code("ORIGIN").alias("airport"), clean_code("DEST").alias("dest"), "ARR_DELAY")
    codes = (flown.select(F.explode(F.array("airport", "dest")).alias("airport"))
             .where("airport IS NOT NULL").distinct())
    departed = flown.groupBy("airport").agg(
        F.count("*").alias("n_flights"), F.count("ARR_DELAY").alias("n_arrived"),
        count_if(F.col("ARR_DELAY") >= 15).alias("late"))
    medians = grouped_medians(flown.where("airport IS NOT NULL"), "airport", "ARR_DELAY")
    hops = hops_from(current.sparkSession, flown_routes(current, current=current), start)
    return (codes.join(departed, "airport", "left").join(medians, "airport", "left").join(hops, "airport", "left")
            .select("airport", F.coalesce("n_flights", F.lit(0)).alias("n_flights"),
                    F.coalesce("n_arrived", F.lit(0)).alias("n_arrived"),
                    F.try_divide("late", "n_arrived").alias("share_delayed"),
                    F.col("median").alias("median_arr_delay"), "hops"))
