"""The route network: fewest flight legs from one airport to every other.

Breadth-first search as repeated joins.  The edge list (distinct routes) comes
from one aggregation over current flights and is written to the shared
checkpoint folder once; every round joins the small frontier to it, drops
airports already reached and checkpoints the result, so lineage stays one
round deep and a lost executor recomputes only the current round.  Rounds are
bounded by the number of airports, and each moves only airport-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.codes import clean_code
from lakezones.operators.current import current_flights, current_flights_sql
from lakezones.session import shared_dir
from lakezones.sources.tables import read_table


def flown_routes(flights: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Distinct (src, dst) of current, not cancelled flights with both codes known."""
    cur = current if current is not None else current_flights(flights)
    return (cur.where(F.col("CANCELLED") == 0)
            .select(clean_code("ORIGIN").alias("src"), clean_code("DEST").alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .distinct())


def hops_from(spark: SparkSession, edges: DataFrame, start: str) -> DataFrame:
    """(airport, hops): the fewest edges from ``start`` to each reachable airport."""
    shared_dir(spark)
    edges = edges.select("src", "dst").checkpoint()
    reached = spark.createDataFrame([(start, 0)], "airport string, hops int").checkpoint()
    frontier = reached
    hop = 0
    while True:
        hop += 1
        step = (frontier.join(edges, frontier["airport"] == edges["src"])
                .select(F.col("dst").alias("airport")).distinct()
                .join(reached, "airport", "left_anti")
                .select("airport", F.lit(hop).alias("hops"))
                .checkpoint())
        if step.isEmpty():
            return reached
        reached = reached.unionByName(step).checkpoint()
        frontier = step


def route_reachability_hops(spark: SparkSession, tables_dir: str, start: str = "ABR",
                            current: DataFrame | None = None) -> DataFrame:
    """Fewest flight legs from ``start`` to every airport reachable over flown routes."""
    routes = flown_routes(read_table(spark, tables_dir, "flights"), current)
    return hops_from(spark, routes, start)


ROUTE_REACHABILITY_HOPS_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT NULLIF(upper(trim(ORIGIN)), '') AS src, NULLIF(upper(trim(DEST)), '') AS dst
  FROM {current_flights_sql('flights')}
  WHERE CANCELLED = 0 AND NULLIF(upper(trim(ORIGIN)), '') IS NOT NULL
    AND NULLIF(upper(trim(DEST)), '') IS NOT NULL),
reach(airport, hops) AS (
  SELECT 'ABR', 0
  UNION
  SELECT e.dst, r.hops + 1 FROM reach r JOIN edges e ON e.src = r.airport
  WHERE r.hops < (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)))
SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY airport
"""
