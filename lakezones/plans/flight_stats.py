"""Delay and traffic reports over current flights.

Every report starts from :func:`current_flights` and ends in a grouped aggregate that Spark runs as a partial aggregate per
task plus a final one after the shuffle, so a hot airport or carrier is
combined map-side before it moves.  Each function takes the folder holding the
tables and, optionally, ``current``: a maintained current-flights table (see
``lake.merge_latest``) that spares every report the selection's shuffles.  The
``*_SQL`` constants state the same result in SQL for checks
against another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.functions.codes import clean_code, month_text
from lakezones.functions.stats import count_if, ratio, sum_or_zero
from lakezones.operators.current import current_flights, current_flights_sql
from lakezones.operators.joins import asof_lookup, checked_broadcast, validity_segments
from lakezones.sources.tables import read_table

CURRENT = current_flights_sql("flights")
ORIGIN_SQL = "NULLIF(upper(trim(ORIGIN)), '')"
DEST_SQL = "NULLIF(upper(trim(DEST)), '')"


def _current(spark: SparkSession, tables_dir: str, current: DataFrame | None) -> DataFrame:
    """``current`` when given (a maintained current-flights table), else derived from flights."""
    if current is not None:
        return current
    return current_flights(read_table(spark, tables_dir, "flights"))


# ---------------------------------------------------------------- per origin

def origin_delay_stats(spark: SparkSession, tables_dir: str,
                       current: DataFrame | None = None) -> DataFrame:
    """Flights, cancellations, diversions, mean delays and delayed share per origin."""
    cur = _current(spark, tables_dir, current).withColumn("origin", clean_code("ORIGIN"))
    return cur.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_flights"),
        count_if(F.col("CANCELLED") == 1).alias("n_cancelled"),
        count_if(F.col("DIVERTED") == 1).alias("n_diverted"),
        F.avg("DEP_DELAY").alias("mean_dep_delay"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"),
        ratio(count_if(F.col("ARR_DELAY") >= 15), F.count("ARR_DELAY")).alias("share_delayed"),
    )


ORIGIN_DELAY_STATS_SQL = f"""
SELECT {ORIGIN_SQL} AS origin, count(*) AS n_flights,
       count(*) FILTER (WHERE CANCELLED = 1) AS n_cancelled,
       count(*) FILTER (WHERE DIVERTED = 1) AS n_diverted,
       avg(DEP_DELAY) AS mean_dep_delay, avg(ARR_DELAY) AS mean_arr_delay,
       CASE WHEN count(ARR_DELAY) > 0 THEN
         (count(*) FILTER (WHERE ARR_DELAY >= 15))::DOUBLE / count(ARR_DELAY) END AS share_delayed
FROM {CURRENT} GROUP BY 1
"""


def carrier_monthly_on_time(spark: SparkSession, tables_dir: str,
                            current: DataFrame | None = None) -> DataFrame:
    """Flights, arrivals, on-time arrivals (ARR_DELAY < 15) and their share per carrier and month."""
    cur = _current(spark, tables_dir, current)
    return (cur.groupBy(F.col("OP_CARRIER").alias("carrier"), month_text("FL_DATE").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.count("ARR_DELAY").alias("n_arrived"),
                 count_if(F.col("ARR_DELAY") < 15).alias("n_on_time"))
            .withColumn("on_time_share", ratio(F.col("n_on_time"), F.col("n_arrived"))))


CARRIER_MONTHLY_ON_TIME_SQL = f"""
SELECT OP_CARRIER AS carrier, strftime(FL_DATE, '%Y-%m') AS month, count(*) AS n_flights,
       count(ARR_DELAY) AS n_arrived, count(*) FILTER (WHERE ARR_DELAY < 15) AS n_on_time,
       CASE WHEN count(ARR_DELAY) > 0 THEN
         (count(*) FILTER (WHERE ARR_DELAY < 15))::DOUBLE / count(ARR_DELAY) END AS on_time_share
FROM {CURRENT} GROUP BY 1, 2
"""


def cancellation_causes(spark: SparkSession, tables_dir: str,
                        current: DataFrame | None = None) -> DataFrame:
    """Cancellations per month and cause code with their share of the month's flights.

    One aggregation over the flights gives counts per (month, cancelled, code);
    the month totals come from a window over that small result, not from a
    second pass over the flights.
    """
    cur = _current(spark, tables_dir, current)
    cancelled = F.col("CANCELLED") == 1
    per = (cur.groupBy(month_text("FL_DATE").alias("month"),
                       F.coalesce(cancelled, F.lit(False)).alias("_c"),
                       F.when(cancelled, F.col("CANCELLATION_CODE")).alias("cancellation_code"))
           .agg(F.count(F.lit(1)).alias("_n")))
    month_total = F.sum("_n").over(Window.partitionBy("month"))
    return (per.withColumn("_total", month_total)
            .where(F.col("_c"))
            .select("month", "cancellation_code", F.col("_n").alias("n_cancelled"),
                    (F.col("_n") / F.col("_total")).alias("share")))


CANCELLATION_CAUSES_SQL = f"""
WITH cur AS {CURRENT},
months AS (SELECT strftime(FL_DATE, '%Y-%m') AS month, count(*) AS total FROM cur GROUP BY 1)
SELECT c.month, c.cancellation_code, c.n_cancelled, c.n_cancelled::DOUBLE / m.total AS share
FROM (SELECT strftime(FL_DATE, '%Y-%m') AS month, CANCELLATION_CODE AS cancellation_code,
             count(*) AS n_cancelled
      FROM cur WHERE CANCELLED = 1 GROUP BY 1, 2) c JOIN months m USING (month)
"""


# ---------------------------------------------------------------- per route

def _routes(spark: SparkSession, tables_dir: str, current: DataFrame | None) -> DataFrame:
    return (_current(spark, tables_dir, current)
            .withColumn("origin", clean_code("ORIGIN"))
            .withColumn("dest", clean_code("DEST")))


def route_delay_stats(spark: SparkSession, tables_dir: str,
                      current: DataFrame | None = None) -> DataFrame:
    """Flights, mean arrival delay, delayed share and mean distance per origin-dest route."""
    return _routes(spark, tables_dir, current).groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"),
        ratio(count_if(F.col("ARR_DELAY") >= 15), F.count("ARR_DELAY")).alias("share_delayed"),
        F.avg("DISTANCE").alias("mean_distance"),
    )


ROUTE_DELAY_STATS_SQL = f"""
SELECT {ORIGIN_SQL} AS origin, {DEST_SQL} AS dest, count(*) AS n_flights,
       avg(ARR_DELAY) AS mean_arr_delay,
       CASE WHEN count(ARR_DELAY) > 0 THEN
         (count(*) FILTER (WHERE ARR_DELAY >= 15))::DOUBLE / count(ARR_DELAY) END AS share_delayed,
       avg(DISTANCE) AS mean_distance
FROM {CURRENT} GROUP BY 1, 2
"""

TOP_ROUTES = 20
TOP_ROUTES_MIN_ARRIVED = 30


def top_delayed_routes(spark: SparkSession, tables_dir: str,
                       current: DataFrame | None = None) -> DataFrame:
    """The 20 routes with the highest mean arrival delay among routes with >= 30 arrivals.

    The order-plus-limit plans as a per-task top-k merged on one task
    (TakeOrderedAndProject), so only 20 rows per task move.
    """
    routes = (_routes(spark, tables_dir, current)
              .where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
              .groupBy("origin", "dest")
              .agg(F.count("ARR_DELAY").alias("n_arrived"),
                   F.avg("ARR_DELAY").alias("mean_arr_delay"))
              .where(F.col("n_arrived") >= TOP_ROUTES_MIN_ARRIVED))
    order = [F.desc("mean_arr_delay"), F.asc("origin"), F.asc("dest")]
    top = routes.orderBy(*order).limit(TOP_ROUTES)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "origin", "dest", "n_arrived", "mean_arr_delay")


TOP_DELAYED_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_arr_delay DESC, origin, dest) AS INTEGER) AS rank,
       origin, dest, n_arrived, mean_arr_delay
FROM (SELECT {ORIGIN_SQL} AS origin, {DEST_SQL} AS dest, count(ARR_DELAY) AS n_arrived,
             avg(ARR_DELAY) AS mean_arr_delay
      FROM {CURRENT} WHERE {ORIGIN_SQL} IS NOT NULL AND {DEST_SQL} IS NOT NULL
      GROUP BY 1, 2 HAVING count(ARR_DELAY) >= 30)
ORDER BY mean_arr_delay DESC, origin, dest LIMIT 20
"""


# ---------------------------------------------------------------- over time

def delay_cause_breakdown(spark: SparkSession, tables_dir: str,
                          current: DataFrame | None = None) -> DataFrame:
    """Minutes of arrival delay by cause per carrier and year."""
    cur = _current(spark, tables_dir, current)
    return cur.groupBy(F.col("OP_CARRIER").alias("carrier"),
                       F.year("FL_DATE").alias("year")).agg(
        F.count("CARRIER_DELAY").alias("n_with_cause"),
        sum_or_zero("CARRIER_DELAY").alias("carrier_min"),
        sum_or_zero("WEATHER_DELAY").alias("weather_min"),
        sum_or_zero("NAS_DELAY").alias("nas_min"),
        sum_or_zero("SECURITY_DELAY").alias("security_min"),
        sum_or_zero("LATE_AIRCRAFT_DELAY").alias("late_aircraft_min"),
    )


DELAY_CAUSE_BREAKDOWN_SQL = f"""
SELECT OP_CARRIER AS carrier, CAST(year(FL_DATE) AS INTEGER) AS year,
       count(CARRIER_DELAY) AS n_with_cause,
       coalesce(sum(CARRIER_DELAY), 0)::DOUBLE AS carrier_min,
       coalesce(sum(WEATHER_DELAY), 0)::DOUBLE AS weather_min,
       coalesce(sum(NAS_DELAY), 0)::DOUBLE AS nas_min,
       coalesce(sum(SECURITY_DELAY), 0)::DOUBLE AS security_min,
       coalesce(sum(LATE_AIRCRAFT_DELAY), 0)::DOUBLE AS late_aircraft_min
FROM {CURRENT} GROUP BY 1, 2
"""


def daily_origin_counts(spark: SparkSession, tables_dir: str,
                        current: DataFrame | None = None) -> DataFrame:
    """Departures, cancellations and total departure delay per origin and day."""
    cur = _current(spark, tables_dir, current).withColumn("origin", clean_code("ORIGIN"))
    return cur.groupBy("origin", F.col("FL_DATE").alias("fl_date")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        count_if(F.col("CANCELLED") == 1).alias("n_cancelled"),
        sum_or_zero("DEP_DELAY").alias("total_dep_delay"),
    )


DAILY_ORIGIN_COUNTS_SQL = f"""
SELECT {ORIGIN_SQL} AS origin, FL_DATE AS fl_date, count(*) AS n_flights,
       count(*) FILTER (WHERE CANCELLED = 1) AS n_cancelled,
       coalesce(sum(DEP_DELAY), 0)::DOUBLE AS total_dep_delay
FROM {CURRENT} GROUP BY 1, 2
"""


def hourly_departure_profile(spark: SparkSession, tables_dir: str,
                             current: DataFrame | None = None) -> DataFrame:
    """Flights, mean departure delay and share departing 15+ minutes late per scheduled hour."""
    cur = _current(spark, tables_dir, current)
    hour = F.floor(F.col("CRS_DEP_TIME") / 100).cast("int")
    return cur.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("DEP_DELAY").alias("mean_dep_delay"),
        ratio(count_if(F.col("DEP_DELAY") >= 15), F.count("DEP_DELAY")).alias("share_dep_delayed"),
    )


HOURLY_DEPARTURE_PROFILE_SQL = f"""
SELECT CAST(floor(CRS_DEP_TIME / 100) AS INTEGER) AS hour, count(*) AS n_flights,
       avg(DEP_DELAY) AS mean_dep_delay,
       CASE WHEN count(DEP_DELAY) > 0 THEN
         (count(*) FILTER (WHERE DEP_DELAY >= 15))::DOUBLE / count(DEP_DELAY) END AS share_dep_delayed
FROM {CURRENT} GROUP BY 1
"""


# ---------------------------------------------------------------- airports

def airport_traffic_rank(spark: SparkSession, tables_dir: str,
                         current: DataFrame | None = None) -> DataFrame:
    """Departures, arrivals and movements per airport, ranked by movements (ties share a rank).

    Each flight is unpivoted into its two movements and aggregated once.  The
    rank is a window over the aggregated airports, one row per distinct code.
    """
    cur = _routes(spark, tables_dir, current)
    moves = cur.select(F.explode(F.array(
        F.struct(F.col("origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("m")).select("m.*").where(F.col("airport").isNotNull())
    per = (moves.groupBy("airport")
           .agg(F.sum("dep").cast("long").alias("departures"),
                F.sum("arr").cast("long").alias("arrivals"))
           .withColumn("movements", F.col("departures") + F.col("arrivals")))
    return per.withColumn("rank", F.rank().over(Window.orderBy(F.desc("movements"))))


AIRPORT_TRAFFIC_RANK_SQL = f"""
WITH cur AS (SELECT {ORIGIN_SQL} AS origin, {DEST_SQL} AS dest FROM {CURRENT}),
m AS (SELECT origin AS airport, 1 AS dep, 0 AS arr FROM cur
      UNION ALL SELECT dest, 0, 1 FROM cur),
per AS (SELECT airport, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals
        FROM m WHERE airport IS NOT NULL GROUP BY 1)
SELECT airport, departures, arrivals, departures + arrivals AS movements,
       CAST(rank() OVER (ORDER BY departures + arrivals DESC) AS INTEGER) AS rank
FROM per
"""


def state_delay_summary(spark: SparkSession, tables_dir: str,
                        current: DataFrame | None = None) -> DataFrame:
    """Flights, mean arrival delay and delayed share per state of the origin airport.

    The airport list is a fixed reference table: it is broadcast after a size
    check, so the flights are never shuffled for the join.
    """
    cur = _current(spark, tables_dir, current).withColumn("origin", clean_code("ORIGIN"))
    airports = checked_broadcast(
        read_table(spark, tables_dir, "airports").select(F.col("code").alias("origin"), "state"))
    joined = cur.join(airports, "origin", "left")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"),
        ratio(count_if(F.col("ARR_DELAY") >= 15), F.count("ARR_DELAY")).alias("share_delayed"),
    )


STATE_DELAY_SUMMARY_SQL = f"""
SELECT a.state, count(*) AS n_flights, avg(f.ARR_DELAY) AS mean_arr_delay,
       CASE WHEN count(f.ARR_DELAY) > 0 THEN
         (count(*) FILTER (WHERE f.ARR_DELAY >= 15))::DOUBLE / count(f.ARR_DELAY) END AS share_delayed
FROM (SELECT *, {ORIGIN_SQL} AS clean_origin FROM {CURRENT}) f
LEFT JOIN airports a ON a.code = f.clean_origin
GROUP BY 1
"""


# ---------------------------------------------------------------- carriers

def carrier_asof_enrichment(spark: SparkSession, tables_dir: str,
                            current: DataFrame | None = None) -> DataFrame:
    """Each current flight with the name of the carrier holding its code on the flight date."""
    cur = _current(spark, tables_dir, current).select(
        "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "LOADED_AT")
    segs = validity_segments(read_table(spark, tables_dir, "carriers"),
                             "code", "valid_from", "valid_to", "carrier_name")
    return asof_lookup(cur, "OP_CARRIER", "FL_DATE", segs, "code", "carrier_name")


CARRIER_ASOF_ENRICHMENT_SQL = f"""
SELECT f.FL_DATE, f.OP_CARRIER, f.OP_CARRIER_FL_NUM, f.ORIGIN, f.LOADED_AT,
       (SELECT c.carrier_name FROM carriers c
        WHERE c.code = f.OP_CARRIER AND c.valid_from <= f.FL_DATE
          AND (c.valid_to IS NULL OR f.FL_DATE <= c.valid_to)
        ORDER BY c.valid_from DESC LIMIT 1) AS carrier_name
FROM {CURRENT} f
"""


def with_utc_times(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Scheduled and actual departure and arrival of every current flight in UTC.

    The local clock time of the scheduled departure is the only one turned into UTC, by the
    origin's offset; the others follow from it by minutes, so midnight and the zone of the
    destination need no rules of their own.  Without an offset or a clock time all are null.
    """
    flights = current if current is not None else current_flights(read_table(spark, tables_dir, "flights"))
    airports = read_table(spark, tables_dir, "airports").select(F.col("code").alias("_code"), "utc_offset_min")
    clock = F.col("CRS_DEP_TIME")
    is_time = clock.between(0, 2359) & (clock % 100 < 60)
    local = F.col("FL_DATE").cast("timestamp_ntz")
    later = lambda time, minutes: F.timestamp_add("SECOND", (F.col(minutes) * 60).cast("long"), F.col(time))
    return (flights.join(airports, clean_code("ORIGIN") == F.col("_code"), "left")
            .withColumn("_minutes", F.when(is_time, F.floor(clock / 100) * 60 + clock % 100 - F.col("utc_offset_min")))
            .withColumn("sched_dep_utc", F.timestamp_add("MINUTE", F.col("_minutes").cast("int"), local))
            .withColumn("dep_utc", later("sched_dep_utc", "DEP_DELAY"))
            .withColumn("sched_arr_utc", later("sched_dep_utc", "CRS_ELAPSED_TIME"))
            .withColumn("arr_utc", later("sched_arr_utc", "ARR_DELAY")))


def flight_utc_times(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Scheduled and actual departure and arrival of each current flight in UTC."""
    return with_utc_times(spark, tables_dir, current).select(
        "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "LOADED_AT", "sched_dep_utc", "dep_utc",
        "sched_arr_utc", "arr_utc")


FLIGHT_UTC_TIMES_SQL = f"""
WITH t AS (
  SELECT f.*, FL_DATE::TIMESTAMP + to_minutes(CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100 - utc_offset_min) AS sched
  FROM {current_flights_sql('flights')} f
  LEFT JOIN airports ON code = upper(trim(ORIGIN)) AND CRS_DEP_TIME BETWEEN 0 AND 2359 AND CRS_DEP_TIME % 100 < 60)
SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, LOADED_AT, sched AS sched_dep_utc,
       sched + to_minutes(DEP_DELAY::BIGINT) AS dep_utc, sched + to_minutes(CRS_ELAPSED_TIME::BIGINT) AS sched_arr_utc,
       sched + to_minutes((CRS_ELAPSED_TIME + ARR_DELAY)::BIGINT) AS arr_utc
FROM t"""
