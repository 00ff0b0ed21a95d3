"""How far the values of each column moved from one year to the next.

Each value of each column is counted once per year.  For text, the distance between two years
adds up the differences of the values' shares.  For numbers it is the greatest difference of
the shares at or below any value, which takes running sums in the order of values: the counts
are cut into ranges, each range is summed in a task of its own, and starts from the total of
the ranges before it.  No task holds all values of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.schema import FLIGHT_FIELDS
from lakezones.session import shared_dir
from lakezones.sources.tables import read_table

NUMBERS = [name for name, kind in FLIGHT_FIELDS if kind in ("int", "double")]
TEXTS = [name for name, kind in FLIGHT_FIELDS if kind == "string"]

YEARLY_VALUE_DRIFT_SQL = f"""
WITH numbers AS (
  {" UNION ALL ".join(f"SELECT year(FL_DATE) y, '{c}' c, {c}::DOUBLE v FROM flights" for c in NUMBERS)}),
texts AS (
  {" UNION ALL ".join(f"SELECT year(FL_DATE) y, '{c}' c, {c} v FROM flights" for c in TEXTS)}),
totals AS (
  SELECT y, c, count(*) n, count(v) filled FROM numbers GROUP BY ALL
  UNION ALL SELECT y, c, count(*), count(v) FROM texts GROUP BY ALL),
pairs AS (
  SELECT a.y, a.c, 1 - a.filled / a.n - (1 - b.filled / b.n) AS null_change, a.filled, b.filled AS filled_before
  FROM totals a JOIN totals b ON a.c = b.c AND a.y = b.y + 1),
number_steps AS (
  SELECT p.y, p.c, v, count(*) FILTER (n.y = p.y) AS here, count(*) FILTER (n.y < p.y) AS before
  FROM pairs p JOIN numbers n ON n.c = p.c AND n.y IN (p.y, p.y - 1) WHERE v IS NOT NULL GROUP BY ALL),
number_sums AS (
  SELECT y, c, sum(here) OVER w AS here, sum(before) OVER w AS before
  FROM number_steps WINDOW w AS (PARTITION BY y, c ORDER BY v)),
text_steps AS (
  SELECT p.y, p.c, v, count(*) FILTER (t.y = p.y) AS here, count(*) FILTER (t.y < p.y) AS before
  FROM pairs p JOIN texts t ON t.c = p.c AND t.y IN (p.y, p.y - 1) WHERE v IS NOT NULL GROUP BY ALL),
distances AS (
  SELECT y, c, max(abs(here / filled - before / filled_before)) AS distance
  FROM number_sums JOIN pairs USING (y, c) WHERE filled > 0 AND filled_before > 0 GROUP BY ALL
  UNION ALL
  SELECT y, c, sum(abs(here / filled - before / filled_before)) / 2
  FROM text_steps JOIN pairs USING (y, c) WHERE filled > 0 AND filled_before > 0 GROUP BY ALL)
SELECT y::INT AS batch_year, c AS column_name, null_change, distance FROM pairs LEFT JOIN distances USING (y, c)"""


def value_drift(rows: DataFrame, year: str, numbers: list[str], texts: list[str]) -> DataFrame:
    """(batch_year, column_name, null_change, distance) for each year whose preceding year has rows too.

    ``null_change`` is the difference of the shares of nulls.  ``distance`` runs from 0 (same
    distribution) to 1 and is null where a year has no values.  Rows without a year are left out.
    """
    cell = lambda name, number, text: F.struct(
        F.lit(name).alias("name"), number.cast("double").alias("number"), text.cast("string").alias("text"))
    cells = F.array(*[cell(name, F.col(name), F.lit(None)) for name in numbers],
                    *[cell(name, F.lit(None), F.col(name)) for name in texts])
    counts = (rows.where(F.col(year).isNotNull()).select(F.col(year).cast("int").alias("year"), F.explode(cells).alias("cell"))
              .groupBy("year", "cell.name", "cell.number", "cell.text").agg(F.count("*").alias("n")).checkpoint())

    filled = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("year", "name").agg(F.sum("n").alias("rows"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"))
    before = totals.select((F.col("year") + 1).alias("year"), "name", F.col("rows").alias("rows_before"),
                           F.col("filled").alias("filled_before"))
    years = totals.join(before, ["year", "name"])

    none = F.lit(0).cast("long")
    use = lambda year, here, before: F.struct(year.alias("year"), here.alias("here"), before.alias("before"))
    both = counts.where(filled).withColumn("of", F.explode(F.array(
        use(F.col("year"), F.col("n"), none), use(F.col("year") + 1, none, F.col("n")))))
    steps = both.groupBy("name", "of.year", "number", "text").agg(F.sum("of.here").alias("here"), F.sum("of.before").alias("before"))
    share = lambda here, before: F.abs(F.try_divide(here, F.col("filled")) - F.try_divide(before, F.col("filled_before")))

    moved = (steps.where("text IS NOT NULL").join(years, ["year", "name"]).groupBy("year", "name")
             .agg((F.sum(share(F.col("here"), F.col("before"))) / 2).alias("distance")))

    ranges = (steps.where("number IS NOT NULL").repartitionByRange("name", "year", "number")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy("name", "year").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("name", "year", "part").agg(F.sum("here").alias("h"), F.sum("before").alias("b")).select(
        "name", "year", "part", F.coalesce(F.sum("h").over(earlier), F.lit(0)).alias("start"),
        F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("start_before"))
    below = Window.partitionBy("name", "year", "part").orderBy("number")
    sums = ranges.select("name", "year", "part", F.sum("here").over(below).alias("here"), F.sum("before").over(below).alias("before"))
    apart = (sums.join(starts, ["name", "year", "part"]).join(years, ["year", "name"]).groupBy("year", "name")
             .agg(F.max(share(F.col("start") + F.col("here"), F.col("start_before") + F.col("before"))).alias("distance")))

    nulls = lambda filled, rows: 1 - F.col(filled) / F.col(rows)
    return years.join(moved.union(apart), ["year", "name"], "left").select(
        F.col("year").alias("batch_year"), F.col("name").alias("column_name"),
        (nulls("filled", "rows") - nulls("filled_before", "rows_before")).alias("null_change"), "distance")


def yearly_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the delay reports against the year before, to notice a source whose values changed."""
    shared_dir(spark)
    flights = read_table(spark, tables_dir, "flights")
    return value_drift(flights.withColumn("flight_year", F.year("FL_DATE")), "flight_year", NUMBERS, TEXTS)
