"""Exact medians of many groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakezones.session import shared_dir


def grouped_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median): the least value with at least half of its group's values at or below it.

    Equal values are counted first, within each map task too.  The counts are cut into ranges
    of (group, value), and only the range in which a group's median lies is looked into, so
    no task needs all values of a group.  Null values are left out; a null group is a group.
    """
    shared_dir(rows.sparkSession)
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).alias("v")).agg(F.count("*").alias("n"))
    ranges = counts.repartitionByRange("g", "v").withColumn("part", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("g").orderBy("part")
    sums = (ranges.groupBy("g", "part").agg(F.sum("n").alias("n"))
            .withColumn("end", F.sum("n").over(so_far)).withColumn("total", F.sum("n").over(Window.partitionBy("g"))))
    holding = sums.where("2 * end >= total AND 2 * (end - n) < total").select(
        F.col("g").alias("_g"), F.col("part").alias("_part"), (F.col("end") - F.col("n")).alias("start"), "total")
    inside = ranges.join(holding, F.col("g").eqNullSafe(F.col("_g")) & (F.col("part") == F.col("_part")))
    reached = F.col("start") + F.sum("n").over(Window.partitionBy("g").orderBy("v"))
    return (inside.withColumn("reached", reached).where("2 * reached >= total")
            .groupBy(F.col("g").alias(group)).agg(F.min("v").alias("median")))
