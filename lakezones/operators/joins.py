"""Join helpers: size-checked broadcasts and validity-period (as-of) joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Reference lists above this many rows are joined with a shuffle instead.
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count is one scan of a small reference table.  Above the bound the join
    falls back to a shuffle join, where AQE may still pick a broadcast at runtime
    or split skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def validity_segments(ranges: DataFrame, key: str, valid_from: str, valid_to: str,
                      value: str) -> DataFrame:
    """Cut overlapping validity periods into disjoint segments with one winner each.

    ``ranges`` has rows (key, valid_from, valid_to, value), valid_to inclusive and
    null while open.  Where periods of one key overlap, the row with the latest
    valid_from wins.  The result has (key, seg_start, seg_end, value) with
    seg_end exclusive (null = open) and at most one segment covering any date, so
    a join against it needs no dedup afterwards.  Runs on the small reference
    table only.
    """
    r = ranges.select(F.col(key).alias("_k"), F.col(valid_from).alias("_vf"),
                      F.col(valid_to).alias("_vt"), F.col(value).alias("_v"))
    bounds = (r.select("_k", F.col("_vf").alias("seg_start"))
              .union(r.where(F.col("_vt").isNotNull())
                     .select("_k", F.date_add("_vt", 1).alias("seg_start")))
              .distinct())
    segs = bounds.withColumn(
        "seg_end", F.lead("seg_start").over(Window.partitionBy("_k").orderBy("seg_start")))
    covering = segs.join(r, "_k").where(
        (F.col("_vf") <= F.col("seg_start"))
        & (F.col("_vt").isNull() | (F.col("_vt") >= F.col("seg_start"))))
    return (covering.groupBy("_k", "seg_start", "seg_end")
            .agg(F.max_by("_v", "_vf").alias(value))
            .withColumnRenamed("_k", key))


def asof_lookup(facts: DataFrame, fact_key: str, fact_date: str, segments: DataFrame,
                seg_key: str, value: str, how: str = "left") -> DataFrame:
    """Attach ``value`` of the segment whose key equals ``fact_key`` and that covers ``fact_date``.

    ``segments`` comes from :func:`validity_segments`.  It is broadcast when small
    (checked), so the large side keeps its partitioning and is not shuffled.
    """
    seg = checked_broadcast(segments.select(
        F.col(seg_key).alias("_sk"), "seg_start", "seg_end", F.col(value).alias("_sv")))
    cond = ((F.col(fact_key) == F.col("_sk"))
            & (F.col(fact_date) >= F.col("seg_start"))
            & (F.col("seg_end").isNull() | (F.col(fact_date) < F.col("seg_end"))))
    return (facts.join(seg, cond, how)
            .drop("_sk", "seg_start", "seg_end")
            .withColumnRenamed("_sv", value))
