"""Landed text files as numbered lines.

Spark reads large files in splits, so the lines of one file come from several tasks.
Lines are numbered within their split, and the lines of the splits before it are added.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.operators.joins import checked_broadcast
from lakezones.session import shared_dir


def number_lines(text: DataFrame, root: str) -> DataFrame:
    """From a text scan (column ``value``, a row per line) of files under ``root``:
    (file_name relative to ``root``, line_no, line).

    The scan is checkpointed, because two scans may cut a file at different places.  A
    final line end starts no extra line, and a byte-order mark at a file's start is left out.
    """
    shared_dir(text.sparkSession)
    scanned = text.select(F.col("_metadata.file_path").alias("path"),
                          F.col("_metadata.file_block_start").alias("start"),
                          F.monotonically_increasing_id().alias("place"),
                          F.col("value").alias("line")).checkpoint()
    splits = scanned.groupBy("path", "start").agg(F.count(F.lit(1)).alias("n"),
                                                  F.min("place").alias("first"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "start", (F.coalesce(F.sum("n").over(before), F.lit(0))
                                              - F.col("first") + 1).alias("shift")).checkpoint()
    folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root.rstrip("/")) + "/"
    name = F.regexp_replace("path", "^.*?" + _quote_regex(folder), "")
    return (scanned.join(checked_broadcast(offsets), ["path", "start"])
            .select(name.alias("file_name"), (F.col("place") + F.col("shift")).alias("line_no"),
                    "line"))


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def read_landed_lines(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Numbered lines of the files under ``root`` (or only ``paths``, given in full)."""
    if paths is not None and not paths:
        return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    text = spark.read.option("recursiveFileLookup", "true").text(paths or root, lineSep="\n")
    return number_lines(text, root)
