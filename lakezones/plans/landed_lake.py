"""The scheduled load: newly landed raw files through silver to gold, each file once.

Every run is a load with an id of its own, which is the innermost partition of silver,
quarantine and gold.  One small record, written last, makes the load count in all of them at
once.  Readers see only recorded loads, so a run that stops anywhere before that, also between
silver and gold, leaves nothing to see and nothing to undo: the next run takes its files again
under another id.  No file of an earlier load is read, moved or written again.

One run at a time may load a dataset.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakezones import storage
from lakezones.plans.raw_ingest import bad_rows, good_rows, line_counts, parsed_once
from lakezones.schema import FLIGHT_FIELDS, struct
from lakezones.sinks.files import write_partitioned
from lakezones.sources.parquet import partitioned_schema, read_partitioned
from lakezones.sources.rawfiles import read_landed_lines
from lakezones.storage import Lake

LOAD = "load_id"
KEY = "ORIGIN"
ROWS_SCHEMA = struct([*FLIGHT_FIELDS, ("file_name", "string"), ("line_no", "bigint")])
FILES_SCHEMA = struct([("path", "string"), ("size", "bigint"), ("modified", "bigint")])
COUNTS_SCHEMA = struct([("file_name", "string"), ("n_read", "bigint"), ("n_loaded", "bigint"), ("n_rejected", "bigint")])
REJECTED_SCHEMA = struct([("file_name", "string"), ("line_no", "bigint"), ("line", "string"), ("reason", "string")])
RECORD_SCHEMA = ("run int, n_files bigint, n_read bigint, n_loaded bigint, n_rejected bigint, "
                 "started_at timestamp, ended_at timestamp")


def _records(lake: Lake, dataset: str) -> str:
    return lake.state(f"loads/{dataset}/done")


def finished_loads(spark: SparkSession, lake: Lake, dataset: str) -> list[str]:
    """Ids of the loads that count, in turn."""
    return sorted(name.removesuffix(".json") for name in storage.names(spark, _records(lake, dataset))
                  if name.endswith(".json") and not name.startswith("."))


def _read(spark: SparkSession, path: str, data: T.StructType, keys: list[str], loads: list[str]) -> DataFrame:
    """The rows of some loads; other loads' folders are pruned."""
    schema = partitioned_schema(data, keys)
    if not loads or not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_partitioned(spark, path, schema).where(F.col(LOAD).isin(loads))


def read_silver(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    """Typed rows of all finished loads, with their file, line and ``load_id``."""
    return _read(spark, lake.silver(dataset), ROWS_SCHEMA, [LOAD], finished_loads(spark, lake, dataset))


def read_quarantine(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    """Lines that could not be loaded, with the reason."""
    return _read(spark, lake.state(f"quarantine/{dataset}"), REJECTED_SCHEMA, [LOAD],
                 finished_loads(spark, lake, dataset))


def read_gold(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    """Gold of all finished loads, partitioned by ORIGIN and then by load."""
    return _read(spark, lake.gold(dataset), ROWS_SCHEMA, [KEY, LOAD], finished_loads(spark, lake, dataset))


def load_audit(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    """One row per run: files and lines read, lines loaded and rejected, start and end."""
    if not finished_loads(spark, lake, dataset):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).json(_records(lake, dataset))


def _new_files(spark: SparkSession, raw_root: str, ledger: str, loads: list[str]) -> list[tuple[str, int, int]]:
    """Landed files that no finished load has taken; a file that changed since is new."""
    listed = storage.list_files(spark, raw_root)
    if not listed:
        return []
    known = _read(spark, ledger, FILES_SCHEMA, [LOAD], loads)
    return sorted(map(tuple, spark.createDataFrame(listed, FILES_SCHEMA).join(
        known, FILES_SCHEMA.names, "left_anti").collect()))


def run_load(spark: SparkSession, raw_root: str, lake: Lake, dataset: str,
             on_step: Callable[[str], None] | None = None) -> str:
    """Take the files under ``raw_root`` that no earlier run has loaded to silver and gold; return the load's id.

    A run that finds nothing new is recorded too.  ``on_step`` is called after each output.
    """
    started = dt.datetime.now(dt.timezone.utc)
    earlier = finished_loads(spark, lake, dataset)
    load = f"{len(earlier) + 1:06d}-{uuid.uuid4().hex[:12]}"
    ledger, silver = lake.state(f"loads/{dataset}/files"), lake.silver(dataset)
    storage.guard_overlap(spark, [raw_root], silver)
    storage.guard_overlap(spark, [raw_root, silver], lake.gold(dataset))

    def write(frame: DataFrame, path: str, keys: list[str], step: str) -> None:
        write_partitioned(frame.withColumn(LOAD, F.lit(load)), path, keys, dynamic=True)
        if on_step:
            on_step(step)

    new = _new_files(spark, raw_root, ledger, earlier)
    totals = dict.fromkeys(("n_read", "n_loaded", "n_rejected"), 0)
    if new:
        with parsed_once(read_landed_lines(spark, raw_root, [path for path, _, _ in new])) as parsed:
            write(good_rows(parsed), silver, [LOAD], "silver_written")
            write(bad_rows(parsed), lake.state(f"quarantine/{dataset}"), [LOAD], "quarantine_written")
            counts = lake.state(f"loads/{dataset}/lines")
            write(line_counts(parsed), counts, [LOAD], "counted")
        write(_read(spark, silver, ROWS_SCHEMA, [LOAD], [load]), lake.gold(dataset), [KEY, LOAD], "gold_written")
        write(spark.createDataFrame(new, FILES_SCHEMA), ledger, [LOAD], "files_listed")
        sums = _read(spark, counts, COUNTS_SCHEMA, [LOAD], [load]).agg(*[F.sum(c).alias(c) for c in totals]).first()
        totals = {c: sums[c] or 0 for c in totals}
    ended = dt.datetime.now(dt.timezone.utc)
    storage.write_text(spark, f"{_records(lake, dataset)}/{load}.json", json.dumps(
        {"run": len(earlier) + 1, "n_files": len(new), **totals,
         "started_at": started.isoformat(), "ended_at": ended.isoformat()}))
    return load


def gold_after_each_run(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    """(run, origin, n_rows, n_new, total_arr_delay): every origin in gold as each run left it.

    Loads never change each other's rows, so gold is summed up once per origin and load, and
    each sum counts for its own run and all later ones.
    """
    runs = len(finished_loads(spark, lake, dataset))
    per_load = read_gold(spark, lake, dataset).groupBy(
        F.col(KEY).alias("origin"), F.substring_index(LOAD, "-", 1).cast("int").alias("loaded")).agg(
        F.count("*").alias("n"), F.sum("ARR_DELAY").alias("delay"))
    return (per_load.withColumn("run", F.explode(F.sequence("loaded", F.lit(runs))))
            .groupBy("run", "origin").agg(
                F.sum("n").alias("n_rows"), F.sum(F.when(F.col("loaded") == F.col("run"), F.col("n")).otherwise(0)).alias("n_new"),
                F.sum("delay").alias("total_arr_delay")))
