"""Zone-to-zone loads: land, raw to silver, silver to gold, refresh, audit, merges.

Every load guards against overlapping source and destination before writing,
counts the rows it writes through an observation on the written plan (no second
read), and returns a :class:`StageResult` for the audit.  A refresh records each
finished stage in a marker file and publishes gold as a complete version, so a
stopped refresh can be started again with the same arguments.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakezones import storage, versions
from lakezones.functions.stats import count_if
from lakezones.functions.times import as_wall_clock
from lakezones.operators.current import (KEYS, few_keys, flag_by_key, keys_reported_again,
                                         latest_distinct_reports, report_history)
from lakezones.schema import FLIGHT_NAMES, FLIGHTS_SCHEMA
from lakezones.sinks.files import (replace_partitions, write_csv, write_parquet,
                                   write_partitioned)
from lakezones.sources.csv import read_csv
from lakezones.sources.parquet import partition_folder, partitioned_schema, read_parquet, read_partitioned
from lakezones.storage import Lake, guard_overlap

AUDIT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.LongType()),
])


@dataclass
class StageResult:
    """What one load did: rows written, clock times and the schema it read."""

    stage: str
    rows_written: int
    started_at: dt.datetime
    ended_at: dt.datetime
    schema: T.StructType | None = field(default=None, repr=False)
    skipped: bool = False

    @property
    def elapsed_ms(self) -> int:
        return int((self.ended_at - self.started_at) / dt.timedelta(milliseconds=1))

    def to_json(self) -> str:
        return json.dumps({"stage": self.stage, "rows_written": self.rows_written,
                           "started_at": self.started_at.isoformat(),
                           "ended_at": self.ended_at.isoformat(),
                           "schema": self.schema.json() if self.schema else None})

    @staticmethod
    def from_json(text: str) -> StageResult:
        d = json.loads(text)
        schema = T.StructType.fromJson(json.loads(d["schema"])) if d.get("schema") else None
        return StageResult(d["stage"], int(d["rows_written"]),
                           dt.datetime.fromisoformat(d["started_at"]),
                           dt.datetime.fromisoformat(d["ended_at"]), schema, skipped=True)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def audit_frame(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    """One audit row per stage; credentials never appear in it."""
    rows = [(r.stage, r.rows_written, r.started_at, r.ended_at, r.elapsed_ms) for r in results]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def schema_report(schema: T.StructType, spark: SparkSession) -> DataFrame:
    """Each column's 1-based position, name, type and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean")


# ---------------------------------------------------------------- single loads

def land_to_raw(spark: SparkSession, local_csv: str, raw_path: str) -> StageResult:
    """Read a CSV with a header (types inferred) and land it as headerless CSV.

    Fails, changing nothing, when ``raw_path`` already exists.
    """
    started = _now()
    guard_overlap(spark, [local_csv], raw_path)
    df = read_csv(spark, local_csv, header=True, infer=True, ignoreLeadingWhiteSpace="false",
                  ignoreTrailingWhiteSpace="false")
    rows = write_csv(df, raw_path, header=False, mode="errorifexists")
    return StageResult("land_to_raw", rows, started, _now(), df.schema)


def raw_to_silver(spark: SparkSession, raw_path: str, silver_path: str,
                  schema: T.StructType | None = None, header: bool = True,
                  infer: bool = True, time_zone: str = "UTC") -> StageResult:
    """Convert a raw CSV batch to Parquet, replacing the silver batch.

    With a header and no schema, names come from the header and types are
    inferred from every value (one extra pass); give ``schema`` to skip it.
    ``header=False, infer=False`` keeps positional text columns.  Timestamps
    written without an offset are read as times in ``time_zone`` (UTC by
    default), whatever the session's zone, so no local clock change shifts them.
    """
    started = _now()
    guard_overlap(spark, [raw_path], silver_path)
    df = read_csv(spark, raw_path, header=header, infer=infer and schema is None, schema=schema,
                  timeZone=time_zone)
    rows = write_parquet(df, silver_path, mode="overwrite")
    return StageResult("raw_to_silver", rows, started, _now(), df.schema)


def silver_to_gold(spark: SparkSession, silver_path: str, gold_path: str, key: str = "ORIGIN",
                   rows_per_file: int | None = None) -> StageResult:
    """Publish a silver dataset to gold partitioned by ``key``, replacing every gold partition.

    Gold that is published in versions gets a new one; other gold is overwritten in place.
    """
    started = _now()
    guard_overlap(spark, [silver_path], gold_path)
    df = read_parquet(spark, silver_path)
    if versions.published(spark, gold_path):
        _, rows = versions.publish(df, gold_path, [key], rows_per_file=rows_per_file)
    else:
        rows = write_partitioned(df, gold_path, [key], dynamic=False, rows_per_file=rows_per_file)
    return StageResult("silver_to_gold", rows, started, _now(), df.schema)


def read_gold(spark: SparkSession, gold_path: str, data_schema: T.StructType,
              keys: list[str]) -> DataFrame:
    """Gold read from its root, key columns last and read back as strings.

    Where gold is published in versions, this is the version current now.
    """
    return read_partitioned(spark, versions.current_path(spark, gold_path), partitioned_schema(data_schema, keys))


# ---------------------------------------------------------------- refresh

def _signature(spark: SparkSession, path: str) -> str:
    files = storage.list_files(spark, path)
    return hashlib.sha256(json.dumps(files).encode()).hexdigest()


def refresh(spark: SparkSession, lake: Lake, dataset: str, batch: str | int,
            key: str = "ORIGIN", raw_schema: T.StructType | None = None,
            on_stage: Callable[[str], None] | None = None) -> list[StageResult]:
    """Take one batch from raw to silver to gold.

    A finished silver stage leaves a marker with the files it read and wrote; that of gold
    has the silver files, the key and the version it published (see :mod:`lakezones.versions`).
    A stage is skipped only if its marker matches what is in place, so gold that anything else
    has written or published since is replaced.  Other stages are redone whole, so every output
    is complete exactly once.  Audit rows are appended to the lake's audit table as stages finish.
    """
    run_id = uuid.uuid4().hex
    raw, silver = lake.raw(dataset, batch), lake.silver(dataset, batch)
    marks = lake.state(f"refresh/{dataset}/{batch}")
    results: list[StageResult] = []

    raw_sig = _signature(spark, raw)
    s_mark = f"{marks}/raw_to_silver.json"
    prior = storage.read_text(spark, s_mark)
    mark = json.loads(prior) if prior else {}
    if mark.get("input") == raw_sig and mark.get("output") == _signature(spark, silver):
        s_res = StageResult.from_json(json.loads(prior)["result"])
    else:
        s_res = raw_to_silver(spark, raw, silver, schema=raw_schema)
        storage.write_text(spark, s_mark, json.dumps({"input": raw_sig,
                                                      "output": _signature(spark, silver),
                                                      "result": s_res.to_json()}))
        _append_audit(spark, lake, dataset, batch, run_id, s_res)
    results.append(s_res)
    if on_stage:
        on_stage("silver_written")

    gold = lake.gold(dataset)
    held = {"batch": str(batch), "key": key, "input": _signature(spark, silver)}
    g_mark = lake.state(f"refresh/{dataset}/gold.json")
    prior = storage.read_text(spark, g_mark)
    mark = json.loads(prior) if prior else {}
    if mark.get("held") == held and mark.get("version") in versions.published(spark, gold)[-1:]:
        g_res = StageResult.from_json(mark["result"])
    else:
        started = _now()
        guard_overlap(spark, [silver], gold)
        df = read_parquet(spark, silver)
        version, rows = versions.publish(df, gold, [key], on_written=on_stage and (lambda _: on_stage("gold_staged")))
        g_res = StageResult("silver_to_gold", rows, started, _now(), df.schema)
        storage.write_text(spark, g_mark, json.dumps({"held": held, "version": version,
                                                      "result": g_res.to_json()}))
        _append_audit(spark, lake, dataset, batch, run_id, g_res)
    results.append(g_res)
    if on_stage:
        on_stage("gold_published")
    return results


def _append_audit(spark: SparkSession, lake: Lake, dataset: str, batch, run_id: str,
                  result: StageResult) -> None:
    (audit_frame(spark, [result])
     .withColumn("dataset", F.lit(dataset)).withColumn("batch", F.lit(str(batch)))
     .withColumn("run_id", F.lit(run_id))
     .coalesce(1).write.mode("append").parquet(lake.state("audit")))


def partition_summary(gold: DataFrame, key: str) -> DataFrame:
    """Rows, cancelled rows and total departure delay per gold partition value."""
    return gold.groupBy(F.col(key).alias("origin")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("CANCELLED") == 1, F.lit(1))).alias("n_cancelled"),
        F.sum("DEP_DELAY").cast("double").alias("total_dep_delay"))


# ---------------------------------------------------------------- gold reports

def partition_files(gold: DataFrame, key: str) -> DataFrame:
    """Rows per data file of each partition (from the scan's file metadata)."""
    return (gold.select(F.col(key).alias("origin"), F.col("_metadata.file_path").alias("_file"))
            .groupBy("origin", "_file").agg(F.count(F.lit(1)).alias("_rows")))


def partition_inventory(gold: DataFrame, key: str) -> DataFrame:
    """Per partition: rows, data files, and the flight date range."""
    per_file = (gold.select(F.col(key).alias("origin"), F.col("_metadata.file_path").alias("_f"),
                            "FL_DATE")
                .groupBy("origin", "_f").agg(F.count(F.lit(1)).alias("_n"),
                                             F.min("FL_DATE").alias("_lo"),
                                             F.max("FL_DATE").alias("_hi")))
    return per_file.groupBy("origin").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
        F.min("_lo").alias("min_fl_date"), F.max("_hi").alias("max_fl_date"))


def file_balance(gold: DataFrame, key: str) -> DataFrame:
    """Per partition: rows, files and the rows of its largest file."""
    return partition_files(gold, key).groupBy("origin").agg(
        F.sum("_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
        F.max("_rows").alias("max_file_rows"))


# ---------------------------------------------------------------- reconciliation

def csv_trimmed(df: DataFrame) -> DataFrame:
    """Rows as a CSV round trip leaves them: strings trimmed of spaces, empty strings null."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            t = F.trim(F.col(f.name))
            out.append(F.when(t != "", t).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def reconcile(expected: DataFrame, zones: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing rows and extra rows of each zone against ``expected`` (multisets).

    All inputs are tagged and unioned, then counted per distinct row in one
    aggregation (nulls compare equal).  Equal rows are brought together by a hash first, in
    tasks of bounded size: counting where the rows are read would keep a table of nearly
    all of them, since a row is there once in each zone.
    """
    cols = expected.columns
    names = list(zones)
    tagged = expected.select(*cols, F.lit(1).alias("_e"),
                             *[F.lit(0).alias(f"_z{i}") for i in range(len(names))])
    for i, name in enumerate(names):
        tagged = tagged.unionByName(zones[name].select(
            *cols, F.lit(0).alias("_e"),
            *[F.lit(1 if j == i else 0).alias(f"_z{j}") for j in range(len(names))]))
    together = tagged.withColumn("_row", F.xxhash64(*cols)).hint("rebalance", "_row")
    per_row = together.groupBy(*cols).agg(
        F.sum("_e").alias("_e"), *[F.sum(f"_z{i}").alias(f"_z{i}") for i in range(len(names))])
    aggs = []
    for i in range(len(names)):
        z = F.col(f"_z{i}")
        aggs += [F.sum(z).alias(f"{i}_rows"),
                 F.sum(F.greatest(F.col("_e") - z, F.lit(0))).alias(f"{i}_missing"),
                 F.sum(F.greatest(z - F.col("_e"), F.lit(0))).alias(f"{i}_extra")]
    wide = per_row.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("zone"),
                              F.coalesce(F.col(f"{i}_rows"), F.lit(0)).cast("long").alias("n_rows"),
                              F.coalesce(F.col(f"{i}_missing"), F.lit(0)).cast("long")
                              .alias("n_missing"),
                              F.coalesce(F.col(f"{i}_extra"), F.lit(0)).cast("long")
                              .alias("n_extra"))
                     for i, n in enumerate(names)])
    return wide.select(F.inline(rows))


def as_flights(df: DataFrame) -> DataFrame:
    """The 29 flights columns in order, cast to their stored types.

    A zone-aware timestamp read from text in UTC becomes the wall-clock time
    it was written as, independent of the session's time zone.
    """
    out = []
    for f in FLIGHTS_SCHEMA.fields:
        c = F.col(f.name)
        if (isinstance(f.dataType, T.TimestampNTZType)
                and isinstance(df.schema[f.name].dataType, T.TimestampType)):
            out.append(as_wall_clock(c).alias(f.name))
        else:
            out.append(c.cast(f.dataType).alias(f.name))
    return df.select(*out)


# ---------------------------------------------------------------- merges

def rewrite_without_repeats(spark: SparkSession, source: str, destination: str) -> StageResult:
    """Write each distinct row of ``source`` once to a new silver version."""
    started = _now()
    guard_overlap(spark, [source], destination)
    df = read_parquet(spark, source)
    rows = write_parquet(df.dropDuplicates(), destination)
    return StageResult("dedup", rows, started, _now(), df.schema)


def drop_repeats(spark: SparkSession, silver_path: str, staging: str, replaced: str) -> StageResult:
    """Replace a silver dataset by its distinct rows; the version with repeats is kept
    at ``replaced``.  A call that stopped between the two moves is finished by the next one
    with the same folders."""
    if storage.exists(spark, replaced) and not storage.exists(spark, silver_path):
        started = _now()
        storage.rename(spark, staging, silver_path)
        df = read_parquet(spark, silver_path)
        return StageResult("dedup", df.count(), started, _now(), df.schema)
    result = rewrite_without_repeats(spark, silver_path, staging)
    storage.rename(spark, silver_path, replaced)
    storage.rename(spark, staging, silver_path)
    return result


FLIGHT_MONTH = "flight_month"
"""Partition column of merged silver: year * 100 + month of FL_DATE."""


def merge_latest(spark: SparkSession, updates: DataFrame, silver_root: str, staging: str) -> StageResult:
    """Merge delay reports into silver partitioned by flight month, keeping per natural key
    only the latest report (exact repeats dropped).

    Only the months the updates touch are read (partition pruning), and only flights that are
    reported again are compared; see :func:`_merge_months`.  Merging is idempotent and independent
    of the order batches arrive in.  A swap that was stopped part way is finished from
    the staged copy by the next merge with the same ``staging``, before it reads silver.
    """
    # A report without a load time is never the latest.
    return _merge_months(spark, updates.where("LOADED_AT IS NOT NULL"), silver_root, staging, FLIGHTS_SCHEMA,
                         latest_distinct_reports)


def merge_history(spark: SparkSession, updates: DataFrame, silver_root: str, staging: str) -> StageResult:
    """Add delay reports to a history that keeps each distinct report with the time it was replaced.

    A late report also cuts short the time of an earlier one that is there already.  Merging is
    staged and resumed as in :func:`merge_latest`; the order of merges changes nothing, nor does
    adding a report again.  See :func:`lakezones.operators.current.report_history`.
    """
    schema = T.StructType([*FLIGHTS_SCHEMA.fields, T.StructField("replaced_at", T.TimestampNTZType())])
    return _merge_months(spark, updates, silver_root, staging, schema, report_history)


def _merge_months(spark: SparkSession, updates: DataFrame, silver_root: str, staging: str,
                  stored: T.StructType, combine: Callable[[DataFrame], DataFrame]) -> StageResult:
    """Combine updates with the rows of the months they touch, and put those months in place.

    Most flights are reported once.  Only rows whose flight has several reports, here or in
    silver, go through ``combine``.  The other rows of a touched month are copied to the staging
    folder without a shuffle.  Then the month is overwritten by its new rows, and the files of
    the copy are moved beside them.
    """
    started = _now()
    guard_overlap(spark, [staging], silver_root)
    schema = partitioned_schema(stored, [FLIGHT_MONTH], {FLIGHT_MONTH: T.IntegerType()})
    month = F.year("FL_DATE") * 100 + F.month("FL_DATE")
    state, arrived, again, before = (f"{staging}/{name}" for name in ("_state", "arrived", "again", "before"))
    unchanged = f"{before}/reported_again=false"

    def known_keys() -> DataFrame:
        return few_keys(spark.read.schema(KEYS).parquet(again))

    def swap_in() -> int:
        rows = 0
        if storage.read_text(spark, state) == "staged":
            reports = flag_by_key(spark.read.schema(FLIGHTS_SCHEMA).parquet(arrived), known_keys(), "reported_again")
            once, several = (reports.where(rows).drop("reported_again") for rows in ("NOT reported_again", "reported_again"))
            if storage.exists(spark, f"{before}/reported_again=true"):
                several = several.unionByName(
                    read_partitioned(spark, f"{before}/reported_again=true", schema).select(*FLIGHT_NAMES))
            merged = combine(several).unionByName(once, allowMissingColumns=True)
            rows = write_partitioned(merged.withColumn(FLIGHT_MONTH, month), silver_root, [FLIGHT_MONTH], dynamic=True)
            storage.write_text(spark, state, "moving")
        for path, _, _ in storage.list_files(spark, unchanged, ".parquet"):
            storage.rename(spark, path, "/".join([silver_root, *path.rsplit("/", 2)[1:]]))
        storage.write_text(spark, state, "merged")
        return rows

    if storage.read_text(spark, state) in ("staged", "moving"):
        swap_in()
    updates.select(*FLIGHT_NAMES).write.mode("overwrite").parquet(arrived)
    reports = spark.read.schema(FLIGHTS_SCHEMA).parquet(arrived)
    months = [m for (m,) in reports.select(month).distinct().collect()]
    folders = set(storage.names(spark, silver_root))
    held = [m for m in months if partition_folder(FLIGHT_MONTH, m and str(m)) in folders]
    kept = 0
    if held:
        existing = read_partitioned(spark, silver_root, schema).where(month_in(F.col(FLIGHT_MONTH), held))
        keys_reported_again(reports, existing, reports.where(month_in(month, held))).write.mode("overwrite").parquet(again)
        copied = Observation("copied")
        (flag_by_key(existing, known_keys(), "reported_again")
         .observe(copied, count_if(~F.col("reported_again")).alias("kept"))
         .write.mode("overwrite").option("compression", "zstd")
         .partitionBy("reported_again", FLIGHT_MONTH).parquet(before))
        kept = copied.get["kept"]
    else:
        keys_reported_again(reports).write.mode("overwrite").parquet(again)
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(before)
    storage.write_text(spark, state, "staged")
    return StageResult("merge", swap_in() + kept, started, _now(), FLIGHTS_SCHEMA)


def month_in(month: F.Column, months: list[int | None]) -> F.Column:
    """Whether ``month`` is one of ``months``, of which one may be null."""
    found = month.isin([m for m in months if m is not None])
    return found | month.isNull() if None in months else found


def publish_year(spark: SparkSession, silver_path: str, gold_root: str, year: int,
                 key: str = "ORIGIN", year_col: str = "batch_year") -> StageResult:
    """Publish one yearly silver batch to gold, partitioned by ``key`` and then ``year_col``.

    That year's rows are replaced under every key value, also where the batch has none now;
    other years stay as they are.  All years of one key value are one partition of gold.
    """
    started = _now()
    guard_overlap(spark, [silver_path], gold_root)
    df = read_parquet(spark, silver_path)
    rows = replace_partitions(df.withColumn(year_col, F.lit(year)), gold_root, [key, year_col],
                              [f"{key}=*/{year_col}={year}"])
    return StageResult("silver_to_gold", rows, started, _now(), df.schema)


@dataclass
class PartitionProfile:
    """Statistics of one gold partition, its sampled size estimate and a preview."""

    stats: DataFrame
    approx_rows: int
    std_error: float
    preview: list = field(repr=False, default_factory=list)


def profile_partition(spark: SparkSession, gold_path: str, values: dict[str, str | None],
                      data_schema: T.StructType, columns: list[str] | None = None,
                      fraction: float = 0.01, preview_rows: int = 20) -> PartitionProfile:
    """Profile one gold partition, reading only its folder.

    The size estimate (rows kept by a Bernoulli sample, scaled up) and the
    preview (up to ``preview_rows`` rows, in no set order) run now; the
    per-column statistics are returned as a plan.
    """
    from lakezones.operators import profile, sampling
    from lakezones.sources.parquet import read_partition

    part = read_partition(spark, gold_path, values,
                          partitioned_schema(data_schema, list(values)))
    est = sampling.approx_count(part, fraction).collect()[0]
    preview = part.limit(preview_rows).collect()
    stats = profile.describe_numeric(part, columns)
    return PartitionProfile(stats, int(est["approx_rows"]), float(est["std_error"]), preview)


def compact_gold(spark: SparkSession, lake: Lake, dataset: str, data_schema: T.StructType,
                 key: str = "ORIGIN", rows_per_file: int = 200_000) -> DataFrame:
    """Rewrite gold so every partition holds files near ``rows_per_file`` rows.

    Small files (left by many small loads, or by writers that did not shuffle)
    are merged; oversized partitions are cut.  The new layout is published as a
    version, like a refresh, so readers never see a half-compacted gold.  Returns, per
    partition, its rows and its files before and after.
    """
    gold = lake.gold(dataset)
    before = file_balance(read_gold(spark, gold, data_schema, [key]), key)
    versions.publish(read_gold(spark, gold, data_schema, [key]), gold, [key], rows_per_file=rows_per_file)
    after = (file_balance(read_gold(spark, gold, data_schema, [key]), key)
             .select(F.col("origin").alias("_o"), F.col("n_files").alias("files_after")))
    return (before.withColumnRenamed("n_files", "files_before")
            .join(after, F.col("origin").eqNullSafe(F.col("_o")), "full")
            .select(F.coalesce("origin", "_o").alias("origin"), "n_rows", "files_before",
                    "files_after"))
