"""Loading landed delay files as they arrive: a file stream and a scheduled incremental load.

Both write silver partitioned by batch year and by a key of the landed file,
replacing only the partitions of the files they load (dynamic overwrite).  A
replayed micro-batch or a repeated run therefore rewrites the same partitions
instead of adding rows: loading is idempotent per file, which is what makes a
stop at any point safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakezones import storage
from lakezones.functions.rawtext import batch_year
from lakezones.plans.raw_ingest import bad_rows, good_rows, parsed_once
from lakezones.sinks.files import replace_partitions
from lakezones.sources.rawfiles import number_lines, read_landed_lines

PARTITIONS = ["batch_year", "file_key"]


def _file_key(file_name: str | F.Column) -> F.Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring(F.sha1(c), 1, 16)


def _keyed(df: DataFrame) -> DataFrame:
    return (df.withColumn("batch_year", batch_year("file_name"))
            .withColumn("file_key", _file_key("file_name")))


def write_loaded_lines(lines: DataFrame, silver_path: str, quarantine_path: str,
                       on_step: Callable[[str], None] | None = None) -> None:
    """Parse landed lines; silver and quarantine then hold only the present content of
    their files, also of files that have no good or no bad lines any more."""
    with parsed_once(lines) as parsed:
        files = [f"batch_year=*/file_key={key}" for (key,) in
                 parsed.select(_file_key("file_name")).distinct().collect()]
        for frame, path, step in ((good_rows(parsed), silver_path, "silver_written"),
                                  (bad_rows(parsed), quarantine_path, "quarantine_written")):
            replace_partitions(_keyed(frame), path, PARTITIONS, files)
            if on_step:
                on_step(step)


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """Loaded rows without the partition columns the loader adds."""
    return spark.read.parquet(path).drop(*PARTITIONS)


def loaded_counts(spark: SparkSession, silver_path: str, quarantine_path: str) -> DataFrame:
    """Per landed file: its rows in silver (n_loaded) and in quarantine (n_rejected)."""
    files = spark.read.schema("file_name string")
    loaded = files.parquet(silver_path).select("file_name", F.lit(1).alias("_good"))
    rejected = files.parquet(quarantine_path).select("file_name", F.lit(0).alias("_good"))
    return loaded.union(rejected).groupBy("file_name").agg(
        F.sum("_good").alias("n_loaded"), F.sum(1 - F.col("_good")).alias("n_rejected"))


def stream_landed_files(spark: SparkSession, raw_root: str, silver_path: str,
                        quarantine_path: str, checkpoint: str, files_per_batch: int = 1,
                        on_step: Callable[[str], None] | None = None) -> StreamingQuery:
    """Start a stream that loads each new file under ``raw_root`` into silver.

    Progress (which files were seen, which batches committed) is kept in
    ``checkpoint``; a restart resumes from it and replays at most the last,
    uncommitted batch, whose writes are idempotent.  Run it continuously, or
    with ``availableNow`` as here, to drain what has landed and stop.
    """
    text = (spark.readStream.format("text").option("lineSep", "\n")
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", str(files_per_batch))
            .load(raw_root).select("value", "_metadata"))

    def load(batch: DataFrame, batch_id: int) -> None:
        write_loaded_lines(number_lines(batch, raw_root), silver_path, quarantine_path, on_step)

    return (text.writeStream.foreachBatch(load)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# ---------------------------------------------------------------- scheduled batch loads

LEDGER_SCHEMA = "path string, size long, modified long, loaded_at timestamp"


def loaded_files(spark: SparkSession, ledger_path: str) -> set[tuple[str, int, int]]:
    if not storage.exists(spark, ledger_path):
        return set()
    return {(r[0], r[1], r[2]) for r in
            spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).select(
                "path", "size", "modified").collect()}


def load_new_files(spark: SparkSession, raw_root: str, silver_path: str, quarantine_path: str,
                   ledger_path: str,
                   on_step: Callable[[str], None] | None = None) -> list[str]:
    """Load the files under ``raw_root`` that the ledger does not list; return them.

    The ledger (one row per loaded file, with size and modification time) is
    appended only after silver and quarantine are written.  A run stopped
    before that reloads the same files next time into the same partitions, so
    nothing doubles; a run with nothing new changes nothing.  The listing is of
    file metadata only; the ledger holds a row per landed file.
    """
    listed = storage.list_files(spark, raw_root)
    done = loaded_files(spark, ledger_path)
    new = [f for f in listed if f not in done]
    if not new:
        return []
    lines = read_landed_lines(spark, raw_root, [p for p, _, _ in new])
    write_loaded_lines(lines, silver_path, quarantine_path, on_step)
    now = dt.datetime.now(dt.timezone.utc)
    (spark.createDataFrame([(p, s, m, now) for p, s, m in new], LEDGER_SCHEMA)
     .coalesce(1).write.mode("append").parquet(ledger_path))
    return [p for p, _, _ in new]
