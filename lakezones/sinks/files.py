"""Zone writers.

Every writer can report the rows it wrote through an :class:`Observation`
attached to the written plan, so counting never reads the output again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakezones import storage
from lakezones.operators.joins import checked_broadcast
from lakezones.session import shared_dir

ROWS = "rows_written"


class Counted:
    """Attach a row counter to a plan; ``rows`` is read after the action ran."""

    def __init__(self, df: DataFrame, name: str = "written"):
        self._obs = Observation(name)
        self.df = df.observe(self._obs, F.count(F.lit(1)).alias(ROWS))

    @property
    def rows(self) -> int:
        return int(self._obs.get[ROWS])


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists",
              **options: str) -> int:
    """A folder of CSV part files; by default fails when the folder exists, changing nothing.

    With the writer's defaults strings lose leading and trailing white space and
    timestamps are cut to milliseconds; see ``sources.csv.FAITHFUL_CSV``.
    """
    counted = Counted(df)
    w = counted.df.write.mode(mode).option("header", str(header).lower())
    for k, v in options.items():
        w = w.option(k, v)
    w.csv(path)
    return counted.rows


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """An unpartitioned Parquet dataset; ``overwrite`` replaces it whole."""
    counted = Counted(df)
    counted.df.write.mode(mode).parquet(path)
    return counted.rows


def spread_partitions(df: DataFrame, keys: list[str], rows_per_file: int) -> DataFrame:
    """Shuffle rows so that each key value's rows sit in about ceil(n / rows_per_file)
    groups, each written as one file.

    Rows are counted per key value in one aggregation over the key columns, and joined
    back, so any number of key values will do.  The counts are checkpointed: where they are
    few they are broadcast, so that no task has to hold all rows of one key value.  Rows are
    dealt to the groups by their place in the input, so copies of one row spread like any
    other rows.  The number of tasks follows the number of groups.
    """
    shared_dir(df.sparkSession)
    cols = df.columns
    counts = df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_groups"))
    counts = counts.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)], "_groups").checkpoint()
    tasks = counts.agg(F.coalesce(F.sum("_groups"), F.lit(1))).first()[0]
    placed = df.withColumn("_place", F.monotonically_increasing_id())
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond &= placed[k].eqNullSafe(counts[f"_k_{i}"])
    dealt = placed.join(checked_broadcast(counts), cond).withColumn("_group", F.pmod("_place", "_groups"))
    return dealt.repartition(int(tasks), *[F.col(k) for k in keys], F.col("_group")).select(*cols)


def write_partitioned(df: DataFrame, path: str, keys: list[str], dynamic: bool = False,
                      rows_per_file: int | None = None, max_rows_per_file: int | None = None) -> int:
    """Parquet partitioned by ``keys``, one folder per key value.

    Static overwrite (the default) replaces every partition, including those
    absent from ``df``; dynamic overwrite replaces only the partitions ``df``
    holds.  Rows are gathered by key, and Spark cuts keys of much data into tasks of
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so file sizes follow bytes.
    ``rows_per_file`` asks for files of about so many rows instead, by
    :func:`spread_partitions`; ``max_rows_per_file`` is a limit for every file.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"partition keys {missing} are not columns of the input")
    if len(keys) >= len(df.columns):
        raise ValueError("at least one column must remain outside the partition keys")
    out = spread_partitions(df, keys, rows_per_file) if rows_per_file else df.hint("rebalance", *keys)
    counted = Counted(out)
    (counted.df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .option("maxRecordsPerFile", str(max_rows_per_file or 0))
     .partitionBy(*keys).parquet(path))
    return counted.rows


def replace_partitions(df: DataFrame, path: str, keys: list[str], folders: list[str]) -> int:
    """Replace all partitions that match ``folders`` by the rows of ``df``.

    ``folders`` are patterns of partition folders, such as ``ORIGIN=*/batch_year=2017``.
    Dynamic overwrite keeps the partitions that get no rows; files that outlive the write
    show which they are, and their folders are set aside.  A stopped call can be repeated.
    """
    spark = df.sparkSession
    before = storage.files_matching(spark, path, folders)
    rows = write_partitioned(df, path, keys, dynamic=True)
    outlived = before & storage.files_matching(spark, path, folders)
    storage.set_aside(spark, path, {posixpath.dirname(f) for f in outlived})
    return rows
