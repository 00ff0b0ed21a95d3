"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakezones.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder in the shared folder; nothing exists there yet."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


class Scratch:
    """Tables that one operator writes to cut lineage and deletes when it is done.

    A written table survives the loss of executors, and Spark knows its size, so
    joins with it are planned well.  ``result`` writes the one table that outlives
    the operator.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = new_folder(spark, name)
        self.count = 0

    def table(self, frame: DataFrame) -> DataFrame:
        """Write a frame and read it back."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def result(self, frame: DataFrame) -> DataFrame:
        path = new_folder(self.spark, "result")
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
