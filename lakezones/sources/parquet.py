"""Parquet reads: plain, partitioned (from the root) and a single partition.

Partition values are read back as the given schema's types: without a schema
Spark infers them again from folder names, turning '007' into the integer 7.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakezones import storage


def read_parquet(spark: SparkSession, path: str | list[str],
                 schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def partitioned_schema(data_schema: StructType, keys: list[str],
                       key_types: dict | None = None) -> StructType:
    """The schema of a partitioned dataset read from its root: data columns, then keys
    (string unless ``key_types`` says otherwise)."""
    key_types = key_types or {}
    data = [f for f in data_schema.fields if f.name not in keys]
    part = [StructField(k, key_types.get(k, StringType()), True) for k in keys]
    return StructType(data + part)


def read_partitioned(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every partition under ``root``; key columns come last with ``schema``'s types."""
    return spark.read.schema(schema).parquet(root)


# Characters a partition folder name writes as %XX: the control characters
# 0x01-0x1F and 0x7F, and  " # % ' * / : = ? \ { [ ] ^
ESCAPED_IN_FOLDER_NAMES = set(chr(c) for c in range(0x01, 0x20)) | set("\"#%'*/:=?\\\x7f{[]^")
# The folder of a null (or empty) partition value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(key: str, value: str | None) -> str:
    """The ``key=value`` folder name a partitioned write gives ``value``."""
    if value is None or value == "":
        return f"{key}={DEFAULT_PARTITION}"
    escaped = "".join(f"%{ord(ch):02X}" if ch in ESCAPED_IN_FOLDER_NAMES else ch for ch in value)
    return f"{key}={escaped}"


def read_partition(spark: SparkSession, root: str, values: dict[str, str | None],
                   schema: StructType, keep_keys: bool = False,
                   must_exist: bool = False) -> DataFrame:
    """One partition by its key values, reading only that partition's folder.

    The folder path is built the way the writer names it (escaping included) and
    read with ``basePath`` set to the root, so neither the other partitions'
    folders nor their files are listed or scanned; a value with no folder gives
    no rows, or an error with ``must_exist``.  ``values`` names the outermost partition
    keys in folder order; other keys are an error.  Key columns are dropped unless
    ``keep_keys``.  The equality filter is kept, so the plan
    also prunes if a caller widens the path.
    """
    leaf = root.rstrip("/") + "/" + "/".join(partition_folder(k, v) for k, v in values.items())
    conds = [F.col(k).isNull() if v is None or v == "" else F.col(k) == F.lit(v)
             for k, v in values.items()]
    if storage.exists(spark, leaf):
        df = spark.read.schema(schema).option("basePath", root).parquet(leaf)
    elif must_exist:
        raise FileNotFoundError(f"no partition {leaf}")
    elif not storage.files_matching(spark, root, ["/".join(f"{k}=*" for k in values)]):
        raise ValueError(f"{root} is not partitioned by {list(values)} outermost")
    else:
        df = spark.createDataFrame([], schema)
    out = df.where(reduce(lambda a, b: a & b, conds))
    return out if keep_keys else out.drop(*values.keys())
