"""Columns of vectors: which can be compared, and how tasks see them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vector: Column) -> Column:
    """Whether a vector is neither null nor all zero and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def in_blocks(frame: DataFrame, keys: list[str], columns: list[str], name: str, rows: int) -> DataFrame:
    """(keys, name): the rows of each key as lists of about ``rows`` structs, dealt out by hash."""
    counts = frame.groupBy(*keys).agg(F.ceil(F.count("*") / rows).alias("_blocks"))
    block = F.pmod(F.xxhash64(columns[0], F.lit(rows)), "_blocks").alias("_block")
    return (frame.join(counts, keys).groupBy(*keys, block)
            .agg(F.collect_list(F.struct(*columns)).alias(name)))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix, in double precision."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
