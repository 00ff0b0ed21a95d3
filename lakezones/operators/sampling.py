"""Sampling: random Bernoulli, key-hash (repeatable anywhere) and stratified.

A Bernoulli sample is a per-row filter inside the scan's stage: no shuffle and
no driver work.  It still reads every file; on Parquet an exact count is about
as cheap, so the estimate is for inputs where counting is costly (CSV, remote
object stores).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakezones.operators.joins import checked_broadcast


def bernoulli(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement).

    With a seed, the same input layout gives the same rows; without one, runs differ.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def approx_count(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Row-count estimate ``k / fraction`` from a Bernoulli sample of k rows, with its
    standard error ``sqrt(k (1 - fraction)) / fraction``."""
    k = F.count(F.lit(1))
    scale = round(1 / fraction)
    return bernoulli(df, fraction, seed).agg(
        (k * F.lit(scale)).cast("long").alias("approx_rows"),
        (F.sqrt(k * F.lit(1 - fraction)) / F.lit(fraction)).alias("std_error"))


def hash_bucket(text: Column, salt: str = "42", buckets: int = 10000) -> Column:
    """The bucket of a text: first 8 hex digits of md5(salt ':' text), read unsigned, mod buckets."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), text))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return h % F.lit(buckets)


def hash_sample(df: DataFrame, key_text: Column, per_10000: int = 100,
                salt: str = "42") -> DataFrame:
    """Rows whose key hash falls in the first ``per_10000`` of 10000 buckets.

    Depends only on the key text, so any layout or engine picks the same rows;
    rows sharing a key are kept or dropped together.
    """
    return df.where(hash_bucket(key_text, salt) < per_10000)


def stratified(df: DataFrame, stratum: Column, target: int = 100,
               seed: int | None = None) -> DataFrame:
    """About ``target`` rows per stratum: each row of a stratum of n rows is kept with
    probability min(1, target / n), so strata of at most ``target`` rows are kept whole.

    Stratum sizes come from one aggregation (a row per stratum) that is joined
    back broadcast when small; the keep decision is a per-row filter.
    """
    keyed = df.withColumn("_stratum", stratum)
    sizes = keyed.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_n"))
    rates = checked_broadcast(sizes.select(
        "_stratum", F.least(F.lit(1.0), F.lit(float(target)) / F.col("_n")).alias("_f")))
    r = F.rand(seed) if seed is not None else F.rand()
    return (keyed.join(rates, keyed["_stratum"].eqNullSafe(rates["_stratum"]))
            .where(r < F.col("_f"))
            .drop("_stratum", "_f"))

