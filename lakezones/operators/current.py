"""Current flights: the latest report of every flight, repeats dropped.

A flight is reported again ("resent") with a later LOADED_AT; only the rows at
a natural key's latest LOADED_AT are current, and exact repeats among them are
dropped.  Rows tied at the latest LOADED_AT that differ elsewhere all stay.

Most flights are reported once.  So the natural keys with several reports are found first, from
hashes of the keys alone, and all other rows pass without a shuffle.  The rows of those keys are
compared in a plan built to survive a hot group:

1. exact repeats are dropped first; the partial aggregate before the shuffle
   collapses the copies inside every task, so a row repeated a billion times
   moves once per task;
2. the latest LOADED_AT per natural key is a grouped max over five columns
   (a pruned scan), also combined per task;
3. the distinct rows are inner-joined to those maxima (one row per key) on the
   key and LOADED_AT.  An inner join, unlike a semi-join, is not moved below the
   distinct by the optimizer, so the copies are gone before any row is shuffled
   by key; where the maxima are small they are broadcast, and otherwise a key
   with very many distinct versions is a skewed partition of a sort-merge join,
   which adaptive execution splits across tasks.

Dropping repeats before or after picking the latest rows gives the same
result, because repeats share their LOADED_AT.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakezones.operators.joins import checked_broadcast
from lakezones.schema import FLIGHT_NAMES, NATURAL_KEY
from lakezones.session import shared_dir


def latest_reports(rows: DataFrame, key: list[str] = NATURAL_KEY,
                   order_col: str = "LOADED_AT") -> DataFrame:
    """Rows at the latest ``order_col`` of their ``key`` (nulls in the key compare equal)."""
    latest = rows.groupBy(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(key)]).agg(
        F.max(order_col).alias("_latest"))
    cond = reduce(lambda a, b: a & b,
                  [rows[k].eqNullSafe(latest[f"_k_{i}"]) for i, k in enumerate(key)])
    joined = rows.join(latest, cond & (rows[order_col] == latest["_latest"]), "inner")
    return joined.select(*[rows[c] for c in rows.columns])


def latest_distinct_reports(flights: DataFrame) -> DataFrame:
    """Latest report per natural key, exact repeats dropped, by comparing all rows."""
    return latest_reports(flights.select(*FLIGHT_NAMES).dropDuplicates())


KEYS = "_key long"
"""Schema of natural keys as hashes.  Keys that share a hash are compared in full later, so it only costs time."""

BROADCAST_MAX_KEYS = 2_000_000


def _key(columns: list[str]) -> F.Column:
    return F.xxhash64(*columns).alias("_key")


def keys_reported_again(rows: DataFrame, existing: DataFrame | None = None, late: DataFrame | None = None,
                        key: list[str] = NATURAL_KEY) -> DataFrame:
    """Hashed keys with several reports in ``rows``, or with one there and one in ``existing``.

    ``late`` are those of ``rows`` that can have a match in ``existing``.
    """
    keys = rows.groupBy(_key(key)).count().where("count > 1").select("_key")
    if existing is None:
        return keys
    met = existing.select(_key(key)).join(few_keys(late.select(_key(key))), "_key", "left_semi")
    return keys.union(met).distinct()


def few_keys(keys: DataFrame) -> DataFrame:
    """``keys`` to be broadcast where they are few, so that what they are joined to isn't shuffled."""
    return checked_broadcast(keys, BROADCAST_MAX_KEYS)


def flag_by_key(rows: DataFrame, keys: DataFrame, flag: str, key: list[str] = NATURAL_KEY) -> DataFrame:
    """``rows`` with a column that tells whether their hashed key is in ``keys``, which has no repeats."""
    found = keys.select(F.col("_key").alias("_found"))
    return (rows.join(found, _key(key) == F.col("_found"), "left")
            .withColumn(flag, F.col("_found").isNotNull()).drop("_found"))


def current_flights(flights: DataFrame) -> DataFrame:
    """Latest report per natural key, exact repeats dropped; the 29 flights columns.

    ``flights`` is read at once to find the keys with several reports, and again when the result is used.
    """
    shared_dir(flights.sparkSession)
    rows = flights.select(*FLIGHT_NAMES).where("LOADED_AT IS NOT NULL")
    flagged = flag_by_key(rows, few_keys(keys_reported_again(rows).checkpoint()), "_again")
    once, several = (flagged.where(which).drop("_again") for which in ("NOT _again", "_again"))
    return once.unionByName(latest_distinct_reports(several))


def report_history(flights: DataFrame) -> DataFrame:
    """Each distinct report once, with ``replaced_at``: the next later LOADED_AT of its key, null if none.

    The reports of any moment t are those with LOADED_AT <= t that were not replaced by then.
    """
    rows = flights.select(*FLIGHT_NAMES).dropDuplicates()
    time = Window.partitionBy(*NATURAL_KEY).orderBy("LOADED_AT")
    times = (rows.select(*NATURAL_KEY, "LOADED_AT").where("LOADED_AT IS NOT NULL").distinct()
             .withColumn("replaced_at", F.lead("LOADED_AT").over(time))
             .withColumnsRenamed({k: f"_{k}" for k in [*NATURAL_KEY, "LOADED_AT"]}))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*NATURAL_KEY, "LOADED_AT"]])
    return rows.join(times, same, "left").select(*rows.columns, "replaced_at")


def report_history_sql(source: str = "flights") -> str:
    return (
        f"SELECT DISTINCT {', '.join(FLIGHT_NAMES)}, min(LOADED_AT) OVER (PARTITION BY {', '.join(NATURAL_KEY)} "
        f"ORDER BY LOADED_AT RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS replaced_at "
        f"FROM {source}")


def current_flights_sql(source: str = "flights") -> str:
    """The same selection in SQL, for checking against another engine."""
    cols = ", ".join(FLIGHT_NAMES)
    key = ", ".join(NATURAL_KEY)
    return (
        f"(SELECT DISTINCT {cols} FROM (SELECT *, max(LOADED_AT) OVER "
        f"(PARTITION BY {key}) AS _latest FROM {source}) WHERE LOADED_AT = _latest)"
    )
