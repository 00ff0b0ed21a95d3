"""Profiles, previews and samples of the delay table and the enrollment records.

Each function takes the folder holding the tables.  ``*_SQL`` constants state
the exact results in SQL; sampled and approximate results have none and are
checked by their statistical laws instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.functions.codes import clean_code, partition_value
from lakezones.operators import profile, sampling
from lakezones.operators.current import current_flights
from lakezones.schema import ENROLLMENT_NAMES, FLIGHT_COLUMNS, FLIGHT_NAMES
from lakezones.sources.parquet import read_parquet
from lakezones.sources.tables import read_table, table_path

SAMPLE_FRACTION = 0.01
TEXT_COLUMNS = ["OP_CARRIER", "ORIGIN", "DEST", "CANCELLATION_CODE", "BATCH"]
NUMERIC_COLUMNS = [n for n, k in FLIGHT_COLUMNS if k in ("int", "double")]


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


# ---------------------------------------------------------------- counts

def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the delay table, repeats and nulls included (reads no columns)."""
    return _flights(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_rows"))


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM flights"


def approx_row_count(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """Row count estimated from a 1% Bernoulli sample, with its standard error."""
    return sampling.approx_count(_flights(spark, tables_dir), SAMPLE_FRACTION, seed)


def bernoulli_sample(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """Each delay row kept independently with probability 1%."""
    return sampling.bernoulli(_flights(spark, tables_dir), SAMPLE_FRACTION, seed)


def flight_key_text():
    """The natural key as text: date|carrier|number|origin, a null origin as empty."""
    return F.concat_ws("|", F.date_format("FL_DATE", "yyyy-MM-dd"), F.col("OP_CARRIER"),
                       F.col("OP_CARRIER_FL_NUM").cast("string"),
                       F.coalesce(F.col("ORIGIN"), F.lit("")))


def hash_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 1% of flights chosen by a hash of the natural key."""
    return sampling.hash_sample(_flights(spark, tables_dir), flight_key_text(), 100, "42")


HASH_SAMPLE_SQL = """
SELECT * FROM flights
WHERE ('0x' || substr(md5('42:' || strftime(FL_DATE, '%Y-%m-%d') || '|' || OP_CARRIER || '|'
        || CAST(OP_CARRIER_FL_NUM AS VARCHAR) || '|' || coalesce(ORIGIN, '')), 1, 8))::BIGINT
      % 10000 < 100
"""


def stratified_sample_by_origin(spark: SparkSession, tables_dir: str,
                                seed: int | None = None) -> DataFrame:
    """About 100 rows of every cleaned origin; origins of at most 100 rows are kept whole."""
    return sampling.stratified(_flights(spark, tables_dir), clean_code("ORIGIN"), 100, seed)


# ---------------------------------------------------------------- summaries

def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, stddev, min and max of every int and double column of the delay table."""
    return profile.describe_numeric(_flights(spark, tables_dir), NUMERIC_COLUMNS)


def _describe_sql(columns: list[str], source: str) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
        f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, "
        f"max({c})::DOUBLE AS max FROM {source}"
        for c in columns]
    return "\nUNION ALL\n".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql(NUMERIC_COLUMNS, "flights")


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and null fraction per column of the delay table, in column order."""
    return profile.null_profile(_flights(spark, tables_dir).select(*FLIGHT_NAMES))


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"CASE WHEN count(*) > 0 THEN (count(*) - count({c}))::DOUBLE / count(*) END "
    f"AS null_fraction FROM flights" for c in FLIGHT_NAMES)


def column_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values per column of the delay table."""
    return profile.distinct_profile(_flights(spark, tables_dir).select(*FLIGHT_NAMES))


COLUMN_DISTINCT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM flights"
    for c in FLIGHT_NAMES)


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct estimates per column (1% relative standard deviation)."""
    return profile.approx_distinct_profile(_flights(spark, tables_dir).select(*FLIGHT_NAMES),
                                           rsd=0.01)


def column_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent values of each text column, ties by value."""
    return profile.top_values(_flights(spark, tables_dir), TEXT_COLUMNS, 10)


COLUMN_TOP_VALUES_SQL = "SELECT column_name, rank, value, n FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n, "
    f"CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) AS INTEGER) AS rank "
    f"FROM flights WHERE {c} IS NOT NULL GROUP BY {c}" for c in TEXT_COLUMNS) + ") WHERE rank <= 10"


def describe_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival delay statistics per gold partition value of ORIGIN.

    One grouped aggregate with partial aggregation, so the hot origin is
    combined per task before the shuffle.
    """
    return profile.describe_numeric_by(_flights(spark, tables_dir), partition_value("ORIGIN"),
                                       "origin", ["DEP_DELAY", "ARR_DELAY"])


DESCRIBE_BY_ORIGIN_SQL = "\nUNION ALL\n".join(
    f"SELECT NULLIF(ORIGIN, '') AS origin, '{c}' AS column_name, count({c}) AS n, "
    f"avg({c}) AS mean, stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max "
    f"FROM flights GROUP BY 1" for c in ["DEP_DELAY", "ARR_DELAY"])


def approx_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000,
                           current: DataFrame | None = None) -> DataFrame:
    """Median, 90th and 99th percentile arrival delay per cleaned origin over current flights.

    ``percentile_approx`` keeps a mergeable sketch per group, with rank error at
    most n / accuracy, and merges it across tasks like any partial aggregate.
    ``current`` may be a maintained current-flights table.
    """
    cur = current if current is not None else current_flights(_flights(spark, tables_dir))
    cur = cur.withColumn("origin", clean_code("ORIGIN"))
    q = F.percentile_approx("ARR_DELAY", [0.5, 0.9, 0.99], accuracy)
    return (cur.groupBy("origin")
            .agg(F.count("ARR_DELAY").alias("n"), q.alias("_q"))
            .select("origin", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# ---------------------------------------------------------------- previews

PREVIEW_ORDER = ["LOADED_AT", "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN"]


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` delay rows in landing order, ranked 1..n.

    Ordering plus limit runs as a per-task top-n merged on one task, so only
    n rows per task leave the scan.
    """
    order = [F.asc_nulls_first(c) for c in PREVIEW_ORDER]
    first = _flights(spark, tables_dir).select(*FLIGHT_NAMES).orderBy(*order).limit(n)
    return first.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


PREVIEW_ROWS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY {', '.join(c + ' NULLS FIRST' for c in PREVIEW_ORDER)})
            AS INTEGER) AS rank
FROM flights ORDER BY {', '.join(c + ' NULLS FIRST' for c in PREVIEW_ORDER)} LIMIT 20
"""


# ---------------------------------------------------------------- enrollments

def enrollment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per enrollment text column: non-null count, numeric mean and stddev where values
    read as decimal numbers, and code-point min and max."""
    return profile.describe_text(read_table(spark, tables_dir, "enrollments"))


def _text_profile_sql(columns: list[str], source: str) -> str:
    parts = []
    for c in columns:
        t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
        num = f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') " \
              f"THEN CAST({t} AS DOUBLE) END"
        parts.append(f"SELECT '{c}' AS column_name, count({c}) AS n, avg({num}) AS mean, "
                     f"stddev_samp({num}) AS stddev, min({c}) AS min, max({c}) AS max "
                     f"FROM {source}")
    return "\nUNION ALL\n".join(parts)


ENROLLMENT_PROFILE_SQL = _text_profile_sql(ENROLLMENT_NAMES, "enrollments")


# ---------------------------------------------------------------- scans

def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delay table read with its stored schema (names, order, types, microseconds)."""
    return read_parquet(spark, table_path(tables_dir, "flights"))
