"""Column profiles computed in one aggregation each.

The null, text and approximate profiles are a single ``agg`` over the whole input (a
partial aggregate per task, one small exchange, a final aggregate), whose one wide row is
then unpivoted into one row per column.  Numeric statistics group by column, and the
distinct and top-value profiles by (column, value), combining per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType,
                 T.FloatType, T.DecimalType)

# A number written in plain decimal form: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _unpivot(wide: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """One row per name from a one-row frame holding ``<i>_<field>`` columns."""
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 *[F.col(f"{i}_{f}").alias(f) for f in fields])
        for i, name in enumerate(names)])
    return wide.select(F.inline(rows))


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """n, mean, sample stddev, min and max of numeric columns, one row per column.

    Nulls are skipped; stddev is null below two values; with no values n is 0 and
    the rest null.  NaN propagates to mean, stddev and max.  Values are unpivoted and
    grouped by column: five aggregates serve any number of columns, where several for each
    would outgrow Spark's compiled aggregation.
    """
    cols = columns if columns is not None else numeric_columns(df)
    values = df.select(F.posexplode(
        F.array(*[F.col(c).cast("double") for c in cols]).cast("array<double>")).alias("i", "x"))
    stats = values.groupBy("i").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "i int, column_name string")
    return names.join(F.broadcast(stats), "i", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("n"), "mean", "stddev", "min", "max")


def describe_numeric_by(df: DataFrame, key: Column, key_name: str,
                        columns: list[str]) -> DataFrame:
    """:func:`describe_numeric` per group of ``key``: one row per group and column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"{i}_n"), F.avg(x).alias(f"{i}_mean"),
                 F.stddev_samp(x).alias(f"{i}_stddev"), F.min(x).alias(f"{i}_min"),
                 F.max(x).alias(f"{i}_max")]
    wide = df.groupBy(key.alias(key_name)).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"{i}_{f}").alias(f) for f in ["n", "mean", "stddev", "min", "max"]])
        for i, c in enumerate(columns)])
    return wide.select(key_name, F.inline(rows))


def describe_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """For text columns: n, mean and stddev of the values that read as decimal numbers
    (white space trimmed), and the code-point min and max of the raw text."""
    cols = columns if columns is not None else string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        t = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
        num = F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))
        aggs += [F.count(c).alias(f"{i}_n"), F.avg(num).alias(f"{i}_mean"),
                 F.stddev_samp(num).alias(f"{i}_stddev"), F.min(c).alias(f"{i}_min"),
                 F.max(c).alias(f"{i}_max")]
    return _unpivot(df.agg(*aggs), cols, ["n", "mean", "stddev", "min", "max"])


def null_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls and null fraction of every column, in column order."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{i}_n_null"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("n_rows"),
                 F.col(f"{i}_n_null").alias("n_null"))
        for i, c in enumerate(cols)])
    out = wide.select(F.inline(rows))
    return out.withColumn("null_fraction",
                          F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows")))


def canonical_text(field: T.StructField) -> Column:
    """A column's values as text that is equal exactly when the values are equal:
    -0.0 and 0.0 are one double, NaN is one value, and zone-aware timestamps are
    taken as epoch microseconds (a local reading can repeat when clocks fall back)."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    elif isinstance(field.dataType, T.TimestampType):
        c = F.unix_micros(c)
    return c.cast("string")


def distinct_profile(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values per column.

    Every row is unpivoted into (column index, canonical text) pairs; a
    distinct on those pairs (combined per task before the shuffle, so frequent
    values travel once per task) and a count per column give the result.  One
    narrow two-field key replaces the one-wide-key-per-column plan that several
    count-distinct aggregates expand into.
    """
    fields = df.schema.fields
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), canonical_text(f).alias("v"))
        for i, f in enumerate(fields)])).alias("p")).select("p.*").where(F.col("v").isNotNull())
    counts = pairs.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)],
                                            "i int, column_name string")
    return (names.join(F.broadcast(counts), "i", "left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct")))


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, one pass, mergeable sketches."""
    cols = df.columns
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"{i}_approx_distinct")
                    for i, c in enumerate(cols)])
    return _unpivot(wide, cols, ["approx_distinct"])


def top_values(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of each column, ties by value ascending.

    Values are counted with a partial aggregate first; the ranking then runs on
    one row per distinct value, and Spark applies the ``rank <= k`` limit per
    task before the window's shuffle.
    """
    melted = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("m")).select("m.*").where(F.col("value").isNotNull())
    counts = melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("column_name", "rank", "value", "n"))
