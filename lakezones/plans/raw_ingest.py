"""Loading landed delay text into silver, line by line, with bad lines set aside.

Input is a frame of landed lines (file_name, line_no, line), as read from the
raw zone by :func:`lakezones.sources.rawfiles.read_landed_lines` or kept as a
table.  A file's delimiter is that of its first header line; it comes from one
aggregation to a row per file, checkpointed so that its size is known before it is
joined back.  Everything else is per-line column expressions, so parsing runs inside
the scan's stage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones import storage
from lakezones.functions.rawtext import (INTEGER_TEXT, ISO_DATE_TEXT, DECIMAL_TEXT, N_FIELDS,
                                         all_values_ok, batch_year, clean_text,
                                         header_delimiter, split_fields, typed_columns,
                                         well_formed)
from lakezones.functions.stats import count_if
from lakezones.operators.joins import checked_broadcast
from lakezones.schema import FIELD_NAMES
from lakezones.session import shared_dir
from lakezones.sinks.files import replace_partitions
from lakezones.sources.parquet import DEFAULT_PARTITION
from lakezones.sources.tables import read_table

GOOD, BAD_FIELDS, BAD_VALUE, BLANK, HEADER = "good", "fields", "value", "blank", "header"
BAD = [BAD_FIELDS, BAD_VALUE]
# For reading a quarantine, which has no files to take a schema from while all lines are good.
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def _tagged(lines: DataFrame) -> DataFrame:
    t = lines.withColumn("_text", clean_text("line"))
    return t.withColumn("_hdelim", header_delimiter(F.col("_text")))


def file_delimiters(tagged: DataFrame) -> DataFrame:
    """(file_name, _delim): the delimiter of each file's first header line, else ','."""
    first = F.min(F.when(F.col("_hdelim").isNotNull(), F.struct("line_no", "_hdelim")))
    return (tagged.groupBy("file_name").agg(first.alias("_first"))
            .select("file_name", F.coalesce(F.col("_first._hdelim"), F.lit(",")).alias("_delim")))


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with its outcome: 'blank', 'header', 'good', 'fields' (not 28
    fields ending in an empty one) or 'value' (a field that does not parse as its
    type), and the split fields of the candidate data lines."""
    shared_dir(lines.sparkSession)
    tagged = _tagged(lines)
    data = tagged.join(checked_broadcast(file_delimiters(tagged).checkpoint()), "file_name")
    candidate = (F.col("_text") != "") & F.col("_hdelim").isNull()
    data = data.withColumn("_fields", F.when(candidate, split_fields(F.col("_text"),
                                                                     F.col("_delim"))))
    outcome = (F.when(F.col("_text") == "", F.lit(BLANK))
               .when(F.col("_hdelim").isNotNull(), F.lit(HEADER))
               .when(~well_formed(F.col("_fields")), F.lit(BAD_FIELDS))
               .when(~all_values_ok(F.col("_fields")), F.lit(BAD_VALUE))
               .otherwise(F.lit(GOOD)))
    return data.withColumn("_outcome", outcome)


@contextmanager
def parsed_once(lines: DataFrame) -> Iterator[DataFrame]:
    """Landed lines as :func:`parse_landed_lines` gives them, kept in a table while silver,
    quarantine and counts are written from it, so that no line is read or split again."""
    parsed = parse_landed_lines(lines)
    outcome = F.col("_outcome")
    with storage.temporary_table(parsed.select(
            "file_name", "line_no", F.when(outcome.isin(*BAD), F.col("line")).alias("line"),
            F.when(outcome == GOOD, F.col("_fields")).alias("_fields"), "_outcome")) as table:
        yield table


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed flights columns of the good lines, with file_name and line_no."""
    return (parsed.where(F.col("_outcome") == GOOD)
            .select(*typed_columns(F.col("_fields")), "file_name", "line_no"))


def bad_rows(parsed: DataFrame) -> DataFrame:
    """The lines that cannot be loaded, unchanged, with the reason."""
    return (parsed.where(F.col("_outcome").isin(*BAD))
            .select("file_name", "line_no", "line", F.col("_outcome").alias("reason")))


def line_counts(parsed: DataFrame) -> DataFrame:
    """Per file: lines read, lines loaded into silver and lines rejected."""
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_read"),
        count_if(F.col("_outcome") == GOOD).alias("n_loaded"),
        count_if(F.col("_outcome").isin(*BAD)).alias("n_rejected"))


def raw_text_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good landed lines typed as flights, with their file and line number."""
    return good_rows(parse_landed_lines(read_table(spark, tables_dir, "raw_lines")))


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that cannot be loaded, with the reason ('fields' or 'value')."""
    return bad_rows(parse_landed_lines(read_table(spark, tables_dir, "raw_lines")))


def load_landed_lines(lines: DataFrame, silver_path: str, quarantine_path: str,
                      counts_path: str | None = None) -> None:
    """Write good lines to silver, bad lines to quarantine and (optionally) lines read,
    loaded and rejected per file, each partitioned by batch year.

    The years of the input are replaced whole in all three, also where a year has no good
    or no bad lines now; other years stay as they are.
    """
    with parsed_once(lines) as parsed:
        years = [f"batch_year={DEFAULT_PARTITION if y is None else y}"
                 for (y,) in parsed.select(batch_year("file_name")).distinct().collect()]
        outputs = [(good_rows(parsed), silver_path), (bad_rows(parsed), quarantine_path)]
        if counts_path is not None:
            outputs.append((line_counts(parsed), counts_path))
        for frame, path in outputs:
            replace_partitions(frame.withColumn("batch_year", batch_year("file_name")), path,
                               ["batch_year"], years)


# ---------------------------------------------------------------- inventory

def landing_inventory(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, carriage returns, byte-order mark, blank and header lines,
    whether it starts with a header, and its delimiter."""
    t = _tagged(lines)
    first_nonblank = F.min(F.when(F.col("_text") != "",
                                  F.struct("line_no", F.col("_hdelim").isNotNull().alias("h"))))
    first_header = F.min(F.when(F.col("_hdelim").isNotNull(), F.struct("line_no", "_hdelim")))
    agg = t.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(F.col("line").endswith("\r")).alias("n_cr"),
        F.max(F.when(F.col("line_no") == 1, F.col("line").startswith("\ufeff"))).alias("_bom"),
        count_if(F.col("_text") == "").alias("n_blank"),
        count_if(F.col("_hdelim").isNotNull()).alias("n_header"),
        first_nonblank.alias("_fnb"), first_header.alias("_fh"))
    return agg.select(
        "file_name", "n_lines", "n_cr", F.coalesce("_bom", F.lit(False)).alias("has_bom"),
        "n_blank", "n_header", F.coalesce(F.col("_fnb.h"), F.lit(False)).alias("has_header"),
        F.coalesce(F.col("_fh._hdelim"), F.lit(",")).alias("delimiter"))


def raw_landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of every landed raw delay file."""
    return landing_inventory(read_table(spark, tables_dir, "raw_lines"))


_HDR_COMMA = ",".join(FIELD_NAMES) + ","
_HDR_SEMI = ";".join(FIELD_NAMES) + ";"
_TEXT_SQL = "regexp_replace(regexp_replace(line, '^\ufeff', ''), '\r$', '')"

RAW_LANDING_INVENTORY_SQL = f"""
WITH t AS (SELECT *, {_TEXT_SQL} AS txt,
                  CASE WHEN {_TEXT_SQL} = '{_HDR_COMMA}' THEN ','
                       WHEN {_TEXT_SQL} = '{_HDR_SEMI}' THEN ';' END AS hd
           FROM raw_lines)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE suffix(line, '\r')) AS n_cr,
       coalesce(bool_or(line_no = 1 AND starts_with(line, '\ufeff')), FALSE) AS has_bom,
       count(*) FILTER (WHERE txt = '') AS n_blank,
       count(*) FILTER (WHERE hd IS NOT NULL) AS n_header,
       coalesce(arg_min(hd IS NOT NULL, line_no) FILTER (WHERE txt <> ''), FALSE) AS has_header,
       coalesce(arg_min(hd, line_no) FILTER (WHERE hd IS NOT NULL), ',') AS delimiter
FROM t GROUP BY file_name
"""


# ---------------------------------------------------------------- schema drift

def _narrowest(flags: dict[str, F.Column], n_values: F.Column) -> F.Column:
    return (F.when(n_values == 0, F.lit("string"))
            .when(flags["int"], F.lit("int"))
            .when(flags["bigint"], F.lit("bigint"))
            .when(flags["double"], F.lit("double"))
            .when(flags["date"], F.lit("date"))
            .otherwise(F.lit("string")))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per yearly batch and column: the narrowest type fitting every non-empty value of
    the batch's comma-header files, and whether that type differs between batches.

    One aggregate over (batch, column, value) rows finds whether all values fit int, bigint,
    double and date; the drift flag is a window over its small result.
    """
    t = _tagged(lines)
    first_nonblank = F.min(F.when(F.col("_text") != "", F.struct("line_no", "_hdelim")))
    comma_files = (t.groupBy("file_name").agg(first_nonblank.alias("_f"))
                   .where(F.col("_f._hdelim") == ",").select("file_name"))
    data = (t.where((F.col("_text") != "") & F.col("_hdelim").isNull())
            .join(comma_files, "file_name")
            .withColumn("_fields", split_fields(F.col("_text"), F.lit(",")))
            .where(F.size("_fields") == N_FIELDS)
            .withColumn("batch_year", batch_year("file_name")))
    values = data.select("batch_year", F.posexplode(F.slice("_fields", 1, len(FIELD_NAMES)))
                         .alias("_pos", "_v"))
    v = F.col("_v")
    fits = {
        "int": v.rlike(INTEGER_TEXT) & v.try_cast("int").isNotNull(),
        "bigint": v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(DECIMAL_TEXT),
        "date": v.rlike(ISO_DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull(),
    }
    flags = (values.groupBy("batch_year", "_pos").agg(
        count_if(v != "").alias("_n"),
        *[F.bool_and(F.when(v != "", F.coalesce(fit, F.lit(False)))).alias(f"_{kind}")
          for kind, fit in fits.items()]))
    names = F.array(*[F.lit(name) for name in FIELD_NAMES])
    per_batch = flags.select("batch_year", F.get(names, F.col("_pos")).alias("column_name"),
                             _narrowest({kind: F.col(f"_{kind}") for kind in fits}, F.col("_n"))
                             .alias("data_type"))
    n_types = F.size(F.collect_set("data_type").over(Window.partitionBy("column_name")))
    return per_batch.withColumn("drifted", n_types > 1)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type per yearly raw batch and column, flagging columns that change type."""
    return schema_drift(read_table(spark, tables_dir, "raw_lines"))

