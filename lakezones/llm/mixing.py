"""Mixing sources to target weights.

Weights stand on a tree, such as domain, language and source.  The budget is handed down level
by level: siblings share their parent's budget by weight, none gets more than its texts can
fill, and what one cannot fill goes to its siblings; only what a whole branch cannot fill has
gone to the branches beside it.  Each leaf then takes its texts in a seeded order of its own,
whole epochs first and of the last epoch as long a prefix as its budget holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.llm.scratch import Scratch
from lakezones.sources.tables import read_table

MAX_EPOCHS = 4
SEED = 11

BIN_ROWS = 4096
"""Rows of a leaf that are put in order together; the others are summed by ranges of the order."""

BYTES_PER_TOKEN = 4

LEVELS = ("domain", "lang", "source")
CRAWL_SOURCES = ("src0",)
WEIGHTS = {
    ("crawl",): 3.0, ("curated",): 7.0,
    ("crawl", "en"): 5.0, ("crawl", "de"): 2.0, ("crawl", "fr"): 2.0, ("crawl", "es"): 1.0,
    ("curated", "en"): 5.0, ("curated", "de"): 2.0, ("curated", "fr"): 2.0, ("curated", "es"): 1.0,
}
"""Target weights among siblings; branches that aren't named have the weight 1."""


def domain(source: Column) -> Column:
    """The domain that a source belongs to."""
    return F.when(source.isin(*CRAWL_SOURCES), "crawl").otherwise("curated")


def estimated_tokens(text: Column) -> Column:
    """Tokens by the usual rule of four bytes each; null and empty texts have none."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("long")


def _share(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Add ``budget`` to siblings with ``available``, ``weight`` and the parent's ``given``.

    In order of available / weight, siblings are filled for as long as their fair share of the
    rest exceeds what they have; from then on all get the same multiple of their weight.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("available") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = (F.col("given") - F.coalesce(F.sum("available").over(before), F.lit(0))) / F.sum("weight").over(after)
    short = F.col("available") <= F.col("rate") * F.col("weight")
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first(F.when(~short, F.col("rate")), ignorenulls=True).over(everyone)
    return nodes.withColumn("rate", rate).withColumn("level", level).withColumn(
        "budget", F.when(short, F.col("available")).otherwise(F.col("level") * F.col("weight"))).drop("rate", "level")


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], total: float | None,
            max_epochs: int) -> DataFrame:
    """Each leaf's ``budget`` in tokens, from one row a leaf with its ``size``.

    ``total`` is by default the size of all leaves once.  A leaf below a weight of zero has no budget
    and counts for nothing further up, so its share goes to the others.
    """
    spark = leaves.sparkSession
    everyone = Window.partitionBy()
    full = leaves.withColumn("available", F.col("size") * F.lit(float(max_epochs))).withColumn(
        "wanted", (F.lit(total) if total is not None else F.sum("size").over(everyone)).cast("double"))
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        named = [(*key, float(weight)) for key, weight in weights.items() if len(key) == depth]
        table = spark.createDataFrame(named, ", ".join(f"`{c}` string" for c in path) + f", weight{depth} double")
        full = full.join(F.broadcast(table), path, "left").fillna(1.0, f"weight{depth}").where(f"weight{depth} > 0")
    given = None
    for depth in range(1, len(levels) + 1):
        path, parents = list(levels[:depth]), list(levels[: depth - 1])
        nodes = full.groupBy(*path).agg(F.sum("available").alias("available"), F.max("wanted").alias("wanted"),
                                        F.max(f"weight{depth}").alias("weight")).where("available > 0")
        if given is None:
            nodes = nodes.withColumn("given", F.least("wanted", F.sum("available").over(everyone)))
        else:
            nodes = nodes.join(given, parents)
        given = _share(nodes.withColumn("node", F.col(path[-1])), parents).select(*path, F.col("budget").alias("given"))
    return leaves.join(given, list(levels)).withColumnRenamed("given", "budget")


def mix(documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float],
        tokens: Column, total: float | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows to train on: all columns, ``_epoch`` (from 1) and ``_tokens``; a row comes once an epoch.

    ``levels`` names the tree's levels from the top with the columns that hold them; null counts as
    an empty name.  A weight of zero, or a text without tokens, selects nothing.  Rows of equal id
    and text stand at one place in the order and go together.  No leaf exceeds its budget, so a text
    longer than what is left of it is not taken.  Other columns may have any name; own columns
    ``_epoch`` and ``_tokens`` are replaced.

    A leaf's order is cut into ranges of about BIN_ROWS rows.  Only their sums are added up, and only
    the range in which the budget ends is sorted, so a leaf of any size spreads over many tasks.
    """
    names = [f"_{name}" for name in levels]
    # one order for each epoch would do, but only the last epoch's is ever needed
    place = F.xxhash64(F.lit(seed), F.col(id_column).cast("string"), F.lit("/"), F.col(text_column))
    own = [column for column in documents.columns if column not in ("_epoch", "_tokens")]
    placed = documents.select(
        F.struct(*own).alias("_row"), F.coalesce(tokens.cast("long"), F.lit(0)).alias("_tokens"), place.alias("_place"),
        *[F.coalesce(column.cast("string"), F.lit("")).alias(f"_{name}") for name, column in levels.items()])
    placed = placed.where("_tokens > 0")
    with Scratch(documents.sparkSession, "mixing") as scratch:
        light = placed.select(*names, "_tokens", "_place")
        leaves = scratch.table(light.groupBy(*names).agg(F.sum("_tokens").alias("size"), F.count("*").alias("rows")))
        plan = scratch.table(
            budgets(leaves, names, weights, total, max_epochs)
            .withColumn("epochs", F.floor(F.col("budget") / F.col("size") + 1e-9).cast("int"))
            .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("size")))
            .withColumn("bins", F.ceil(F.col("rows") / BIN_ROWS)))
        share = F.col("_place") / F.lit(2.0**64) + F.lit(0.5)
        binned = light.join(plan, names).withColumn("bin", F.floor(share * F.col("bins")))
        upto = Window.partitionBy(*names).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        last = scratch.table(
            binned.groupBy(*names, "bin", "rest").agg(F.sum("_tokens").alias("held"))
            .withColumn("upto", F.sum("held").over(upto)).where("upto > rest")
            .groupBy(*names).agg(F.min(F.struct("bin", (F.col("upto") - F.col("held")).alias("before"))).alias("last"))
            .select(*names, "last.bin", "last.before"))
        inside = Window.partitionBy(*names).orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ends = (binned.join(last, [*names, "bin"])
                .withColumn("upto", F.col("before") + F.sum("_tokens").over(inside)).where("upto > rest")
                .groupBy(*names).agg(F.min("_place").alias("end")))
        chosen = scratch.result(plan.join(ends, names, "left").select(*names, "epochs", "end"))
    times = F.col("epochs") + F.when(F.col("end").isNull() | (F.col("_place") < F.col("end")), 1).otherwise(0)
    # a leaf without an end has its budget filled by whole epochs or ends with its last row
    times = F.least(times, F.lit(max_epochs))
    return (placed.join(chosen, names).withColumn("_times", times).where("_times > 0")
            .select("_row.*", F.explode(F.sequence(F.lit(1), "_times")).alias("_epoch"), "_tokens"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """Mix a table with the columns doc_id, text, lang and source to the standing weights."""
    levels = {"domain": domain(F.col("source")), "lang": F.col("lang"), "source": F.col("source")}
    return mix(documents, levels, WEIGHTS, estimated_tokens(F.col("text")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the standing mix takes, in which epochs, with their estimated tokens."""
    return mix_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "source", "lang", F.col("_epoch").alias("epoch"), F.col("_tokens").alias("tokens"))
