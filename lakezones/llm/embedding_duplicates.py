"""Near-duplicate vectors, found exactly.

The vectors of a label are split into cells around pivots, and crowded cells again around pivots
of their own, each vector at home with its nearest pivot.  A vector also visits every cell that may hold a link of its own: by the triangle inequality
these are the cells whose border is no farther than two linked vectors can be apart.  So each
vector meets all its links at home, and vectors that lie in separate clusters never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.components import connected_components
from lakezones.llm.scratch import Scratch
from lakezones.llm.vectors import comparable, matrix
from lakezones.sources.tables import read_table

MIN_COSINE = 0.98
CELL_ROWS = 32_768
"""Vectors of a cell on average, and at most those that one task holds at home."""

MAX_PIVOTS = 256
"""Pivots of a region on average at most; regions that need more cells are split again."""

BLOCK_ROWS = 1024
"""Rows and columns of one matrix product."""

SEED = 5
ROUNDING = 1e-7


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = matrix(vectors)
    rows /= np.abs(rows).max(axis=1, initial=0)[:, None]  # keeps squares of tiny and huge components in range
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _cells(min_cosine: float):
    """Each vector's home cell and all cells that it goes to, its home included.

    The rows of a part follow each other, its pivots first; these are not returned.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * min_cosine))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, pivots, centres, border = None, [], None, None
        for batch in batches:
            parts, pivot = batch.column("part").to_numpy(), batch.column("pivot").to_numpy(zero_copy_only=False)
            cuts = (np.flatnonzero((parts[1:] != parts[:-1]) | (pivot[1:] != pivot[:-1])) + 1).tolist()
            for start, end in zip([0, *cuts], [*cuts, len(parts)], strict=True):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                if parts[start] != part:
                    part, pivots, centres = parts[start], [], None
                if pivot[start]:
                    pivots.append(_unit(rows.column("vector")))
                    continue
                if centres is None and pivots:
                    centres = np.concatenate(pivots)
                    border = reach * np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) + ROUNDING
                if centres is None:
                    home, visited = np.zeros(len(rows), dtype=np.int64), [[0]] * len(rows)
                else:
                    cosines = _unit(rows.column("vector")) @ centres.T
                    home = cosines.argmax(axis=1)
                    near = cosines.max(axis=1)[:, None] - cosines <= border[home]
                    visited = [np.flatnonzero(goes) for goes in near]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(home.astype(np.int32)), pa.array(visited, pa.list_(pa.int32()))],
                    names=[*rows.schema.names, "home", "cells"])
    return cells


class _Home:
    """The vectors at home in one part of a cell, with the links found so far."""

    def __init__(self, nodes: np.ndarray, vectors: np.ndarray, copies: np.ndarray, min_cosine: float) -> None:
        self.nodes, self.vectors, self.min_cosine = nodes, vectors, min_cosine
        self.single = vectors.astype(np.float32)
        # below this a product in single precision is surely no link
        self.least = min_cosine - (vectors.shape[1] + 8) * 2.0**-23
        self.links = np.zeros(len(nodes), dtype=np.int64)
        self.group = np.arange(len(nodes))
        self.first = self.meet(vectors, copies, at_home=True)

    def meet(self, vectors: np.ndarray, copies: np.ndarray, at_home: bool = False) -> np.ndarray:
        """Count the links with ``vectors``; for each of these one vector at home that it links to, or -1."""
        first = np.full(len(vectors), -1)
        single = vectors.astype(np.float32)
        for i in range(0, len(self.nodes), BLOCK_ROWS):
            for j in range(0, len(vectors), BLOCK_ROWS):
                near = self.single[i : i + BLOCK_ROWS] @ single[j : j + BLOCK_ROWS].T >= self.least
                if at_home and i == j:
                    np.fill_diagonal(near, False)
                if not near.any():
                    continue
                rows, columns = i + np.flatnonzero(near.any(axis=1)), j + np.flatnonzero(near.any(axis=0))
                linked = self.vectors[rows] @ vectors[columns].T >= self.min_cosine
                if at_home:
                    linked &= rows[:, None] != columns
                self.links[rows] += (linked @ copies[columns].astype(np.float64)).astype(np.int64)
                some = linked.any(axis=0)
                linked, columns = linked[:, some], columns[some]
                first[columns] = np.where(first[columns] < 0, rows[linked.argmax(axis=0)], first[columns])
                self._join(linked, rows, first[columns])
        return first

    def _join(self, linked: np.ndarray, rows: np.ndarray, first: np.ndarray) -> None:
        """Put all vectors at home that link to the same vector into one group."""
        while True:
            left, right = np.nonzero(linked & (self.group[rows][:, None] != self.group[first]))
            if not len(left):
                return
            a, b = self.group[rows[left]], self.group[first[right]]
            parent = np.arange(len(self.group))
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.group = parent[self.group]


def _find_links(min_cosine: float):
    """(node, links, other): links of each vector at home, and pairs that connect all linked vectors.

    The rows of a part of a cell follow each other, those at home first.
    """
    names = ["node", "links", "other"]

    def pairs(home: _Home, nodes: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        some = first >= 0
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes[some]), pa.nulls(int(some.sum()), pa.int64()), pa.array(home.nodes[first[some]])], names=names)

    def finish(home: _Home) -> Iterator[pa.RecordBatch]:
        yield pairs(home, home.nodes, home.first)
        yield pa.RecordBatch.from_arrays(
            [pa.array(home.nodes), pa.array(home.links), pa.array(home.nodes[home.group])], names=names)

    def settle(arrived: list[tuple[np.ndarray, ...]]) -> _Home:
        return _Home(*(np.concatenate(x) for x in zip(*arrived, strict=True)), min_cosine)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, arrived, home = None, [], None
        for batch in batches:
            parts, own = batch.column("part").to_numpy(), batch.column("own").to_numpy(zero_copy_only=False)
            cuts = (np.flatnonzero((parts[1:] != parts[:-1]) | (own[1:] != own[:-1])) + 1).tolist()
            for start, end in zip([0, *cuts], [*cuts, len(parts)], strict=True):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                nodes, vectors, copies = rows.column("node").to_numpy(), _unit(rows.column("vector")), rows.column("copies")
                if parts[start] != part or not own[start]:
                    if arrived:
                        home, arrived = settle(arrived), []
                    if home and parts[start] != part:
                        yield from finish(home)
                        home = None
                    part = parts[start]
                if own[start]:
                    arrived.append((nodes, vectors, copies.to_numpy()))
                elif home:
                    yield pairs(home, nodes, home.meet(vectors, copies.to_numpy()))
        if arrived:
            home = settle(arrived)
        if home:
            yield from finish(home)
    return find


def _split(crowded: DataFrame, level: int, min_cosine: float, cell_rows: int) -> DataFrame:
    """Split regions into cells around pivots of their own, at most some MAX_PIVOTS each.

    A region's vectors are shared out to several tasks, and its pivots go to each of these.
    """
    rarity = F.greatest(F.lit(cell_rows), F.ceil(F.col("owned") / MAX_PIVOTS))
    picked = crowded.where(F.col("own") & (F.pmod(F.xxhash64("node", F.lit(SEED + level)), rarity) == 0))
    pivots = picked.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    shared = crowded.withColumn("share", F.pmod(F.xxhash64("node", F.lit(SEED - 1)), "shares"))
    rows = shared.withColumn("pivot", F.lit(False)).unionByName(pivots.withColumn("pivot", F.lit(True)))
    rows = rows.withColumn("part", F.xxhash64("region", "share"))
    schema = rows.selectExpr("*", "CAST(NULL AS int) AS home", "CAST(NULL AS array<int>) AS cells").schema
    placed = rows.repartition("part").sortWithinPartitions("part", F.desc("pivot")).mapInArrow(_cells(min_cosine), schema)
    return placed.withColumn("cell", F.explode("cells")).select(
        F.xxhash64("region", "cell").alias("region"), (F.col("own") & (F.col("cell") == F.col("home"))).alias("own"),
        F.col("owned").alias("before"), "node", "vector", "copies")


def _meetings(nodes: DataFrame, scratch: Scratch, min_cosine: float, cell_rows: int) -> DataFrame:
    """Every vector once for each part of each cell it goes to; ``own`` marks the one where it is at home.

    All vectors of a label and length start as one region.  Regions are split while more than
    ``cell_rows`` vectors are at home there and the last split at least halved them.
    """
    placed = nodes.select(F.xxhash64("label", "length").alias("region"), F.lit(True).alias("own"),
                          F.lit(None).cast("long").alias("before"), "node", "vector", "copies")
    settled = None
    for level in count(1):
        sizes = scratch.table(placed.groupBy("region").agg(
            F.count_if("own").alias("owned"), F.ceil(F.count("*") / cell_rows).alias("shares"),
            F.first("before").alias("before")).where("owned > 0").select(
            "region", "owned", "shares",
            ((F.col("owned") > cell_rows) & F.coalesce(2 * F.col("owned") <= F.col("before"), F.lit(True))).alias("crowded")))
        sized = placed.drop("before").join(sizes, "region")
        done = sized.where("NOT crowded")
        settled = done if settled is None else settled.union(done)
        if sizes.where("crowded").isEmpty():
            break
        placed = scratch.table(_split(sized.where("crowded").drop("crowded"), level, min_cosine, cell_rows))
    # a cell still crowded has several parts, each with its share of the vectors at home and all others as visitors
    parts = F.ceil(F.col("owned") / cell_rows)
    sent = settled.withColumn("parts", parts).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    own = F.col("own") & (F.pmod(F.xxhash64("node", F.lit(SEED - 2)), "parts") == F.col("share"))
    return sent.select(F.xxhash64("region", "share").alias("part"), own.alias("own"), "node", "vector", "copies")


def linked_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", min_cosine: float = MIN_COSINE,
                   cell_rows: int = CELL_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``.

    Rows link if their labels are equal and not null and their vectors' cosine is at least
    ``min_cosine``.  component_id is the smallest id reachable by links, and ``kept`` marks it.
    Vectors that are null, zero or hold null or non-finite components link with nothing, and only
    vectors of equal length are compared.  Rows of equal label and vector are one node with its
    copies, which link with each other.  Other columns are ignored.  ``cell_rows`` changes only
    how the work is split.
    """
    vector, label = F.col(vector_column), F.col(label_column)
    node = F.when(comparable(vector) & label.isNotNull(), F.xxhash64(label, vector))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), label.cast("string").alias("label"),
                          vector.alias("vector"), node.alias("node"))
    with Scratch(vectors.sparkSession, "embedding-duplicates") as scratch:
        nodes = scratch.table(rows.where("node IS NOT NULL").groupBy("node").agg(
            F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"),
            F.min("vec_id").alias("least")).select(
            "node", "label", F.size("vector").alias("length"), "vector", "copies", "least"))
        meetings = _meetings(nodes.drop("least"), scratch, min_cosine, cell_rows)
        found = scratch.table(meetings.repartition("part").sortWithinPartitions("part", F.desc("own")).mapInArrow(
            _find_links(min_cosine), "node long, links long, other long"))
        groups = scratch.table(connected_components(
            scratch, found.where("node != other").select(F.col("node").alias("a"), F.col("other").alias("b"))))
        least = groups.join(nodes, "node").groupBy("component").agg(F.min("least").alias("first"))
        links = found.where("links IS NOT NULL").select("node", "links")
        known = scratch.table(nodes.select("node", "copies", "least").join(groups, "node", "left").join(
            least, "component", "left").join(links, "node", "left").select(
            "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("first", "least").alias("component_id")))
        out = rows.select("vec_id", "node").join(known, "node", "left").select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"))
        return scratch.result(out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings of equal label."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))
