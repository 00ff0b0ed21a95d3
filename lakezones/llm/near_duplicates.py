"""Near-duplicate documents by similarity sketches, banding and exact comparison.

Each distinct set of word shingles is sketched by fast similarity sketching: every
shingle is thrown into a random coordinate, round after round, and a coordinate keeps
the smallest value of the earliest round that reached it.  After as many rounds as
coordinates, each further round aims at one coordinate, so all of them fill, and the
share of equal coordinates concentrates around the Jaccard similarity.  Sets that agree
on all coordinates of one band become candidates, and candidates are linked only if
their full sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.components import connected_components
from lakezones.llm.scratch import Scratch
from lakezones.llm.words import find_words, mix, powers, run_hashes, slices
from lakezones.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80

BANDS = 40
BAND_ROWS = 6
"""40 bands of 6 coordinates miss a pair of similarity 0.8 about 5 times in a million."""

BLOCK_TEXTS = 128
"""Texts in a block of the exact comparison."""

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``words`` words, hashed and sorted, letters A-Z folded.

    A text of fewer words has its whole sequence as its one shingle; one without words, none.
    """
    found = find_words(texts, lower=True)
    runs = run_hashes(found.hashes, words)
    sets = []
    for begin, end in zip(found.first[:-1], found.first[1:], strict=True):
        if end - begin >= words:
            sets.append(np.unique(runs[begin : end - words + 1]))
        else:
            sets.append(run_hashes(found.hashes[begin:end], end - begin) if end > begin else runs[:0])
    return sets


def sketch(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` values for each set; sets must not be empty."""
    out = np.full(len(sets) * coordinates, _EMPTY)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    seeds = mix(powers(0xD1342543DE82EF95, 2 * coordinates))
    for turn in range(2 * coordinates):
        hashed = mix(values ^ seeds[turn])
        if turn < coordinates:
            at = ((hashed >> np.uint64(32)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
        else:
            at = turn - coordinates
        # earlier rounds win: the round fills the upper bits
        np.minimum.at(out, owner * coordinates + at,
                      np.uint64(turn) << np.uint64(50) | mix(hashed) >> np.uint64(14))
        open_sets = (out.reshape(-1, coordinates) == _EMPTY).any(axis=1)
        rest = open_sets[owner]
        owner, values = owner[rest], values[rest]
        if not len(owner):
            break
    return out.reshape(-1, coordinates)


def _band_keys(sketches: np.ndarray) -> np.ndarray:
    """A hash of each band's coordinates, different for equal values in different bands."""
    parts = sketches.reshape(len(sketches), BANDS, BAND_ROWS)
    salted = mix(parts + np.arange(BANDS, dtype=np.uint64)[None, :, None])
    return mix((salted * powers(0x9E3779B97F4A7C15, BAND_ROWS)).sum(axis=2, dtype=np.uint64))


def _signatures(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                sets = shingle_sets(part.column(2), shingle_words)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                filled = np.flatnonzero(sizes)
                nodes = np.zeros(len(sets), dtype=np.int64)
                keys = np.zeros((0, BANDS), dtype=np.uint64)
                if len(filled):
                    nodes[filled] = [mix(s).sum(dtype=np.uint64).astype(np.int64) for s in sets if len(s)]
                    keys = _band_keys(sketch([s for s in sets if len(s)], BANDS * BAND_ROWS))
                offsets = np.zeros(len(sets) + 1, dtype=np.int32)
                np.cumsum((sizes > 0) * BANDS, out=offsets[1:])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(sizes),
                    pa.array(nodes, mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))],
                    names=["doc_id", "text_key", "n_shingles", "node", "bands"])
    return sign


def _similar(left: int | np.ndarray, right: int | np.ndarray, both: int | np.ndarray, min_percent: int):
    return 100 * both >= min_percent * (left + right - both)


def _compare_pairs(shingle_words: int, min_percent: int):
    """Keep the pairs (a, b, text, text) whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                linked = [_similar(len(left), len(right), len(np.intersect1d(left, right, assume_unique=True)),
                                   min_percent)
                          for left, right in zip(shingle_sets(part.column(2), shingle_words),
                                                 shingle_sets(part.column(3), shingle_words), strict=True)]
                yield part.select([0, 1]).filter(pa.array(linked, pa.bool_()))
    return compare


def _compare_blocks(shingle_words: int, min_percent: int):
    """The links between each text of the left block and each of the right."""
    def links(left: pa.StructScalar, right: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        sets = shingle_sets(right.values.field(1), shingle_words)
        nodes = right.values.field(0).to_numpy()
        lengths = np.array([len(s) for s in sets])
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        found = []
        for node, own in zip(left.values.field(0).to_numpy(), shingle_sets(left.values.field(1), shingle_words),
                             strict=True):
            begin = np.searchsorted(values, own)
            count = np.searchsorted(values, own, side="right") - begin
            hits = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - begin, count)
            both = np.bincount(owner[hits], minlength=len(sets))
            met = nodes[_similar(len(own), lengths, both, min_percent) & (nodes != node)]
            found.append((np.full(len(met), node), met))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1), strict=True):
                a, b = links(left, right)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b), pa.int64()),
                                                  pa.array(np.maximum(a, b), pa.int64())], names=["a", "b"])
    return compare


def _may_link(n: Column, m: Column, min_percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(n, m) >= min_percent * F.greatest(n, m)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Groups of documents linked by similar shingle sets, directly or through others.

    Returns one row for each input row: doc_id, text_key (hash of the text), n_shingles,
    component_id (the smallest id in its group), representative (whether the row is the one
    of its group to keep; exact repeats of that row, id included, are all marked).

    Documents of equal shingle sets are one node, so copies are never compared, and a large
    group of near copies isn't expanded into pairs (see ``_link``).  Null and blank texts link with nothing.  A null id is
    never a group's smallest unless the group has no other; other columns are ignored.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                              F.xxhash64(F.col(text_column)).alias("text_key"),
                              F.col(text_column).cast("string").alias("text"))
    with Scratch(spark, "near-duplicates") as scratch:
        signed = scratch.table(source.mapInArrow(
            _signatures(shingle_words),
            "doc_id long, text_key long, n_shingles long, node long, bands array<long>"))
        best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
        nodes = signed.where("node IS NOT NULL").groupBy("node").agg(
            best.alias("best"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
        entries = nodes.select("node", "n", F.explode("bands").alias("key"))
        shared = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
        members = scratch.table(entries.join(shared.select("key"), "key"))
        wanted = members.select("node").distinct().join(
            signed.where("node IS NOT NULL").groupBy("node").agg(best.alias("best")), "node")
        wanted = wanted.select("node", "best.doc_id", "best.text_key")
        texts = scratch.table(
            source.join(wanted.hint("merge"), source.doc_id.eqNullSafe(wanted.doc_id)
                        & (source.text_key == wanted.text_key))
            .select("node", "text").dropDuplicates(["node"]))
        groups = _link(scratch, members, texts, shingle_words, min_percent)
        # the smallest document of each group, found from one row a node
        labelled = (signed.where("node IS NOT NULL").groupBy("node").agg(best.alias("best"))
                    .join(groups, "node", "left")
                    .select("node", "best", F.coalesce("component", "node").alias("component")))
        labelled = scratch.table(labelled)
        firsts = labelled.groupBy("component").agg(F.min("best").alias("first"))
        known = labelled.join(firsts, "component").select("node", "first")
        out = signed.select("doc_id", "text_key", "n_shingles", "node").join(known, "node", "left")
        return scratch.result(out.select(
            "doc_id", "text_key", "n_shingles",
            F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
            (F.col("node").isNull() | (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                                       & (F.col("text_key") == F.col("first.text_key")))).alias("representative")))


def _link(scratch: Scratch, members: DataFrame, texts: DataFrame, shingle_words: int,
          min_percent: int) -> DataFrame:
    """(node, component) of the nodes with links, from buckets (key, node, n).

    First every member of a bucket is compared to its centre, the member that meets most others
    over all buckets, and what is linked becomes one component.  Of most groups that settles
    everything.  Members that their bucket's main component didn't take in are then compared to
    that component and to each other, block by block, so no candidate pair stays undecided.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("size"))
    weights = members.join(sizes, "key").groupBy("node").agg(F.sum("size").alias("weight"))
    centres = members.join(weights, "node").groupBy("key").agg(
        F.max(F.struct("weight", "node", "n")).alias("centre"))
    pairs = scratch.table(
        members.join(centres, "key")
        .where((F.col("node") != F.col("centre.node")) & _may_link(F.col("n"), F.col("centre.n"), min_percent))
        .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
        .distinct())
    links = scratch.table(
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(_compare_pairs(shingle_words, min_percent), "a long, b long"))
    groups = connected_components(scratch, links)
    state = scratch.table(members.join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component")))

    parts = state.groupBy("key", "component").agg(F.count("*").alias("size"))
    main = parts.groupBy("key").agg(F.max(F.struct("size", "component")).alias("main"),
                                    F.count("*").alias("parts")).where("parts > 1")
    left_out = scratch.table(
        state.join(main.select("key", F.col("main.component").alias("main")), "key")
        .where("component != main").select("main", "node").distinct())
    several = left_out.groupBy("main").agg(F.count("*").alias("size"))
    taken_in = state.select(F.col("component").alias("main"), "node").distinct().join(
        several.select("main"), "main", "left_semi")
    others = taken_in.union(left_out.join(several.where("size > 1").select("main"), "main", "left_semi"))
    tiles = _blocks(left_out, texts, "left").join(_blocks(others, texts, "right"), "main")
    more = scratch.table(tiles.select("left", "right").mapInArrow(
        _compare_blocks(shingle_words, min_percent), "a long, b long"))
    return scratch.table(connected_components(scratch, links.union(more)))


def _blocks(nodes: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    """(main, name): the texts of each main component's nodes in blocks of about BLOCK_TEXTS."""
    counts = nodes.groupBy("main").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    return (nodes.join(counts, "main").join(texts, "node")
            .groupBy("main", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
            .agg(F.collect_list(F.struct("node", "text")).alias(name)).drop("block"))


def one_of_each_group(documents: DataFrame, **options: object) -> DataFrame:
    """The documents with one row of each group of near duplicates, all columns kept.

    Options are those of ``near_duplicates``.  Exact repeats of a kept row collapse into it.
    """
    id_column, text_column = options.get("id_column", "doc_id"), options.get("text_column", "text")
    kept = near_duplicates(documents, **options).where("representative").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key")).distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"),
                            F.xxhash64(F.col(text_column)).alias("key"))
    joined = rows.join(kept.hint("merge"), F.col("id").eqNullSafe(F.col("_kept_id")) & (F.col("key") == F.col("_kept_key")))
    return joined.dropDuplicates(["id", "key"]).select("row.*")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents, on pairs of words at a similarity of 0.8."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
