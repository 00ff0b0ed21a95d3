"""Removal of passages that occur more than once anywhere in a corpus.

A window is a run of WINDOW_WORDS consecutive words of one document.  Every word inside a
window that also starts somewhere else is removed, from all places alike.

Windows are not counted one by one.  Each window has an anchor, the run of ANCHOR_WORDS
words inside it with the smallest hash (the leftmost of equals), so equal windows have equal
anchors, and neighbouring windows mostly share theirs.  Each partition counts its anchors in
a count-min sketch; the merged sketch never gives a window less than its true count, so a
window estimated at one is unique and needs no further work.  A second pass groups the others
exactly: first whole segments (all windows of one anchor at one place), then, only where
segments of one anchor differ, single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakezones.llm.scratch import Scratch
from lakezones.llm.words import find_words, mix, powers, run_hashes, slices
from lakezones.sources.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 16

SKETCH_ROWS = 2
CELLS_PER_BYTE = 1 / 8
"""Sketch width for each byte of text: some eight cells for each anchor."""

MAX_CELLS = 1 << 29
"""Widest sketch row: its repeat bits, which every task gets, are 64 MB a row at most.  Past
the text this suits (4 GB) estimates grow looser: more windows reach the exact pass, whose
answer doesn't depend on the sketch."""

BLOCK_CELLS = 1 << 20
_FLUSH_ANCHORS = 1 << 21


class _Segments:
    """The segments of a slice of texts, each the windows that share one anchor occurrence."""

    def __init__(self, texts: pa.Array, window: int) -> None:
        anchor = min(ANCHOR_WORDS, window)
        self.words = find_words(texts)
        hashes, first = self.words.hashes, self.words.first
        count = max(0, len(hashes) - window + 1)
        grams = run_hashes(hashes, anchor)
        # the leftmost smallest gram of each window: hash above, place below
        least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        reach, wanted = 1, window - anchor + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            least = np.minimum(least[: len(least) - step], least[step:])
            reach += step
        at = (least[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        owner = np.searchsorted(first, np.arange(count), side="right") - 1
        whole = np.arange(count) + window <= first[owner + 1]
        new = np.ones(count, dtype=bool)
        new[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
        begins = np.flatnonzero(new & whole)
        # a segment ends where the next begins or where its text has no more windows
        ends = np.append(np.flatnonzero(new), count)
        ends = ends[np.searchsorted(ends, begins, side="right")] if len(begins) else begins
        self.begins, self.owner = begins, owner[begins]
        self.ends = np.minimum(ends, first[self.owner + 1] - window + 1)
        self.anchors = grams[at[begins]]
        self.offsets = at[begins] - begins


def _cells(anchors: np.ndarray, row: int, width: int) -> np.ndarray:
    shift = np.uint64(64 - width.bit_length() + 1)
    return (mix(anchors + np.uint64(row + 1)) >> shift).astype(np.int64)


def _count(width: int, window: int):
    """Sketch each partition: for each block of cells those hit, twice if hit more than once."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, 0):
                held.append(_Segments(part.column(0), window).anchors)
                size += len(held[-1])
                if size >= _FLUSH_ANCHORS:
                    yield from emit(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield from emit(np.concatenate(held))

    def emit(anchors: np.ndarray) -> Iterator[pa.RecordBatch]:
        for row in range(SKETCH_ROWS):
            cells, hits = np.unique(_cells(anchors, row, width), return_counts=True)
            cells = np.repeat(cells, np.minimum(hits, 2))
            blocks = np.unique(cells // BLOCK_CELLS)
            cuts = np.searchsorted(cells, blocks * BLOCK_CELLS)
            parts = np.split((cells % BLOCK_CELLS).astype(np.uint32), cuts[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks + row * max(1, width // BLOCK_CELLS), pa.int64()),
                 pa.array([p.tobytes() for p in parts], pa.binary())], names=["block", "cells"])
    return sketch


def _merge(width: int):
    """Add up the partitions' sketches, sorted by block, and keep a bit for each cell hit twice."""
    size = min(width, BLOCK_CELLS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, hits = None, None
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if block != now:
                    if now is not None:
                        yield packed(now, hits)
                    now, hits = block, np.zeros(size, dtype=np.uint8)
                found, more = np.unique(np.frombuffer(cells.as_buffer(), np.uint32), return_counts=True)
                hits[found] = np.minimum(hits[found] + more, 2)
        if now is not None:
            yield packed(now, hits)

    def packed(block: int, hits: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array(
            [np.packbits(hits > 1).tobytes()], pa.binary())], names=["block", "bits"])
    return merge


def _suspects(width: int, window: int, repeated):
    """Segments of windows that the sketch estimates at two or more, with each window's hash."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for batch in batches:
            for part in slices(batch, 1):
                found = _Segments(part.column(1), window)
                hit = np.ones(len(found.anchors), dtype=bool)
                for row in range(SKETCH_ROWS):
                    cells = _cells(found.anchors, row, width)
                    hit &= (bits[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
                begins, ends, owner = found.begins[hit], found.ends[hit], found.owner[hit]
                windows = run_hashes(found.words.hashes, window)
                lengths = ends - begins
                offsets = np.zeros(len(begins) + 1, dtype=np.int64)
                np.cumsum(lengths, out=offsets[1:])
                inside = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - begins, lengths)
                hashes = windows[inside]
                # a segment is all its windows in order, and where its anchor lies
                sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
                order = powers(0xD1342543DE82EF95, window + 1)[np.arange(len(hashes)) - np.repeat(offsets[:-1], lengths)]
                np.cumsum(hashes * order, out=sums[1:])
                shape = found.offsets[hit].astype(np.uint64) << np.uint64(32) | lengths.astype(np.uint64)
                segment = mix(sums[offsets[1:]] - sums[offsets[:-1]] + mix(shape))
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.anchors[hit].view(np.int64)), pa.array(segment.view(np.int64)),
                    part.column(0).take(pa.array(owner)),
                    pa.array((begins - found.words.first[owner]).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    names=["anchor", "segment", "ref", "start", "windows"])
    return select


def repeated_windows(scratch: Scratch, texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(ref, spans): for each text with repeated windows, their (start, count) runs.

    ``texts`` has the columns ref (long, one for each row) and text.
    """
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    width = 1 << min(MAX_CELLS.bit_length() - 1, max(10, int(size * CELLS_PER_BYTE).bit_length()))
    merged = (texts.select("text").mapInArrow(_count(width, window), "block long, cells binary")
              .repartition("block").sortWithinPartitions("block")
              .mapInArrow(_merge(width), "block long, bits binary").collect())
    per_row = max(1, width // BLOCK_CELLS)
    bits = np.zeros((SKETCH_ROWS, per_row, min(width, BLOCK_CELLS) // 8), dtype=np.uint8)
    for block, packed in merged:
        bits[block // per_row, block % per_row] = np.frombuffer(packed, np.uint8)
    repeated = scratch.spark.sparkContext.broadcast(bits.reshape(SKETCH_ROWS, -1))
    found = scratch.table(texts.select("ref", "text").mapInArrow(
        _suspects(width, window, repeated),
        "anchor long, segment long, ref long, start int, windows array<long>"))
    repeated.unpersist()

    shared = (found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("segment").alias("low"),
                                          F.max("segment").alias("high")).where("n > 1")
              .select("anchor", (F.col("low") != F.col("high")).alias("mixed")))
    met = found.join(shared.hint("merge"), "anchor")
    alike = met.where("NOT mixed").select("ref", "start", F.size("windows").alias("count"))
    single = scratch.table(met.where("mixed").select(
        "anchor", "ref", "start", F.posexplode("windows").alias("place", "window")))
    twice = single.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1")
    differing = single.join(twice, ["anchor", "window"]).select(
        "ref", (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("count"))
    return alike.union(differing).groupBy("ref").agg(
        F.collect_list(F.struct("start", "count")).alias("spans"))


def _strip(text: int, spans: int, window: int):
    """Replace each text by its words outside all spans, joined by one space."""
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                kept, totals, removed = [], [], []
                for value, runs in zip(part.column(text), part.column(spans), strict=True):
                    words = value.as_buffer().to_pybytes().split() if value.is_valid else []
                    totals.append(len(words))
                    if runs.is_valid:
                        starts = runs.values.field(0).to_numpy()
                        change = np.zeros(len(words) + 1, dtype=np.int64)
                        np.add.at(change, starts, 1)
                        np.add.at(change, starts + runs.values.field(1).to_numpy() + window - 1, -1)
                        words = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
                    removed.append(totals[-1] - len(words))
                    kept.append(b" ".join(words))
                columns = [c for i, c in enumerate(part.columns) if i != spans]
                columns[text] = pa.array(kept, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                    names=[*(n for i, n in enumerate(part.schema.names) if i != spans), "_words", "_removed"])
    return strip


def strip_repeats(documents: DataFrame, text_column: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """All documents with repeated passages removed from their texts, and two columns more.

    ``_words`` counts a text's words, ``_removed`` those removed.  Windows are judged on the
    input, so every occurrence goes, the first included, and a repeat within one text counts.
    Kept words are joined by one space.  Null and blank texts become empty; texts shorter than
    a window stay.  Repeated rows are repeats like any other.  Other columns pass unchanged, whatever
    their names; own columns ``_words`` and ``_removed`` are replaced.
    """
    documents = documents.drop("_words", "_removed")
    ids = [F.col(c).cast("string") for c in documents.columns if c != text_column and
           isinstance(documents.schema[c].dataType, T.AtomicType)]
    # rows of equal columns share a ref, and rightly so: they have the same windows
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_column] or [F.lit(0).alias("none")]
    keyed = documents.select(F.struct(*others).alias("own"), F.col(text_column).alias("text"),
                             F.xxhash64(F.array(*ids), F.col(text_column)).alias("ref"))
    with Scratch(documents.sparkSession, "repeated-passages") as scratch:
        spans = scratch.result(repeated_windows(scratch, keyed.select("ref", "text"), window))
    joined = keyed.join(spans.hint("merge"), "ref", "left").select("own", "text", "spans")
    schema = T.StructType([joined.schema["own"], joined.schema["text"], T.StructField("_words", T.LongType()),
                           T.StructField("_removed", T.LongType())])
    return joined.mapInArrow(_strip(1, 2, window), schema).select(
        *[F.col("text").alias(c) if c == text_column else F.col(f"own.`{c}`") for c in documents.columns], "_words", "_removed")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document as parts of repeated passages, and a digest of the rest."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return strip_repeats(documents).select(
        "doc_id", F.col("_words").alias("n_words"), F.col("_removed").alias("n_removed"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
