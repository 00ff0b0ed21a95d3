"""Packing of documents into training sequences of several permitted lengths.

Each task packs its own share of the texts, some tens of thousands of pieces at a time, by
best fit: the longest piece first, each into the sequence it leaves least room in.  When none
fits, a new sequence opens, of the permitted length that costs least for each word that it
can hold: for every length, the pieces still to come are tried in the room that it would have.
At the end every sequence shrinks to the shortest permitted length that still holds its contents.
Small pieces may run out before all sequences are full, so this is done with all lengths to open, then
without the shortest ones, and the cheapest packing stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.words import find_words, slices
from lakezones.sources.tables import read_table

LENGTHS = (512, 1024, 2048, 4096, 8192)
"""Permitted sequence lengths, in words."""

SEQUENCE_COST = 64
"""Fixed cost of a sequence, in words, on top of its length."""

ATTENTION_WORDS = 100_000
"""Length at which attention, whose cost grows with the square, costs as much as all else."""

BLOCK_PIECES = 50_000
"""Pieces packed together: enough that sequences left half empty at a block's end don't count."""


def cost(length: float | np.ndarray) -> float | np.ndarray:
    """What training on a sequence of this length costs, in words."""
    return SEQUENCE_COST + length + length * length / ATTENTION_WORDS


def _filled(sizes: list[int], at: int, room: int) -> int:
    """Words that pieces from ``at`` on put into a room, largest first; ``sizes`` are negative and ascend."""
    left = room
    while left and (at := bisect_left(sizes, -left, at)) < len(sizes):
        left += sizes[at]
        at += 1
    return room - left


def pack(pieces: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit packing: each piece's sequence and its place there, and each sequence's length."""
    lengths = sorted(lengths)
    packings = [_best_fit(pieces, lengths, lengths[shortest:]) for shortest in range(len(lengths))]
    return min(packings, key=lambda packing: cost(packing[2].astype(float)).sum())


def _best_fit(pieces: np.ndarray, lengths: list[int], to_open: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sequence, place = np.zeros(len(pieces), dtype=np.int64), np.zeros(len(pieces), dtype=np.int64)
    room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]  # open sequences by their room
    rooms = 0  # bit r is set while a sequence has the room r
    filled: list[int] = []
    opened: list[int] = []
    order = np.argsort(-pieces, kind="stable")
    sizes = (-pieces[order]).tolist()

    def per_word(length: int) -> float:
        held = size + _filled(sizes, done + 1, length - size)
        return cost(lengths[bisect_left(lengths, held)]) / held

    for done, i in enumerate(order.tolist()):
        size = -sizes[done]
        fitting = rooms >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            at = room[free].pop()
            if not room[free]:
                rooms ^= 1 << free
        else:
            at = len(filled)
            free = min(to_open[bisect_left(to_open, size) :], key=per_word)
            filled.append(0)
            opened.append(free)
        sequence[i], place[i] = at, filled[at]
        filled[at] += size
        free -= size
        if free:
            room[free].append(at)
            rooms |= 1 << free
    held = np.array(filled, dtype=np.int64)
    return sequence, place, np.array(lengths, dtype=np.int64)[np.searchsorted(lengths, held)]


def _pack_texts(lengths: Sequence[int]):
    longest = max(lengths)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 36
        held: list[tuple[pa.Array, np.ndarray]] = []
        count = 0
        for batch in batches:
            for part in slices(batch, 1):
                sizes = np.diff(find_words(part.column(1)).first)
                held.append((part.column(0), sizes))
                count += int((sizes // longest + 1).sum())
                if count >= BLOCK_PIECES:
                    rows = block(held, base)
                    base += len(rows)
                    yield rows
                    held, count = [], 0
        if held:
            yield block(held, base)

    def block(held: list[tuple[pa.Array, np.ndarray]], base: int) -> pa.RecordBatch:
        ids, sizes = pa.concat_arrays([h[0] for h in held]), np.concatenate([h[1] for h in held])
        parts = -(-sizes // longest)
        owner = np.repeat(np.arange(len(sizes)), parts)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * longest
        pieces = np.minimum(sizes[owner] - start, longest)
        sequence, place, capacity = pack(pieces, lengths)
        return pa.RecordBatch.from_arrays(
            [pa.array(base + sequence), pa.array(capacity[sequence]) if len(pieces) else pa.array([], pa.int64()),
             pa.array(place), ids.take(pa.array(owner)), pa.array(start), pa.array(pieces)],
            names=["sequence_id", "capacity", "place", "doc_id", "first_word", "n_words"])
    return packed


def pack_documents(documents: DataFrame, lengths: Sequence[int] = LENGTHS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Where each piece of each text goes: one row a piece, with all words in exactly one piece.

    sequence_id and its permitted length ``capacity``; ``place``, the words before the piece in its
    sequence; doc_id, ``first_word`` and ``n_words``, the piece's words.  Only texts longer than the
    longest sequence are cut.  Null and blank texts have no piece; repeated rows have pieces of their
    own; other columns are ignored.  There is no shuffle: sequences hold texts of one input partition.
    """
    return documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text")).mapInArrow(
        _pack_texts(tuple(lengths)),
        "sequence_id long, capacity long, place long, doc_id long, first_word long, n_words long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 512 to 8192 words."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
