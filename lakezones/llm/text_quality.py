"""A quality score for whole texts by a factorisation machine.

Features are hashed words, statistics of a text's structure, and its length.  Beside a weight
for each feature the machine has a short vector for each, whose products weigh all pairs of
features.  The sum over pairs is half the difference between the square of the sum and the sum
of squares, so a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakezones.llm.words import Words, find_words, slices
from lakezones.sources.tables import read_table

WORD_FEATURES = 1 << 16
FACTORS = 8
MAX_SAMPLE = 6000
"""Labelled documents that the machine is fitted on, at most; picked by a hash of their id."""

EPOCHS = 12
RATE = 0.05
PENALTY = 1e-4
SEED = 7

MIN_SCORE = 0.5

_KINDS = np.zeros((7, 256), dtype=np.int8)
for _row, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), range(128, 256), b"!#$%&*|<>{}=_~^@",
                               b".,;:?'\"()-", b"\n")):
    _KINDS[_row, list(_bytes)] = 1
STATISTICS = len(_KINDS) + 6


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray


class Features(NamedTuple):
    """Sparse rows: text i has the entries first[i] to first[i + 1]."""

    first: np.ndarray
    index: np.ndarray
    value: np.ndarray
    statistics: np.ndarray


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return np.diff(total[first])


def features(texts: pa.Array) -> Features:
    found = find_words(texts)
    counts = np.diff(found.first)
    owner = np.repeat(np.arange(len(texts)), counts)
    cells, times = np.unique(owner * WORD_FEATURES + (found.hashes & np.uint64(WORD_FEATURES - 1)).astype(np.int64),
                             return_counts=True)
    first = np.searchsorted(cells, np.arange(len(texts) + 1) * WORD_FEATURES)
    value = np.log1p(times)
    norm = np.sqrt(_sums(value * value, first))
    value = value / np.repeat(np.maximum(norm, 1e-9), np.diff(first))
    return Features(first, cells % WORD_FEATURES, value, _statistics(texts, found, owner, np.diff(first)))


def _statistics(texts: pa.Array, found: Words, owner: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    lengths = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    words = np.maximum(np.diff(found.first), 1)
    size = np.maximum(lengths, 1)
    same = np.zeros(len(found.hashes))
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
    spans = (found.ends - found.starts).astype(float)
    shares = [_sums(kind[found.data], offsets) / size for kind in _KINDS]
    return np.stack([*shares, np.log1p(lengths), np.log1p(np.diff(found.first)), distinct / words,
                     _sums(same, found.first) / words, _sums(spans, found.first) / words,
                     np.sqrt(_sums(spans * spans, found.first) / words)], axis=1)


def _rows(machine: Machine, rows: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of all rows with the scaled statistics put behind the words."""
    scaled = np.clip((rows.statistics - machine.centre) / machine.scale, -4, 4) / np.sqrt(STATISTICS)
    counts = np.diff(rows.first)
    first = np.concatenate([[0], np.cumsum(counts + STATISTICS)])
    index, value = np.empty(first[-1], dtype=np.int64), np.empty(first[-1])
    tail = first[1:, None] - STATISTICS + np.arange(STATISTICS)
    index[tail], value[tail] = WORD_FEATURES + np.arange(STATISTICS), scaled
    words = np.ones(first[-1], dtype=bool)
    words[tail] = False
    index[words], value[words] = rows.index, rows.value
    return first, index, value


def _forward(machine: Machine, first: np.ndarray, index: np.ndarray, value: np.ndarray):
    part = machine.factors[index] * value[:, None]
    total = np.add.reduceat(part, first[:-1], axis=0)
    squares = np.add.reduceat((part * part).sum(axis=1), first[:-1])
    linear = np.add.reduceat(machine.weights[index] * value, first[:-1])
    raw = machine.bias + linear + 0.5 * ((total * total).sum(axis=1) - squares)
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30))), total, part


def fit(rows: Features, labels: np.ndarray) -> Machine:
    """Fit by stochastic gradient descent with a step size for each parameter."""
    rng = np.random.default_rng(SEED)
    count = WORD_FEATURES + STATISTICS
    centre = rows.statistics.mean(axis=0) if len(labels) else np.zeros(STATISTICS)
    scale = rows.statistics.std(axis=0) + 1e-6 if len(labels) else np.ones(STATISTICS)
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(count), rng.normal(0, 0.05, (count, FACTORS)),
                      centre, scale)
    first, index, value = _rows(machine, rows)
    past_w, past_v = np.full(count, 1e-3), np.full((count, FACTORS), 1e-3)
    for _ in range(EPOCHS if len(labels) else 0):
        order = rng.permutation(len(labels))
        for begin in range(0, len(order), 64):
            some = order[begin : begin + 64]
            lengths = first[some + 1] - first[some]
            cuts = np.concatenate([[0], np.cumsum(lengths)])
            at = np.arange(cuts[-1]) - np.repeat(cuts[:-1] - first[some], lengths)
            i, x = index[at], value[at]
            score, total, part = _forward(machine, cuts, i, x)
            error = np.repeat(score - labels[some], lengths) / len(some)
            slope_v = error[:, None] * x[:, None] * (np.repeat(total, lengths, axis=0) - part)
            hit, which = np.unique(i, return_inverse=True)
            w, v = np.bincount(which, error * x), np.zeros((len(hit), FACTORS))
            for k in range(FACTORS):
                v[:, k] = np.bincount(which, slope_v[:, k])
            w += PENALTY * machine.weights[hit]
            v += PENALTY * machine.factors[hit]
            past_w[hit] += w * w
            past_v[hit] += v * v
            machine.weights[hit] -= RATE * w / np.sqrt(past_w[hit])
            machine.factors[hit] -= RATE * v / np.sqrt(past_v[hit])
            machine = machine._replace(bias=machine.bias - RATE * float((score - labels[some]).mean()))
    return machine


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 0):
            found = features(part.column(0))
            lists = [found.index.astype(np.int32), found.value.astype(np.float32)]
            offsets = pa.array(found.first.astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                part.column(1), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists),
                pa.array(list(found.statistics), pa.list_(pa.float64()))],
                names=["label", "index", "value", "statistics"])


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", max_sample: int = MAX_SAMPLE) -> Machine:
    """Fit a machine on at most about ``max_sample`` labelled documents.

    ``labels`` has one row (id, 0 or 1) for each labelled document; null labels are ignored.
    Without labels every text scores one half.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    share = min(1.0, max_sample / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
              .join(F.broadcast(picked), "id").select("text", "label")
              .mapInArrow(_sample, "label int, index array<int>, value array<float>, statistics array<double>")
              .toArrow())
    lists = [sample.column(i).combine_chunks() for i in (1, 2)]
    sizes = np.array([len(x) for x in lists[0]], dtype=np.int64)
    rows = Features(np.concatenate([[0], np.cumsum(sizes)]), lists[0].flatten().to_numpy().astype(np.int64),
                    lists[1].flatten().to_numpy().astype(float),
                    np.array(sample.column(3).to_pylist(), dtype=float).reshape(-1, STATISTICS))
    return fit(rows, np.array(sample.column(0).to_pylist(), dtype=float))


def with_scores(documents: DataFrame, machine: Machine, text_column: str = "text",
                score_column: str = "score") -> DataFrame:
    """All rows and columns of ``documents`` with a score from 0 to 1 added, in one pass.

    Null texts score as empty ones.  An own column of the score's name is replaced.  The machine goes to every task; its size is fixed.
    """
    documents = documents.drop(score_column)
    shared = documents.sparkSession.sparkContext.broadcast(machine)
    text = documents.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                scores = _forward(shared.value, *_rows(shared.value, features(part.column(text))))[0]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)],
                                                 names=[*part.schema.names, score_column])

    return documents.mapInArrow(score, T.StructType([*documents.schema.fields,
                                                     T.StructField(score_column, T.DoubleType())]))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a third of the ids is never learnt from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))
    scored = with_scores(documents, train(documents, labels))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
