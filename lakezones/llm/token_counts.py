"""Token counts of whole texts under a unigram vocabulary.

A text is cut at white space, and each word is split into the pieces whose scores add up
highest, as unigram tokenizers do.  The distinct words of a slice of texts are taken in
order, which walks their trie depth first: the best scores of a shared prefix are computed
once and stay on the stack for every word below it.  Counts of finished words are kept for
the next slices of the task.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.words import find_words, slices
from lakezones.sources.tables import read_table

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
"""How much worse than the worst piece a character outside the vocabulary scores."""

KEPT_WORDS = 1 << 20
"""Words whose counts a task remembers; when there are more it starts afresh."""


def ranked_vocabulary(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece model file that ranks them, with scores by Zipf's law.

    Control and byte pieces are left out: unknown characters count one token a byte.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {piece: -math.log(rank + 2) for rank, piece in enumerate(pieces)}


class PrefixWalk:
    """Counts the pieces of words given in sorted order, sharing the work on common prefixes."""

    def __init__(self, vocabulary: dict[str, float]) -> None:
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary), default=1)
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self.word, self.scores, self.counts = "", [0.0], [0]

    def count(self, word: str) -> int:
        shared = len(os.path.commonprefix((self.word, word)))
        del self.scores[shared + 1 :], self.counts[shared + 1 :]
        scores, counts, known = self.scores, self.counts, self.vocabulary.get
        for end in range(shared + 1, len(word) + 1):
            best = scores[end - 1] + self.unknown
            count = counts[end - 1] + len(word[end - 1].encode())
            for begin in range(max(0, end - self.longest), end):
                score = known(word[begin:end])
                if score is not None and scores[begin] + score > best:
                    best, count = scores[begin] + score, counts[begin] + 1
            scores.append(best)
            counts.append(count)
        self.word = word
        return counts[-1]


def _count(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}
        for batch in batches:
            for part in slices(batch, 1):
                found = find_words(part.column(1))
                distinct, at, which = np.unique(found.hashes, return_index=True, return_inverse=True)
                if len(known) > KEPT_WORDS:
                    known.clear()
                keys = distinct.tolist()
                new = [i for i, key in enumerate(keys) if key not in known]
                data = found.data.tobytes()
                words = sorted((WORD_START + data[found.starts[at[i]] : found.ends[at[i]]].decode("utf-8", "replace"), i)
                               for i in new)
                walk = PrefixWalk(vocabulary.value)
                for word, i in words:
                    known[keys[i]] = walk.count(word)
                counts = np.array([known[key] for key in keys], dtype=np.int64)
                sums = np.zeros(len(which) + 1, dtype=np.int64)
                np.cumsum(counts[which] if len(which) else which, out=sums[1:])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(found.first)), pa.array(np.diff(sums[found.first]))],
                    names=["doc_id", "n_words", "n_tokens"])
    return count


def token_counts(documents: DataFrame, vocabulary: dict[str, float], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) for each row of ``documents``, in one pass without a shuffle.

    Null and blank texts have no tokens; repeated rows are counted each; other columns are ignored.
    The vocabulary goes to every task, so its size is that of a tokenizer's file.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    return documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text")).mapInArrow(
        _count(shared), "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary is by default one of the folder TOKENIZER_DIR."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_table(spark, tables_dir, "documents"), ranked_vocabulary(path))
