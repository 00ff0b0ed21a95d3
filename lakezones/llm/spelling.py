"""Words of a corpus that differ by one letter, found with a full-text index in both directions.

One edit leaves a half of a word as it is.  Words are dealt to shards by their halves, so that
a word meets every word that may share a half with it.  A shard indexes its words, set between
delimiters, by the ranks of their suffixes.  A search takes a word's exact half first and then
goes on letter by letter through the other half, where it allows one edit; each step narrows an
interval of ranks.  The index reads right to left; where the first half is exact, all words are
written backwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakezones.llm.scratch import Scratch
from lakezones.llm.words import slices

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
MIN_RATIO = 10
"""A word is a variant of a near word that occurs at least so many times as often."""

SHARD_WORDS = 50_000
"""Index entries of a shard, on average; more words with one half in common are dealt over several shards."""

QUERY_ROWS = 20_000
"""Words searched at once."""

WIDE = 64
"""Ranks up to which an interval's letters are read one by one; of wider ones every letter is tried."""

KEPT_WORDS = 1 << 20
"""Words that a task counts before it passes them on."""


class SuffixRanks:
    """An index of distinct words in code-point order: the ranks of all their suffixes.

    Every word ends with a delimiter, the letter 0, which sorts before all letters and by the
    word's place.  ``keys`` holds the letter before each suffix and the suffix's rank, in order
    of both: counting the smaller ones maps an interval of ranks to that of the suffixes longer
    by one letter.  At the start of a word, the letter 0 leads to the word's place.
    """

    def __init__(self, words: list[str]) -> None:
        lengths = np.array([len(word) for word in words], dtype=np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        self.words, self.letters = len(words), np.unique(codes)
        self.size = len(codes) + len(words)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(self.size, dtype=np.int64)
        inside = np.ones(self.size, dtype=bool)
        inside[ends] = False
        text[inside] = np.searchsorted(self.letters, codes) + 1
        rank = self._ranks(text, ends, int(lengths.max(initial=0)))
        before = np.zeros(self.size, dtype=np.int64)
        before[1:] = text[:-1]
        self.before = np.zeros(self.size, dtype=np.int64)
        self.before[rank] = before
        self.keys = np.sort(before * self.size + rank)

    def _ranks(self, text: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
        """Rank the suffixes by beginnings that double in length; delimiters are told apart by word."""
        rank = text + len(ends)
        rank[ends] = np.arange(len(ends))
        last = np.repeat(ends, np.diff(ends, prepend=-1))
        base = self.size + len(ends) + len(self.letters) + 1
        span = 1
        while span <= longest:
            pair = rank * base + rank[np.minimum(np.arange(self.size) + span, last)]
            pair[ends] = rank[ends]
            order = np.argsort(pair)
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.diff(pair[order], prepend=-1) != 0) - 1
            span *= 2
        return rank

    def extend(self, letters: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a letter before the suffixes of each interval."""
        return np.searchsorted(self.keys, letters * self.size + low), np.searchsorted(self.keys, letters * self.size + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter): the letters that may stand before an interval's suffixes, once each."""
        width = high - low
        narrow, wide = np.flatnonzero(width <= WIDE), np.flatnonzero(width > WIDE)
        which = np.repeat(narrow, width[narrow])
        ranks = np.arange(len(which)) + np.repeat(low[narrow] - (np.cumsum(width[narrow]) - width[narrow]), width[narrow])
        base = len(self.letters) + 1
        read = np.unique(which * base + self.before[ranks])
        read = read[read % base > 0]
        tried = (wide[:, None] * base + np.arange(1, base)).ravel()
        both = np.concatenate([read, tried])
        return both // base, both % base

    def near(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word): words at one edit from a query that end with its last ``exact`` letters, once each."""
        lengths = np.array([len(word) for word in queries], dtype=np.int64)
        codes = np.frombuffer("".join(queries).encode("utf-32-le"), dtype=np.uint32)
        place = np.searchsorted(self.letters, codes)
        known = np.append(self.letters, 0)[place] == codes
        text = np.where(known, place, len(self.letters)) + 1
        first = np.cumsum(lengths) - lengths
        half = first + lengths - exact

        query = np.arange(len(queries))
        at = first + lengths - 1
        low, high = np.zeros(len(queries), dtype=np.int64), np.full(len(queries), self.words)
        while len(going := np.flatnonzero((at >= half) & (low < high))):
            low[going], high[going] = self.extend(text[at[going]], low[going], high[going])
            at[going] -= 1
        left = low < high
        plain = (query[left], at[left], low[left], high[left])
        edited = tuple(array[:0] for array in plain)
        found = []
        while len(plain[0]) or len(edited[0]):
            query, at, low, high = edited
            done = at < first[query]
            place, end = self.extend(0, low[done], high[done])
            found.append((query[done][place < end], place[place < end]))
            edited = self._match(text, *(array[~done] for array in edited))

            query, at, low, high = plain
            rest = at >= first[query]
            # Of equal letters in a row only the first can be left out, and a letter is put in only
            # before the letters equal to it: each word is found once.
            out = rest & ((at == first[query]) | (text[at - 1] != text[at]))
            which, letter = self.letters_before(low, high)
            differs = ~rest[which] | (text[at[which]] != letter)
            which, letter = which[differs], letter[differs]
            low_, high_ = self.extend(letter, low[which], high[which])
            which, low_, high_ = which[low_ < high_], low_[low_ < high_], high_[low_ < high_]
            swap = rest[which]
            edited = tuple(np.concatenate(arrays) for arrays in zip(
                edited,
                (query[out], at[out] - 1, low[out], high[out]),
                (query[which], at[which], low_, high_),
                (query[which[swap]], at[which[swap]] - 1, low_[swap], high_[swap]), strict=True))
            plain = self._match(text, *(array[rest] for array in plain))
        return tuple(np.concatenate(arrays) for arrays in zip(*found, strict=True)) if found else (query[:0], query[:0])

    def _match(self, text: np.ndarray, query: np.ndarray, at: np.ndarray, low: np.ndarray,
               high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Take the queries' next letters as they are; searches without a match end."""
        low, high = self.extend(text[at], low, high)
        left = low < high
        return query[left], at[left] - 1, low[left], high[left]


def count_words(documents: DataFrame, text_column: str = "text", letters: str = LETTERS,
                min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of letters in whole texts, A-Z lower-cased, that are long and frequent enough.

    Each task adds up its words before they are shuffled.  Null texts have no words.
    """
    find = re.compile(f"[{letters}]{{{min_letters},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch, 0):
                for text in part.column(0).to_pylist():
                    if text:
                        counts.update(find(text.encode().lower().decode()))
                if len(counts) > KEPT_WORDS:
                    yield from _rows(counts)
                    counts.clear()
        yield from _rows(counts)

    return (documents.select(F.col(text_column).cast("string").alias("text"))
            .mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _rows(counts: Counter[str]) -> Iterator[pa.RecordBatch]:
    table = pa.table({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
    yield from table.to_batches(max_chunksize=100_000)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, near_n, near) for distinct words (word, n): how many others are one edit away.

    ``near`` is the one of them with the largest n, of equal ones the first in code-point order,
    and ``near_n`` its n; both are null if there is none.
    """
    size = F.length("text")
    texts = words.select(F.lit(0).alias("side"), F.col("word").alias("text"), "n").union(
        words.select(F.lit(1), F.reverse("word"), "n"))
    queries = texts.withColumn("exact", F.ceil((size - F.col("side")) / 2).cast("int"))
    least = F.floor((size - F.col("side")) / 2).cast("int")
    entries = texts.withColumn("exact", F.explode(F.array(least, least + 1)))

    shards = 4 * words.count() // SHARD_WORDS + 1
    half = F.right("text", F.col("exact"))
    crowded = (entries.groupBy("side", half.alias("half")).agg(F.ceil(F.count("*") / SHARD_WORDS).alias("deals"))
               .where("deals > 1"))
    dealt = lambda rows, deal: (
        rows.withColumn("half", half).join(crowded, ["side", "half"], "left")
        .withColumn("deals", F.coalesce("deals", F.lit(1))).withColumn("deal", deal)
        .withColumn("shard", 2 * F.pmod(F.xxhash64("side", "half", "deal"), F.lit(shards)) + F.col("side")))
    rows = dealt(entries, F.pmod(F.xxhash64("text"), "deals")).select("shard", F.lit(0).alias("query"), "text", "exact", "n").union(
        dealt(queries, F.explode(F.sequence(F.lit(0).cast("long"), F.col("deals") - 1)))
        .select("shard", F.lit(1), "text", "exact", "n"))
    found = (rows.repartition(2 * shards, "shard").sortWithinPartitions("shard", "query", "text")
             .mapInArrow(_search, "word string, n long, n_near long, near_n long, near string"))
    return (found.groupBy("word", "n")
            .agg(F.sum("n_near").alias("n_near"),
                 F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near"))).alias("best"))
            .select("word", "n", "n_near", (-F.col("best.less")).alias("near_n"), "best.near"))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the words of each shard as they come, then look up the shard's queries."""
    now, counts, index = None, {}, None
    for batch in batches:
        shard = batch.column(0).to_numpy()
        kind = shard * 2 + batch.column(1).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            if shard[begin] != now:
                now, counts, index = shard[begin], {}, None
            rows = batch.slice(begin, end - begin)
            if kind[begin] % 2 == 0:
                counts.update(zip(rows.column(2).to_pylist(), rows.column(4).to_pylist()))
                continue
            if index is None:
                words, totals = list(counts), np.array(list(counts.values()), dtype=np.int64)
                index = SuffixRanks(words)
            for at in range(0, rows.num_rows, QUERY_ROWS):
                yield _answers(rows.slice(at, QUERY_ROWS), index, words, totals, bool(now % 2))


def _answers(rows: pa.RecordBatch, index: SuffixRanks, words: list[str], totals: np.ndarray,
             backwards: bool) -> pa.RecordBatch:
    texts, exact = rows.column(2).to_pylist(), rows.column(3).to_numpy()
    query, word = index.near(texts, exact)
    if backwards:  # pairs that share the last half too are found on the other side
        new = np.array([not words[w].startswith(texts[q][: len(texts[q]) - exact[q]])
                        for q, w in zip(query.tolist(), word.tolist())], dtype=bool)
        query, word = query[new], word[new]
    near = [words[w] for w in word.tolist()]
    if backwards:
        texts, near = [text[::-1] for text in texts], [text[::-1] for text in near]
    best: dict[int, tuple[int, str]] = {}
    for q, less, text in zip(query.tolist(), (-totals[word]).tolist(), near):
        if q not in best or (less, text) < best[q]:
            best[q] = (less, text)
    chosen = [best.get(q, (None, None)) for q in range(len(texts))]
    return pa.RecordBatch.from_arrays(
        [pa.array(texts, pa.string()), rows.column(4), pa.array(np.bincount(query, minlength=len(texts))),
         pa.array([None if less is None else -less for less, _ in chosen], pa.int64()),
         pa.array([text for _, text in chosen], pa.string())],
        names=["word", "n", "n_near", "near_n", "near"])


def spelling_variants(documents: DataFrame, text_column: str = "text", letters: str = LETTERS,
                      min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      min_ratio: int = MIN_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the documents, see ``count_words``.

    ``form`` is the most frequent word at one inserted, deleted or replaced letter, if it occurs
    at least ``min_ratio`` times as often; else null, as is ``form_n``, its count.  ``root`` is
    the last of the forms' forms, the word itself if it has none.  Null and empty texts, repeated
    rows and other columns are no special cases; without words there are no rows.
    """
    with Scratch(documents.sparkSession, "spelling") as scratch:
        words = scratch.table(count_words(documents, text_column, letters, min_letters, min_count))
        varies = F.col("near_n") >= min_ratio * F.col("n")
        found = scratch.table(near_words(words).select(
            "word", F.when(varies, F.col("near")).alias("form"), "n", "n_near", F.when(varies, F.col("near_n")).alias("form_n")))
        roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
        while True:  # each step doubles the length of the chains that are followed
            further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
            roots = scratch.table(roots.join(further, "root", "left"))
            if roots.where("further IS NOT NULL").isEmpty():
                break
            roots = roots.select("word", F.coalesce("further", "root").alias("root"))
        return scratch.result(found.join(roots.select("word", "root"), "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
