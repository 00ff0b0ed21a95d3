"""Alignment of two tokenizers over whole documents.

Two token sequences of one text are cut into groups at every byte at which a token of each
ends.  A stretch of a text gives a fragment: an open beginning up to its first common end,
closed groups, and an open rest after its last.  Joining neighbouring fragments is
associative, so very long documents are tokenized in parts by many tasks and joined in a tree.

Groups repeat: a block of documents holds few kinds.  Documents are kept as sequences of kinds,
and counts of token pairs over the corpus are exchanged once per block, not per document.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from lakezones.llm.scratch import Scratch
from lakezones.llm.words import mix, slices
from lakezones.sources.tables import read_table

PART_CHARS = 1 << 16
"""Characters of a part; longer documents are tokenized in several."""

BLOCK_BYTES = 1 << 20
"""Text of a block; a task holds some 60 bytes for each byte."""

JOINED = 16
"""Neighbouring fragments that one step of the tree joins."""

_WORD_END = r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])"
"""Places at which the split pattern always ends a piece, whatever stands before and after."""

_BLOCK = "doc_ids array<long>, sizes array<int>, sequence binary, kinds array<string>, pairs array<long>, holders array<int>"
_PART = "doc_id long, row long, part int, first string, first_from long, context string, second string, second_from long"
_FRAGMENT = "doc_id long, row long, part int, same boolean, closed boolean, arrays array<binary>"


class Tokens(NamedTuple):
    """Tokens of a stretch under both tokenizers, and the bytes of the document at which they end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray


class Groups(NamedTuple):
    """Closed groups: their tokens one after the other, and how many each group has."""

    a: np.ndarray
    a_sizes: np.ndarray
    b: np.ndarray
    b_sizes: np.ndarray


class Fragment(NamedTuple):
    """What is known of a stretch without its neighbours; without a common end all of it is ``head``."""

    head: Tokens
    groups: Groups
    tail: Tokens | None


NO_GROUPS = Groups(*[np.zeros(0, dtype=np.int32)] * 4)


def _chain(*parts):
    return type(parts[0])(*map(np.concatenate, zip(*parts, strict=True)))


def fragment(tokens: Tokens) -> Fragment:
    ends = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    if not len(ends):
        return Fragment(tokens, NO_GROUPS, None)
    a, b = np.searchsorted(tokens.a_ends, ends) + 1, np.searchsorted(tokens.b_ends, ends) + 1
    return Fragment(Tokens(tokens.a[: a[0]], tokens.a_ends[: a[0]], tokens.b[: b[0]], tokens.b_ends[: b[0]]),
                    Groups(tokens.a[a[0] : a[-1]], np.diff(a), tokens.b[b[0] : b[-1]], np.diff(b)),
                    Tokens(tokens.a[a[-1] :], tokens.a_ends[a[-1] :], tokens.b[b[-1] :], tokens.b_ends[b[-1] :]))


def _group(tokens: Tokens) -> Groups:
    return Groups(tokens.a, np.array([len(tokens.a)]), tokens.b, np.array([len(tokens.b)]))


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches."""
    between = fragment(_chain(left.head if left.tail is None else left.tail, right.head))
    if left.tail is None:
        head, groups = between.head, between.groups
    elif between.tail is None:
        return Fragment(left.head, left.groups, between.head)
    else:
        head, groups = left.head, _chain(left.groups, _group(between.head), between.groups)
    return Fragment(head, _chain(groups, right.groups), between.tail if right.tail is None else right.tail)


def closed_groups(whole: Fragment) -> Groups:
    """All groups of a document; its beginning and its end are common to both tokenizers."""
    return _chain(_group(whole.head), whole.groups) if len(whole.head.a) else NO_GROUPS


class Tokenizers:
    """A byte-level BPE vocabulary (a rank file) and a sentencepiece model that puts a space before a text."""

    def __init__(self, rank_file: bytes, piece_model: bytes) -> None:
        import regex
        import sentencepiece
        import tiktoken

        ranks = read_ranks(rank_file)
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.first_sizes[rank] = len(token)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.second_bytes, self.inside = [], set()
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i).replace("▁", " ")
            if self.second.is_byte(i):
                self.second_bytes.append(bytes([int(piece[3:-1], 16)]))
            else:
                self.second_bytes.append(piece.encode())
                self.inside.update(zip(piece, piece[1:]))
        self.second_sizes = np.array([len(data) for data in self.second_bytes], dtype=np.int64)
        self.word_end = regex.compile(_WORD_END)

    def tokens(self, first: str, first_from: int, context: str, second: str, second_from: int) -> Tokens | None:
        """Tokens of a part under both; None if the second tokenizer does not give its text back.

        ``context`` is the character before ``second``, empty at the beginning of a document: the
        model puts its space before that one, and the tokens of the two are left out.
        """
        a = np.array(self.first.encode_ordinary(first), dtype=np.int32)
        ids = self.second.encode(context + second)
        if context:
            skip, lead = 0, 1 + len(context.encode())
            while lead > 0:
                lead -= len(self.second_bytes[ids[skip]])
                skip += 1
            ids = ids[skip:]
            if lead:
                return None
        if b"".join(map(self.second_bytes.__getitem__, ids)) != (second if context else " " + second).encode():
            return None
        b = np.array(ids, dtype=np.int32)
        return Tokens(a, first_from + np.cumsum(self.first_sizes[a]), b, second_from + np.cumsum(self.second_sizes[b]))

    def parts(self, text: str, chars: int) -> Iterator[tuple[str, int, str, str, int]]:
        """The arguments of ``tokens`` for each part of a text, which starts with a space for both.

        Each tokenizer has cuts of its own: where a piece always ends, and between characters
        that no entry of the model holds side by side.
        """
        text = " " + text
        a = b = a_from = b_from = 0
        for target in [*range(chars, len(text), chars), len(text)]:
            a_to, b_to = max(a, target), max(b, target)
            if target < len(text):
                found = self.word_end.search(text, a_to)
                a_to = found.start() if found else len(text)
                while b_to < len(text) and (text[b_to - 1], text[b_to]) in self.inside:
                    b_to += 1
            first, second = text[a:a_to], text[b:b_to]
            yield first, a_from, text[b - 1] if b else "", second if b else second[1:], b_from
            a, b = a_to, b_to
            a_from, b_from = a_from + len(first.encode()), b_from + len(second.encode())


@lru_cache(maxsize=2)
def _tokenizers(rank_file: bytes, piece_model: bytes) -> Tokenizers:
    return Tokenizers(rank_file, piece_model)


def _links(kind: str) -> list[tuple[int, int]]:
    """(pair, times) of a group: every token of the one side with every one of the other."""
    a, b = (Counter(map(int, side.split(","))) for side in kind.split("|"))
    return [(x << 32 | y, n * m) for x, n in a.items() for y, m in b.items()]


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all first bytes first, then all second ones, and so on: small numbers compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _block(doc_ids: pa.Array, found: list[Groups]) -> pa.RecordBatch:
    """Documents as sequences of the kinds of their groups, and how many documents hold each pair of tokens."""
    groups = _chain(NO_GROUPS, *found)
    marks = np.zeros(len(groups.a_sizes), dtype=np.uint64)
    starts = []
    for side, (tokens, sizes) in enumerate(((groups.a, groups.a_sizes), (groups.b, groups.b_sizes))):
        start = np.cumsum(sizes) - sizes
        place = np.arange(len(tokens), dtype=np.uint64) - np.repeat(start, sizes).astype(np.uint64)
        if len(marks):
            marks += np.add.reduceat(mix((tokens.astype(np.uint64) << np.uint64(32) | place << np.uint64(1) | np.uint64(side)) + np.uint64(1)), start)
        starts.append(start)
    _, example, sequence = np.unique(marks, return_index=True, return_inverse=True)
    text = lambda tokens, start, size: ",".join(map(str, tokens[start : start + size].tolist()))
    kinds = [f"{text(groups.a, starts[0][i], groups.a_sizes[i])}|{text(groups.b, starts[1][i], groups.b_sizes[i])}"
             for i in example.tolist()]

    links = [[pair for pair, _ in _links(kind)] for kind in kinds]
    pairs, which = np.unique(np.array([pair for pair_list in links for pair in pair_list], dtype=np.int64), return_inverse=True)
    many = np.array([len(pair_list) for pair_list in links], dtype=np.int64)
    sizes = np.array([len(groups.a_sizes) for groups in found], dtype=np.int64)
    held = _distinct(np.repeat(np.arange(len(found)), sizes) * len(kinds) + sequence)  # kinds of each document, once
    document, kind = (held // len(kinds), held % len(kinds)) if len(kinds) else (held, held)
    total = many[kind]
    at = np.arange(total.sum()) + np.repeat((np.cumsum(many) - many)[kind] - (np.cumsum(total) - total), total)
    held = _distinct(np.repeat(document, total) * max(len(pairs), 1) + which[at])
    holders = np.bincount(held % max(len(pairs), 1), minlength=len(pairs))
    row = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
    return pa.RecordBatch.from_arrays(
        [row(doc_ids, pa.int64()), row(sizes, pa.int32()), pa.array([_packed(sequence)], pa.binary()), row(kinds, pa.string()),
         row(pairs, pa.int64()), row(holders, pa.int32())],
        names=["doc_ids", "sizes", "sequence", "kinds", "pairs", "holders"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of blocks with their groups and what the corpus-wide counts say of their links."""
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    for batch in batches:
        for at in range(batch.num_rows):
            block = {name: batch.column(name)[at].values for name in ("doc_ids", "sizes", "kinds", "counts")}
            counts, kinds = block["counts"], block["kinds"].to_pylist()
            known = {} if counts is None else dict(zip(counts.field("pair").to_pylist(), zip(
                counts.field("holders").to_pylist(), counts.field("best").to_pylist())))
            rows = []
            for kind in kinds:
                links = _links(kind)
                a, b = kind.split("|")
                rows.append((a.count(",") + 1, b.count(",") + 1, sum(n for _, n in links),
                             sum(n for pair, n in links if known[pair][1]),
                             sum(n * known[pair][0] for pair, n in links)))
            sizes, sequence = block["sizes"].to_numpy(), _unpacked(batch.column("sequence")[at].as_py())
            ends = np.cumsum(sizes, dtype=np.int64)
            columns = [block["doc_ids"]]
            for figure in np.array(rows, dtype=np.int64).reshape(-1, 5).T:
                sums = np.zeros(len(sequence) + 1, dtype=np.int64)
                np.cumsum(figure[sequence], out=sums[1:])
                columns.append(pa.array(sums[ends] - sums[ends - sizes]))
            columns.insert(3, pa.array(sizes, pa.int64()))
            texts = [";".join(map(kinds.__getitem__, sequence[end - size : end].tolist())) for end, size in zip(ends, sizes)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=names)


def align_tokens(documents: DataFrame, rank_file: bytes, piece_model: bytes, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its groups, and how usual its links are in the corpus.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``, ids of the first and the second tokenizer; a link is
    a token of each in one group.  n_a, n_b, n_groups and n_links count tokens, groups and links.
    The count of a pair of ids is the number of documents that link them: ``count_sum`` adds it up
    over the links, and ``n_best`` counts the links whose second id has the highest count of
    all that go with the first.

    Both tokenizers read the text after a space.  Texts that are null or empty, or that the second
    tokenizer does not give back byte for byte, have no tokens, no groups and zeros.  Repeated rows
    are documents of their own; other columns are ignored.  ``rank_file`` and ``piece_model`` are
    the contents of vocabulary files and go to every task.
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast((rank_file, piece_model))
    chars = PART_CHARS

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*files.value)
        for batch in batches:
            for part in slices(batch, 1, BLOCK_BYTES):
                found = []
                for text in part.column(1).to_pylist():
                    tokens = both.tokens(" " + text, 0, "", text, 0) if text else None
                    found.append(closed_groups(fragment(tokens)) if tokens else NO_GROUPS)
                yield _block(part.column(0), found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*files.value)
        for batch in batches:
            for document in batch.to_pylist():
                for number, part in enumerate(both.parts(document["text"], chars)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([value], kind) for value, kind in zip(
                            [document["doc_id"], document["row"], number, *part],
                            [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()],
                            strict=True)],
                        names=["doc_id", "row", "part", "first", "first_from", "context", "second", "second_from"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*files.value)
        for batch in batches:
            for row in batch.to_pylist():
                tokens = both.tokens(*(row[name] for name in ("first", "first_from", "context", "second", "second_from")))
                yield _stored(row, fragment(tokens) if tokens else None)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _restored(row)
                yield _block(pa.array([row["doc_id"]], pa.int64()), [closed_groups(found) if found else NO_GROUPS])

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    is_long = F.coalesce(F.length("text") > chars, F.lit(False))
    with Scratch(spark, "alignment") as scratch:
        parts = scratch.table(texts.where(is_long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, _PART))
        count, most = parts.agg(F.count("*"), F.coalesce(F.max("part"), F.lit(0))).first()
        fragments = parts.repartition(count // 8 + 1, "row", "part").mapInArrow(read, _FRAGMENT)
        while most:
            fragments = fragments.groupBy("row", F.floor(F.col("part") / JOINED)).applyInArrow(_join, _FRAGMENT)
            most //= JOINED
        fragments = scratch.table(fragments)  # no task then runs two Python workers at once
        blocks = scratch.result(texts.where(~is_long).mapInArrow(short, _BLOCK).union(fragments.mapInArrow(whole, _BLOCK))
                                .withColumn("block", F.monotonically_increasing_id()))

        held = blocks.select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("of")).select(
            "block", F.col("of.pairs").alias("pair"), "of.holders")
        counts = scratch.table(held.groupBy("pair").agg(F.sum("holders").alias("holders")))
        first = F.shiftright("pair", 32)
        highest = counts.groupBy(first.alias("first")).agg(F.max("holders").alias("highest"))
        ranked = scratch.result(counts.withColumn("first", first).join(highest, "first")
                                .select("pair", "holders", (F.col("holders") == F.col("highest")).alias("best")))
    counted = (held.select("block", "pair").join(ranked, "pair").groupBy("block")
               .agg(F.collect_list(F.struct("pair", "holders", "best")).alias("counts")))
    return blocks.select("block", "doc_ids", "sizes", "sequence", "kinds").join(counted, "block", "left").mapInArrow(
        _documents, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def _stored(row: dict, found: Fragment | None) -> pa.RecordBatch:
    """A fragment as a row; ``same`` is false if a part of the document did not come back."""
    arrays = [array for section in found for array in section or ()] if found else []
    data = [np.asarray(array, dtype="<i8").tobytes() for array in arrays]
    return pa.RecordBatch.from_arrays(
        [pa.array([row["doc_id"]], pa.int64()), pa.array([row["row"]], pa.int64()), pa.array([row["part"]], pa.int32()),
         pa.array([found is not None]), pa.array([found is not None and found.tail is not None]),
         pa.array([data], pa.list_(pa.binary()))],
        names=["doc_id", "row", "part", "same", "closed", "arrays"])


def _restored(row: dict) -> Fragment | None:
    if not row["same"]:
        return None
    arrays = [np.frombuffer(data, dtype="<i8") for data in row["arrays"]]
    return Fragment(Tokens(*arrays[:4]), Groups(*arrays[4:8]), Tokens(*arrays[8:]) if row["closed"] else None)


def _join(rows: pa.Table) -> pa.Table:
    """Join neighbouring fragments of one document; the result has the place of its group."""
    ordered = sorted(rows.to_pylist(), key=lambda row: row["part"])
    found = [_restored(row) for row in ordered]
    whole = None if any(part is None for part in found) else reduce(joined, found)
    return pa.Table.from_batches([_stored({**ordered[0], "part": ordered[0]["part"] // JOINED}, whole)])


def document_alignment(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Align two public vocabularies over every document; groups come as the SHA-256 of their text.

    ``vocabularies`` is the folder of the vocabulary files, by default that of the environment variable TOKENIZER_DIR.
    """
    contents = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return align_tokens(read_table(spark, tables_dir, "documents"), *contents).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
