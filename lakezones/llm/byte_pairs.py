"""Byte-level BPE: texts to token ids and back, with the exact merges of a rank file.

A piece of text is encoded right to left.  An Aho-Corasick automaton over the tokens, whose
bytes are written as Latin-1 characters, gives the longest token that ends at each byte.
A token may stand before another only if merging the bytes of the two gives these two
again; a sequence in which every neighbour fits is the one that the merges produce.  When
no token fits, the search steps back to a shorter one, and it never visits a dead end
twice, so the time is linear in the length of the piece.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.words import slices
from lakezones.sources.tables import read_table

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""Where texts are cut before they are encoded; no token reaches over a cut."""

PART_CHARS = 1 << 20
"""Characters of a text that are split at once."""

KEPT = 1 << 18
"""Entries that a worker remembers of pieces and of pairs, some 200 bytes each; when there are more it starts afresh."""

KEPT_CHARS = 64
"""Longer pieces are not remembered."""

_PART_END = re.compile(r"(?<=\S) ")


def parts(text: str, chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text before spaces that follow a word; such a place always ends a piece."""
    begin = 0
    while len(text) - begin > chars and (found := _PART_END.search(text, begin + chars)):
        yield text[begin : found.start()]
        begin = found.start()
    yield text[begin:]


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Tokens and their ids from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class BytePairs(dict):
    """The encoder of one vocabulary; as a dict it holds the ids of pieces met before."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN) -> None:
        import ahocorasick
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.split = regex.compile(split_pattern).findall
        self.pairs: dict[int, bool] = {}
        self.shorter: dict[int, int] = {}

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.ranks.get(data)
        ids = array("I", self.encode_piece(data) if rank is None else [rank])
        packed = np.asarray(ids, dtype="<u4").tobytes()
        if len(piece) <= KEPT_CHARS:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The token ids of a text, four little-endian bytes each."""
        if len(self) > KEPT:
            self.clear()
        return b"".join(b"".join(map(self.__getitem__, self.split(part))) for part in parts(text))

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of a piece that is no token itself."""
        longest = array("q", [-1]) * (len(data) + 1)
        for last, (rank, _) in self.automaton.iter(data.decode("latin-1")):
            if longest[last + 1] < 0:  # the first match that ends here is the longest
                longest[last + 1] = rank
        dead, found, end = bytearray(len(data) + 1), [], len(data)
        token = longest[end]
        while end:
            while token >= 0:
                begin = end - len(self.tokens[token])
                if not dead[begin] and (not found or self.fits(token, found[-1])):
                    break
                token = self.next_shorter(token)
            if token >= 0:
                found.append(token)
                end = begin
                token = longest[end]
            elif found:
                dead[end] = 1
                token = found.pop()
                end += len(self.tokens[token])
                token = self.next_shorter(token)
            else:
                raise ValueError("the vocabulary lacks single bytes or has tokens that no merge makes")
        return found[::-1]

    def next_shorter(self, token: int) -> int:
        """The longest other token that ends the same way, or -1."""
        found = self.shorter.get(token)
        if found is None:
            data = self.tokens[token]
            found = next((self.ranks[data[i:]] for i in range(1, len(data)) if data[i:] in self.ranks), -1)
            self.shorter[token] = found
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges leave two tokens as they are when one follows the other."""
        pair = left << 32 | right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) > KEPT:
                self.pairs.clear()
            known = self.merged(self.tokens[left] + self.tokens[right]) == [self.tokens[left], self.tokens[right]]
            self.pairs[pair] = known
        return known

    def merged(self, data: bytes) -> list[bytes]:
        """Merge neighbours, lowest rank first, until no two make a token; for short data."""
        found = [data[i : i + 1] for i in range(len(data))]
        while len(found) > 1:
            ranks = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(found, found[1:])]
            least = min(ranks)
            if least == len(self.tokens):
                break
            at = ranks.index(least)
            found[at : at + 2] = [found[at] + found[at + 1]]
        return found


@lru_cache(maxsize=2)
def byte_pairs(rank_file: bytes) -> BytePairs:
    """The encoder of a rank file; a worker keeps it, and what it has learnt, for its next tasks."""
    return BytePairs(read_ranks(rank_file))


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def encode_texts(documents: DataFrame, rank_file: bytes, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, tokens) for each row of ``documents``, in one pass without a shuffle.

    ``tokens`` holds the ids of the whole text as unsigned 32-bit little-endian numbers, the
    form in which training jobs map token files.  Null and empty texts have none; strings of
    special tokens are plain text; repeated rows are encoded each; other columns are ignored.
    ``rank_file`` is the content of a vocabulary file and goes to every task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(shared.value)
        for batch in batches:
            for part in slices(batch, 1):
                tokens = [coder.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.binary())],
                                                 names=["doc_id", "tokens"])

    return documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, tokens binary")


def decode_tokens(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """(doc_id, tokens, decoded) for rows as ``encode_texts`` returns them; ``decoded`` is the text in UTF-8.

    Null tokens decode to no bytes.  An id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(shared.value).__getitem__
        for batch in batches:
            for part in slices(batch, 1):
                texts = [b"".join(map(token, np.frombuffer(ids or b"", dtype="<u4").tolist()))
                         for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens binary, decoded binary")


def document_token_digests(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens and SHA-256 of the ids and of the decoded text.

    Equal digests show that two systems tokenize a corpus alike without moving its tokens.  The
    vocabulary is by default one of the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        rank_file = file.read()
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), rank_file)
    return decode_tokens(encoded, rank_file).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
