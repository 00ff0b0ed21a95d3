"""Byte-level BPE against an encoder that merges step by step, and round trips; all texts are made up here."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import regex

from lakezones.llm import byte_pairs

COLUMNS = "doc_id long, text string, tokens string, decoded long, part int"


@pytest.fixture(scope="module")
def rank_file():
    """A small vocabulary with the merges of a random order, so that longest matches often mislead."""
    rng = random.Random(3)
    tokens = [bytes([i]) for i in range(256)]
    parts = [b"a", b"b", b"c", b" ", b"\xc3", b"\xa9"]
    while len(tokens) < 400:
        token = rng.choice(parts) + rng.choice(parts)
        if token not in tokens and len(token) < 12:
            tokens.append(token)
            parts.append(token)
    return b"\n".join(base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens))


def _texts():
    rng = random.Random(4)
    texts = [None, "", " ", "\n\n  \t", "a", "it's  <|endoftext|> é\U0001f600\x00", "ab" * 5000, " " * 3000]
    return texts + ["".join(rng.choices("abc é", k=rng.randint(1, 60))) for _ in range(300)]


def _merge(text, ranks):
    ids = []
    for piece in regex.findall(byte_pairs.SPLIT_PATTERN, text or ""):
        data = piece.encode()
        left = [data] if data in ranks else [data[i : i + 1] for i in range(len(data))]
        while True:
            found = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(left, left[1:])) if a + b in ranks]
            if not found:
                break
            at = min(found)[1]
            left[at : at + 2] = [left[at] + left[at + 1]]
        ids += [ranks[token] for token in left]
    return ids


def test_merges_and_round_trip(spark, rank_file):
    texts = _texts()
    ranks = byte_pairs.read_ranks(rank_file)
    rows = [(i, text, "x", 1, 2) for i, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None)], COLUMNS)
    encoded = byte_pairs.encode_texts(documents, rank_file)
    found = byte_pairs.decode_tokens(encoded, rank_file).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id]
        assert bytes(row.decoded) == (text or "").encode()
        if len(text or "") < 1000:
            assert [int.from_bytes(row.tokens[i : i + 4], "little") for i in range(0, len(row.tokens), 4)] == _merge(
                text, ranks)
    assert byte_pairs.encode_texts(documents.limit(0), rank_file).count() == 0


def test_parts_end_where_pieces_end():
    texts = [text for text in _texts() if text]
    for text in texts:
        cut = list(byte_pairs.parts(text, chars=7))
        assert "".join(cut) == text
        assert [p for part in cut for p in regex.findall(byte_pairs.SPLIT_PATTERN, part)] == regex.findall(
            byte_pairs.SPLIT_PATTERN, text)


def test_document_digests(spark, workdir):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    texts = _texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    found = byte_pairs.document_token_digests(spark, workdir)
    assert found.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"),
                            ("decoded_sha256", "string")]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = set()
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        packed = b"".join(token.to_bytes(4, "little") for token in ids)
        want.add((i, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert {tuple(row) for row in found.collect()} == want
