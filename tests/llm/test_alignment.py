"""Alignment of two tokenizers against a plain reading of their whole outputs; all texts are made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest

from lakezones.llm import alignment


def _texts():
    rng = random.Random(7)
    words = ["the", "it's", "Überwachung", "x1y2", "--", "漢字かな", "\U0001f600!", "naïve", "un", "counter-example", "\n\n", "\t", "  "]
    prose = lambda n, gap: gap.join(rng.choices(words, k=n))
    return ([None, "", " ", "a", "▁not given back", "<|endoftext|>", "nul\x00 byte", prose(900, " "), prose(900, " ") + " ▁"]
            + [prose(700, ""), "漢字かな" * 300, "ab" * 900, " " * 1500] + [prose(rng.randint(1, 30), " ") for _ in range(30)])


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    read = lambda name: open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read()
    return read("byte_bpe_50k.tiktoken"), read("piece_bpe_32k.model")


def _plain(texts):
    """Per text its groups as lists of ids, from the libraries' own outputs."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    both = alignment.Tokenizers(*[open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read()
                                  for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")])
    out = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        groups = []
        if text and b"".join(both.second_bytes[i] for i in b) == (" " + text).encode():
            ends = lambda ids, sizes: np.cumsum([sizes[i] for i in ids]).tolist()
            a_ends, b_ends = ends(a, both.first_sizes), ends(b, both.second_sizes)
            done = (0, 0)
            for end in sorted(set(a_ends) & set(b_ends)):
                now = (a_ends.index(end) + 1, b_ends.index(end) + 1)
                groups.append((a[done[0] : now[0]], b[done[1] : now[1]]))
                done = now
        out.append(groups)
    return out


@pytest.mark.parametrize("part_chars", [20, 1 << 16])
def test_groups_links_and_counts(spark, files, monkeypatch, part_chars):
    monkeypatch.setattr(alignment, "PART_CHARS", part_chars)
    monkeypatch.setattr(alignment, "JOINED", 3)
    texts = _texts()
    plain = _plain([*texts, texts[7]])
    counts = Counter(pair for groups in plain for pair in {(x, y) for a, b in groups for x in a for y in b})
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    want = []
    for i, groups in enumerate(plain):
        links = [(x, y) for a, b in groups for x in a for y in b]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((i if i < len(texts) else 7, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
                     len(links), sum(counts[link] == highest[link[0]] for link in links),
                     sum(counts[link] for link in links), text))
    assert sum(row[3] == 0 for row in want) == 4
    rows = [(i, text, "x", 1, 2) for i, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, groups string, row long, part int")
    found = [tuple(row) for row in alignment.align_tokens(documents, *files).collect()]
    assert sorted(found) == sorted(want)


def test_joining_is_associative():
    rng = np.random.default_rng(8)
    for _ in range(200):
        size = int(rng.integers(1, 40))
        ends = [np.union1d(rng.choice(np.arange(1, size + 1), int(rng.integers(1, size + 1))), [size]) for _ in range(2)]
        tokens = alignment.Tokens(ends[0] * 10, ends[0], ends[1] * 100, ends[1])
        cuts = [[0, *np.sort(rng.integers(0, len(side) + 1, 4)).tolist(), len(side)] for side in ends]
        parts = [alignment.fragment(alignment.Tokens(*(array[i:j] for array, (i, j) in zip(
            tokens, [(a, b)] * 2 + [(c, d)] * 2)))) for a, b, c, d in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        whole = alignment.closed_groups(alignment.fragment(tokens))
        left = reduce(alignment.joined, parts)
        right = reduce(lambda later, part: alignment.joined(part, later), reversed(parts))
        for found in (left, right, alignment.joined(alignment.joined(*parts[:2]), reduce(alignment.joined, parts[2:]))):
            assert all(np.array_equal(x, y) for x, y in zip(alignment.closed_groups(found), whole))


def test_document_digests(spark, files, workdir):
    documents = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string")
    documents.write.parquet(f"{workdir}/documents.parquet")
    found = alignment.document_alignment(spark, workdir)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    text = ";".join(f"{a[0]}|{b[0]}" for a, b in _plain(["two words"])[0])
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, 2, 2, 2, 2, 2, hashlib.sha256(text.encode()).hexdigest()), (2, 0, 0, 0, 0, 0, 0, "")]
    assert alignment.align_tokens(documents.limit(0), *files).count() == 0
