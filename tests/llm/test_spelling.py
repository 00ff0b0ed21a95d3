"""Spelling variants against a comparison of all words with each other; all words are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from lakezones.llm import spelling

COLUMNS = "doc_id long, text string, word string, n string, shard int"


def _near(one, other):
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcé", k=rng.randint(6, 9))) for _ in range(60)]
    words += [word[:i] + word[i + 1 :] for word in words[:30] for i in (0, 3, 5)] + ["a" * 2000, "a" * 2001, "a" * 7]
    texts = [None, "", "12 34", "Überaus überaus ÜBERAUS", "x\nabcabca-abcabca"]
    for rank, word in enumerate(words):
        texts.append(", ".join([word, word.upper()] * rng.choice([1, 1, 3, 40]) + [words[rank - 1]]))
    return texts


@pytest.mark.parametrize("shard_words", [40, 50_000])
def test_all_pairs(spark, monkeypatch, shard_words):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    texts = _texts()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", (text or "").translate(lower)))
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    forms, want = {}, {}
    for word, n in counts.items():
        near = sorted((other for other in counts if _near(word, other)), key=lambda other: (-counts[other], other))
        forms[word] = near[0] if near and counts[near[0]] >= 10 * n else None
        want[word] = (forms[word], n, len(near), counts.get(forms[word]))
    assert sum(form is not None for form in forms.values()) > 10

    documents = spark.createDataFrame([(i, text, "w", "n", 3) for i, text in enumerate(texts)], COLUMNS)
    found = spelling.spelling_variants(documents)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert len(rows) == len(want)
    assert {row.word: (row.form, row.n, row.n_near, row.form_n) for row in rows} == want
    for row in rows:
        root = row.word
        while forms[root] is not None:
            root = forms[root]
        assert row.root == root


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(1, "short"), (2, None)], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("wide", [1, 64])
def test_search_with_one_edit(monkeypatch, wide):
    monkeypatch.setattr(spelling, "WIDE", wide)
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("abc\U0001f600", k=rng.randint(1, 7))) for _ in range(200)})
    queries = ["".join(rng.choices("abcz", k=rng.randint(1, 7))) for _ in range(100)]
    exact = np.array([rng.randint(0, len(query)) for query in queries])
    found = list(zip(*(part.tolist() for part in spelling.SuffixRanks(words).near(queries, exact)), strict=True))
    end = lambda word, size: (word[: len(word) - size], word[len(word) - size :])
    assert sorted(found) == [
        (i, j) for i, query in enumerate(queries) for j, word in enumerate(words)
        if len(word) >= exact[i] and end(word, exact[i])[1] == end(query, exact[i])[1]
        and _near(end(word, exact[i])[0], end(query, exact[i])[0])]
