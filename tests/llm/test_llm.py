"""The training-data operators against plain-Python versions, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakezones.llm import (
    embedding_duplicates,
    licenses,
    mixing,
    near_duplicates,
    nearest,
    packing,
    repeated_passages,
    text_quality,
    token_counts,
    warc,
)
from lakezones.storage import qualify

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, ref string, node string"


def _words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def _texts():
    """Made-up texts: prose of random words, copies, edited copies, shared passages and odd ones."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    prose = lambda n: [word() for _ in range(n)]
    base, passage = prose(120), prose(60)
    out = [None, "", " \t\n ", "one", "One", "two words", "a " * 90, " ".join(prose(20_000)), "\x0b\u00a0x y"]
    out += [" ".join(base)] * 3 + ["\n".join(base).upper()]
    for _ in range(12):
        near = list(base)
        for _ in range(rng.randint(1, 12)):
            near[rng.randrange(len(near))] = word()
        out.append(" ".join(near))
    out += [" ".join(prose(30) + passage + prose(rng.randint(0, 40))) for _ in range(5)]
    return out + [" ".join(prose(40)) for _ in range(20)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, random.Random(i).choice(["en", "de", None]), f"src{i % 3}", 0, "r", "n")
            for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[9], (None, "no id here", None, None, None, None, None)], DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_near_duplicates(documents, empty):
    texts, sets = _texts(), []
    for text in texts:
        words = [bytes(c + 32 if 65 <= c <= 90 else c for c in w) for w in _words(text)]
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()})
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(documents, shingle_words=2).where("doc_id IS NOT NULL").collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    kept = near_duplicates.one_of_each_group(documents, shingle_words=2)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group))
    assert near_duplicates.one_of_each_group(empty).count() == 0


def test_repeated_passages(documents, empty):
    texts = [*_texts(), _texts()[9], "no id here"]
    seen = Counter(tuple(w[i : i + 35]) for w in map(_words, texts) for i in range(len(w) - 34))
    wanted = Counter()
    for text in texts:
        words, gone = _words(text), set()
        for i in range(len(words) - 34):
            if seen[tuple(words[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        wanted[len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    stripped = repeated_passages.strip_repeats(documents)
    assert stripped.columns == [*documents.columns, "_words", "_removed"]
    assert Counter((r._words, r._removed, r.text) for r in stripped.collect()) == wanted
    assert repeated_passages.strip_repeats(empty).count() == 0


def test_token_counts(documents, empty):
    from tokenizers import models

    rng = random.Random(3)
    pieces = {"▁", *"abcde", *{"".join(rng.choice("▁abcdeé") for _ in range(rng.randint(2, 4))) for _ in range(300)}}
    vocabulary = {p: -rng.uniform(1, 12) for p in sorted(pieces)}
    fallback = [(f"<0x{i:02X}>", min(vocabulary.values())) for i in range(256)]
    model = models.Unigram([("<unk>", 0.0), *fallback, *vocabulary.items()], 0, True)
    found = {r.doc_id: r.n_tokens for r in token_counts.token_counts(documents, vocabulary).collect()}
    for i, text in enumerate(_texts()):
        assert found[i] == sum(len(model.tokenize("▁" + w.decode())) for w in _words(text))
    assert token_counts.token_counts(empty, vocabulary).count() == 0


def test_quality_learns_from_structure_and_scores_every_text(spark, documents, empty):
    rng = random.Random(4)
    good = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)) for _ in range(200)]
    bad = [" ".join([w + "###" for w in t.split()[:6]] * 10) for t in good]  # made-up junk
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400) if i % 4], "doc_id long, quality int")
    machine = text_quality.train(rows, labels)
    scores = {r.doc_id: r.score for r in text_quality.with_scores(rows, machine).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i < 200) for i in range(0, 400, 4)]) > 0.95
    odd = text_quality.with_scores(documents, machine)
    assert odd.where("score between 0 and 1").count() == documents.count()
    blank = text_quality.train(empty, labels.limit(0))
    assert text_quality.with_scores(documents, blank).where("score is null").count() == 0


def test_pairwise_products_in_linear_time():
    rng = np.random.default_rng(0)
    machine = text_quality.Machine(0.1, rng.normal(size=9), rng.normal(size=(9, 3)), np.zeros(0), np.zeros(0))
    index, value = np.array([1, 4, 7, 2]), rng.normal(size=4)
    raw = 0.1 + sum(machine.weights[i] * x for i, x in zip(index, value)) + sum(
        machine.factors[index[i]] @ machine.factors[index[j]] * value[i] * value[j] for i in range(4) for j in range(i))
    assert np.isclose(text_quality._forward(machine, np.array([0, 4]), index, value)[0][0], 1 / (1 + np.exp(-raw)))


def test_shortages_go_to_siblings_first(spark, documents, empty):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 100)], "d string, s string, size long")
    found = mixing.budgets(leaves, ["d", "s"], {}, 120.0, 1).collect()
    assert {r.s: round(r.budget, 6) for r in found} == {"x": 10, "y": 50, "z": 60}
    found = mixing.budgets(leaves, ["d", "s"], {("a",): 3.0}, 200.0, 1).collect()
    assert {r.s: round(r.budget, 6) for r in found} == {"x": 10, "y": 100, "z": 90}
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 10), ("b", "z", 100)], "d string, s string, size long")
    found = mixing.budgets(leaves, ["d", "s"], {("a", "x"): 0.0}, 110.0, 1).collect()
    assert {r.s: round(r.budget, 6) for r in found} == {"y": 10, "z": 100}
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == [*documents.columns, "_epoch", "_tokens"]
    assert mixed.groupBy("doc_id", "text", "_epoch").count().where("count > 2").count() == 0
    assert mixing.mix_documents(empty).count() == 0


def test_mix_keeps_budgets_and_whole_epochs(spark):
    rows = spark.range(20_000).selectExpr("id doc_id", "repeat('x', 40) text", "if(id < 15000, 's', 't') source")
    levels = {"source": F.col("source")}
    mixed = mixing.mix(rows, levels, {("s",): 1.0, ("t",): 2.0}, F.lit(10), total=180_000, max_epochs=3)
    found = {(r.source, r._epoch): r["count"] for r in mixed.groupBy("source", "_epoch").count().collect()}
    assert found == {("s", 1): 6000, ("t", 1): 5000, ("t", 2): 5000, ("t", 3): 2000}


def _poured(node, budget):
    """Budgets of the leaves of a tree {name: (weight, subtree or size)}, poured in small drops."""
    room = lambda part: part if not isinstance(part, dict) else sum(room(p) for w, p in part.values() if w)
    if not isinstance(node, dict):
        return {(): min(budget, node)}
    got, drop = dict.fromkeys(node, 0.0), budget / 20_000
    for _ in range(20_000):
        open_ = [(got[name] / w, name) for name, (w, part) in node.items() if w and got[name] < room(part)]
        if open_:
            got[min(open_)[1]] += drop
    return {(name, *path): n for name, (_, part) in node.items() for path, n in _poured(part, got[name]).items()}


def test_budgets_on_random_trees(spark):
    rng = random.Random(9)
    for _ in range(4):
        tree = {d: (rng.choice([0, 1, 2, 5]), {s: (rng.choice([0, 1, 1, 3]), rng.randint(1, 100)) for s in "xyz"}) for d in "abc"}
        leaves = [(d, s, size) for d, (_, part) in tree.items() for s, (_, size) in part.items()]
        weights = {(d,): float(w) for d, (w, _) in tree.items()} | {
            (d, s): float(w) for d, (_, part) in tree.items() for s, (w, _) in part.items()}
        found = mixing.budgets(spark.createDataFrame(leaves, "d string, s string, size long"), ["d", "s"], weights, 150.0, 1)
        want = {path: n for path, n in _poured(tree, 150.0).items() if n}
        assert {(r.d, r.s): r.budget for r in found.collect()} == pytest.approx(want, abs=0.2)


def test_mix_takes_columns_of_any_name(spark):
    names = ["end", "epochs", "bin", "rest", "_row", "_place", "_source", "size", "budget", "_epoch", "_times"]
    rows = spark.range(50).selectExpr("id doc_id", "'text' text", "'s' source", *[f"id `{name}`" for name in names])
    mixed = mixing.mix(rows, {"source": F.col("source")}, {}, F.lit(10), total=250)
    assert mixed.columns == [*[c for c in rows.columns if c != "_epoch"], "_epoch", "_tokens"]
    taken = mixed.collect()
    assert len(taken) == 25 and all(r[name] == r.doc_id for r in taken for name in names if name != "_epoch")


def test_packing_places_every_word_once(documents, empty):
    rows = packing.pack_documents(documents, lengths=(64, 256)).collect()
    assert sum(r.n_words for r in rows) == sum(len(_words(t)) for t in [*_texts(), _texts()[9], "no id here"])
    sequences = {}
    for r in rows:
        sequences.setdefault((r.sequence_id, r.capacity), []).append((r.place, r.n_words))
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, capacity), parts in sequences.items():
        filled = 0
        for place, size in sorted(parts):
            assert place == filled
            filled += size
        assert filled <= capacity and (capacity == 64 or filled > 64)
    assert packing.pack_documents(empty).count() == 0


def _least_cost(pieces, lengths, sequences=()):
    """The cost of the best packing, by trying all."""
    if not pieces:
        return sum(packing.cost(min(n for n in lengths if n >= held)) for held in sequences)
    options = [(*sequences[:i], held + pieces[0], *sequences[i + 1 :]) for i, held in enumerate(sequences)
               if held + pieces[0] <= max(lengths)]
    return min(_least_cost(pieces[1:], lengths, option) for option in [*options, (*sequences, pieces[0])])


def test_packing_costs_little_more_than_the_best():
    rng, lengths, ratios = random.Random(10), (512, 1024, 2048, 4096), []
    for _ in range(40):
        pieces = [rng.choice([rng.randint(1, 600), rng.randint(1, 4096)]) for _ in range(7)]
        sequence, _, capacity = packing.pack(np.array(pieces), lengths)
        assert all(sum(n for n, s in zip(pieces, sequence) if s == i) <= c for i, c in enumerate(capacity))
        ratios.append(sum(map(packing.cost, capacity.tolist())) / _least_cost(pieces, lengths))
    assert max(ratios) < 1.3 and sum(ratios) / len(ratios) < 1.05


def test_lengths_are_mixed_where_that_is_cheaper():
    rng = np.random.default_rng(11)
    total = lambda pieces, lengths: packing.cost(packing.pack(pieces, lengths)[2].astype(float)).sum()
    texts = np.minimum(rng.lognormal(5.5, 1.2, 5000).astype(int) + 1, 8192)
    assert len(set(packing.pack(texts, packing.LENGTHS)[2].tolist())) >= 3
    assert total(texts, packing.LENGTHS) < 0.98 * total(texts, [8192])
    few_small = np.concatenate([rng.integers(3000, 8000, 300), rng.integers(1500, 2000, 2000), rng.integers(5, 500, 500)])
    assert total(few_small, packing.LENGTHS) <= total(few_small, [8192])


def test_stages_take_columns_of_any_name(spark):
    names = ["spans", "_spans", "_ref", "ref", "own", "_words", "words", "_row_key", "row", "id", "key", "_kept_id", "_id",
             "_label", "label", "score", "node"]
    rows = spark.range(40).selectExpr("id doc_id", "concat_ws(' ', 'one two three', id, id * id) text",
                                      *[f"id `{name}`" for name in names])
    labels = rows.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    kept = near_duplicates.one_of_each_group(rows)
    scored = text_quality.with_scores(rows, text_quality.train(rows, labels), score_column="score_")
    for found, lost in ((kept, set()), (repeated_passages.strip_repeats(rows), {"_words"}), (scored, set())):
        assert [c for c in found.columns if c in rows.columns and c not in lost] == [c for c in rows.columns if c not in lost]
        taken = found.collect()
        assert len(taken) == 40 and all(r[name] == r.doc_id for r in taken for name in names if name not in lost)


def test_archive_stores(spark, workdir):
    store, path = warc.open_store(qualify(spark, f"{workdir}/a"), {})
    assert (store.type_name, path) == ("local", f"{workdir}/a")
    store, path = warc.open_store("s3a://bucket/a b", {"endpoint_override": "store:9000", "scheme": "http", "region": "x"})
    assert (store.type_name, path) == ("s3", "bucket/a b")
    assert "endpoint_override" not in warc.store_settings(spark)


def test_archives_round_trip(spark, workdir):
    big, tricky = "é" * 700, "x\r\n\r\ny\r\n\r\n" * 200
    rows = [(1, "http://a/1", big), (2, None, big), (3, "http://a/b c\r\n", tricky), (4, "u", None), (5, "u", "s"),
            (6, "u", "s"), (7, "u", tricky + "\r"), (None, "u", big)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{workdir}/streams")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    index = warc.normalise_archives(spark, f"{workdir}/streams", workdir)
    found = {r.page_id: r for r in warc.read_archives(index).collect()}
    for page, _, html in rows:
        payload, row = (html or "").encode(), found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.refers_to == (2 if page in (1, None) else None)
        assert row.payload == (None if page in (1, None) else payload)
    first = index.orderBy("archive", "offset").first()
    with open(first.archive.removeprefix("file:"), "rb") as archive:
        record = gzip.decompress(archive.read(first.length)).decode()
    assert record.startswith("WARC/1.1\r\n") and "WARC-Payload-Digest: sha1:" in record
    written = dt.datetime.fromisoformat(re.search("WARC-Date: (.*)\r", record)[1])
    assert abs(dt.datetime.now(dt.timezone.utc) - written) < dt.timedelta(hours=0.5)
    assert warc.read_archives(index.limit(0)).count() == 0


def _vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    base[100:160] = base[0] + rng.normal(size=(60, 16)) * 0.05
    base[160:170] = base[1]
    rows = [(i, v.tolist(), int(i % 7 == 0)) for i, v in enumerate(base.astype(np.float32))]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, rows[1][1], None)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_nearest_neighbours(spark):
    rows, vectors = _vectors(spark)
    usable = {i: np.array(v, dtype=float) for i, v, _ in rows if i < 300 or i == 400}
    found = nearest.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    for query in [i for i in usable if i % 20 == 0]:
        wanted = sorted((float(np.sqrt(((v - usable[query]) ** 2).sum())), i) for i, v in usable.items() if i != query)
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [m[1] for m in mine] == [i for _, i in wanted[:10]]
        assert np.allclose([m[2] for m in mine], [d for d, _ in wanted[:10]])
    assert nearest.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_embedding_duplicates(spark):
    rows, vectors = _vectors(spark)
    usable = {i: np.array(v, dtype=float) / np.linalg.norm(v) for i, v, _ in rows if i < 300}
    label = {i: n for i, _, n in rows}
    links = {i: {j for j in usable if j != i and label[i] == label[j] and usable[i] @ usable[j] >= 0.98} for i in usable}
    group = {i: i for i, _, _ in rows}
    for _ in range(20):
        for i in usable:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    found = {r.vec_id: r for r in embedding_duplicates.linked_vectors(vectors).collect()}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(links.get(i, ())), g, g == i) for i, g in group.items()}
    assert embedding_duplicates.linked_vectors(vectors.limit(0)).count() == 0


def _beside(rng, vectors, cosine):
    """For each unit vector another at the given cosine, in a random direction."""
    aside = rng.normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1)[:, None] * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1)[:, None]


@pytest.mark.parametrize("cell_rows", [7, 1000])
def test_links_between_tight_groups_are_found(spark, cell_rows):
    rng = np.random.default_rng(6)
    centre = _beside(rng, np.eye(1, 64), 0.0)
    other = _beside(rng, centre, 0.985)
    tight = np.concatenate([_beside(rng, np.repeat(c, 20, axis=0), 0.9995) for c in (centre, other)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(tight)]
    found = embedding_duplicates.linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), cell_rows=cell_rows).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((tight @ tight.T >= 0.98).sum(axis=1) - 1))
    assert {r.component_id for r in found} == {0}


def test_isolated_pairs_in_a_large_label_are_found(spark):
    rng = np.random.default_rng(7)
    vectors = _beside(rng, np.repeat(np.eye(1, 64), 20_000, axis=0), 0.0)
    vectors[300:600] = _beside(rng, vectors[:300], 0.982)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = embedding_duplicates.linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), cell_rows=5000)
    assert {r.vec_id: r.component_id for r in found.where("n_links > 0").collect()} == {i: i % 300 for i in range(600)}


def test_crowded_cells_are_split_again(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "MAX_PIVOTS", 4)
    rng = np.random.default_rng(8)
    centres = _beside(rng, np.repeat(np.eye(1, 32), 60, axis=0), 0.0)
    vectors = np.concatenate([_beside(rng, np.repeat(c[None], 25, axis=0), 0.99) for c in centres])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = embedding_duplicates.linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_rows=40).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((vectors @ vectors.T >= 0.98).sum(axis=1) - 1))


def test_unknown_licenses_stop_the_search(spark):
    rows = [("LICENSE", "Released under the MIT License"), ("a.c", "int a;"), ("vendor/LICENSE", "Acme terms. Do not copy."),
            ("vendor/a.c", "int a;"), ("b.c", "// SPDX-License-Identifier: LicenseRef-Acme\nint b;"),
            ("empty/LICENSE", " \n"), ("empty/a.c", None)]
    found = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string"))
    assert {r.path: (r.license, r.inherited_from) for r in found.collect()} == {
        "LICENSE": ("MIT", None), "a.c": ("MIT", "LICENSE"), "vendor/LICENSE": ("unknown", None),
        "vendor/a.c": ("unknown", "vendor/LICENSE"), "b.c": ("unknown", None),
        "empty/LICENSE": ("MIT", "LICENSE"), "empty/a.c": ("MIT", "LICENSE")}
    assert licenses.file_licenses(found.limit(0).selectExpr("path", "path text")).count() == 0


def test_licenses_are_matched_and_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "prose"), ("a/b/c/y.txt", None),
            ("a/b/c/z.txt", "prose\nLicensed under the Apache License, Version 2.0.\nmore"), ("top.txt", ""),
            ("a/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
            ("a/d/e/w.txt", "his licence to drive was taken from him on a rainy day in autumn"), (None, "x")]
    found = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: (r.license, r.inherited_from) for r in found} == {
        "a/LICENSE": ("MIT", None), "a/b/x.txt": ("MIT", "a/LICENSE"), "a/b/c/y.txt": ("MIT", "a/LICENSE"),
        "a/b/c/z.txt": ("Apache-2.0", None), "top.txt": (None, None), "a/d/COPYING": ("GPL-3.0", None),
        "a/d/e/w.txt": ("GPL-3.0", "a/d/COPYING"), "": (None, None)}
